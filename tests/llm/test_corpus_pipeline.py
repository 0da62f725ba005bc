"""The pipeline from documents to sequences, and the result formats of the corpus jobs."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import corpus_pipeline
import pytest
import tiktoken

from lakeflat.llm import exact_dedup, jobs, quality, secret_scan, simhash
from lakeflat.llm.byte_bpe import SPLIT_PATTERN, codec, read_ranks
from lakeflat.llm.staging import staged


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_every_stage_takes_effect_on_what_the_one_before_kept(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names, columns, kept = [name for name, _ in corpus_pipeline.STAGES], docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, staged(stage(spark, docs, root), "pipeline_test")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert len(kept[name]) == docs.count() and kept[name].keys() <= {r.doc_id for r in before.collect()}
        if name == names[0]:
            assert kept[name].keys() == {r.doc_id for r in quality.judge_quality(before).where("kept").collect()}
        if name == names[1]:
            assert kept[name].keys() == {r.keep_id for r in exact_dedup.exact_duplicates(before).collect()}
        if name == names[2]:
            assert kept[name].keys() == {r.component_id for r in simhash.near_duplicates(before).collect()}
        if name == names[3]:
            hidden = {r.doc_id for r in secret_scan.find_secrets(before).where("size(secret_spans) > 0").collect()}
            assert hidden and {i for i, text in kept[name].items() if text != kept[names[2]][i]} == hidden
    assert 0 < len(kept[names[3]]) < spark.read.parquet(f"{root}/documents.parquet").count()

    ids = defaultdict(bytes)
    for piece in corpus_pipeline.run(spark, root).orderBy("doc_id", "start").collect():
        ids[piece.doc_id] += bytes(piece.ids)
    decode = codec(read_ranks(jobs.ranks_path())).decode
    assert {i: decode(packed[:-4]).decode() for i, packed in ids.items()} == {i: text or "" for i, text in kept[names[3]].items()}


def test_result_formats(spark, root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=codec(read_ranks(jobs.ranks_path())).ids, special_tokens={})
    ids = {i: plain.encode_ordinary(text) for i, text in texts.items()}
    packed = {i: struct.pack(f"<{len(found)}I", *found) for i, found in ids.items()}

    coded = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.encode_and_decode(spark, root).collect()}
    assert coded == {i: (len(ids[i]), sha(packed[i]), sha(text.encode())) for i, text in texts.items()}

    for piece in jobs.pack_sequences(spark, root).collect():
        whole = packed[piece.doc_id] + bytes(4)
        assert piece.doc_tokens == len(whole) // 4
        assert piece.ids_crc32 == zlib.crc32(whole[4 * piece.start : 4 * (piece.start + piece.length)])

    patterns = [("assign", secret_scan.ASSIGN, 6), ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)]
    for row in jobs.scan_secrets(spark, root).collect():
        spans = [
            (m.start(), kind, m.end()) for kind, (_, pattern, least) in enumerate(patterns)
            for m in re.finditer(pattern, texts[row.doc_id]) if len(m[2] if kind == 0 else m[0]) >= least
        ]
        base = [f"{patterns[kind][0]}:{start}:{end}" for start, kind, end in sorted(spans)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        assert row.base_sha256 == sha(",".join(base).encode()) and set(base) <= set(row.spans.split(",") if row.spans else [])

    plain_marks = {r.doc_id: r.fingerprint % (1 << 64) for r in simhash.near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).collect()}
    assert {r.doc_id: r.fingerprint for r in jobs.group_near_duplicates(spark, root).collect()} == {i: f"{mark:016x}" for i, mark in plain_marks.items()}
