"""Alignment of two tokenisers against a version that compares every two tokens. The texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken

from lakeflat.llm.alignment import align_tokenizers, bitmaps, counted
from lakeflat.llm.byte_bpe import SPLIT_PATTERN, parse_ranks, read_ranks


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, tokens):
    ends = np.cumsum([len(tokens(i)) for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def expected(texts, files):
    """Every document's figures and every pair's counts, token by token."""
    ranks = parse_ranks(read_ranks(files[0]))
    bpe = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    documents, links = [], []
    for text in texts:
        a = spans(bpe.encode_ordinary(f" {text}"), bpe.decode_single_token_bytes) if text else []
        b = spans(pieces.encode(text), piece) if text else []
        if b"".join(piece(i) for i, _, _ in b) != f" {text}".encode():
            a = b = []
        own, first = [], 0
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            own.extend((i, j) for j, s, e in b[first : first + end - start] if s < end and start < e)
        borders = sorted({end for _, _, end in a} & {end for _, _, end in b})
        within = lambda side, low, high: ",".join(str(i) for i, _, end in side if low < end <= high)
        groups = ";".join(f"{within(a, low, high)}|{within(b, low, high)}" for low, high in zip([0, *borders], borders)) if len(a) < 5000 else None
        documents.append((len(a), len(b), len(borders), groups))
        links.append(own)
    counts = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    figures = [
        (*d[:3], len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), d[3]) for d, own in zip(documents, links)
    ]
    return figures, {pair: (sum(pair in set(own) for own in map(set, links)), n) for pair, n in counts.items()}


def test_bitmaps_count_documents_and_links():
    rng = np.random.default_rng(7)
    pairs, places = rng.integers(0, 20, 5000), rng.integers(0, 300, 5000)
    found = {p: (d, n) for p, d, n in zip(*(x.tolist() for x in counted(*bitmaps(pairs, places))))}
    assert found == {p: (len(set(places[pairs == p])), int((pairs == p).sum())) for p in range(20)}
