"""Compacting the history zone: no row is lost or doubled, also after a stop or further landings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeflat.sources import compaction, lake
from lakeflat.sources.compaction import compact_history, read_compacted_history
from lakeflat.tables import read_table


def listed(df):
    return sorted(map(tuple, df.select(*lake.HISTORY_COLUMNS).collect()))


def test_compacted_history_holds_the_same_rows(spark, odd, tmp_path, monkeypatch):
    root, compact = str(tmp_path / "raw zone"), str(tmp_path / "compact")
    assert compact_history(spark, root, compact) == 0 and read_compacted_history(spark, root, compact).count() == 0
    rows = lake.current_history(read_table(spark, odd, "responses")).where("run_date < '2026-03-06'")
    first, later = rows.where("response_id % 3 <> 0"), rows.where("response_id % 3 = 0")
    first.repartition(5).write.partitionBy("run_date").parquet(root)
    want = listed(first)

    with monkeypatch.context() as stopped:  # stop after the new files were written, before they count
        stopped.setattr(F, "lit", lambda value: 1 / 0)
        try:
            compact_history(spark, root, compact)
        except ZeroDivisionError:
            pass
    assert os.path.isdir(f"{compact}/data") and listed(read_compacted_history(spark, root, compact)) == want

    assert compact_history(spark, root, compact) == 5
    assert listed(read_compacted_history(spark, root, compact)) == want
    files = compaction._live_files(spark, root, compact).select("run_date", "file").distinct()
    assert files.count() == 5
    assert compact_history(spark, root, compact) == 0

    # One more file on a single day: only that day is rewritten.
    day = later.where("run_date = '2026-03-02'")
    day.coalesce(1).write.mode("append").partitionBy("run_date").parquet(root)
    assert compact_history(spark, root, compact) == 1
    assert listed(read_compacted_history(spark, root, compact)) == listed(first.unionByName(day))

    later = later.where("run_date <> '2026-03-02'")
    later.repartition(3).write.mode("append").partitionBy("run_date").parquet(root)
    assert listed(read_compacted_history(spark, root, compact)) == listed(rows)
    compact_history(spark, root, compact, target_bytes=20_000)
    assert compact_history(spark, root, compact, target_bytes=20_000) == 0
    assert listed(read_compacted_history(spark, root, compact)) == listed(rows)


def test_a_larger_response_replaces_a_compacted_one(spark, odd, tmp_path):
    root, compact = str(tmp_path / "raw"), str(tmp_path / "compact")
    rows = lake.current_history(read_table(spark, odd, "responses")).where("run_date = '2026-03-02'")
    rows.repartition(3).write.partitionBy("run_date").parquet(root)
    compact_history(spark, root, compact)
    later = rows.withColumn("response_id", F.col("response_id") + 1_000_000_000)
    later.write.mode("append").partitionBy("run_date").parquet(root)
    assert listed(read_compacted_history(spark, root, compact)) == listed(later)
    compact_history(spark, root, compact)
    assert listed(read_compacted_history(spark, root, compact)) == listed(later)
