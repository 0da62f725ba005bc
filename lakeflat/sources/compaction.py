"""Few large files in place of the many small ones that frequent landing leaves in the history zone.

The zone itself stays as it was landed, so landing goes on as before. Its compacted form lies in a
folder of its own: ``data/run=R/run_date=D/`` has the files that run R wrote, and ``replaced`` names, for
each finished run, the files whose rows they hold. A run counts from the moment its single file in
``replaced`` appears. Readers thus see the old files of a day or the new ones, never both, and a run that
was stopped has no effect besides files that nobody reads.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.sources.lake import HISTORY_COLUMNS, HISTORY_SCHEMA, newest_of_slots, read_zone

TARGET_BYTES = 128 << 20
REPLACED_SCHEMA = T.StructType([T.StructField("run", T.StringType()), T.StructField("file", T.StringType())])


def _live_files(spark: SparkSession, root: str, compact_root: str) -> DataFrame | None:
    """The history with the name and size of the file that each row is read from."""
    replaced = read_zone(spark, f"{compact_root}/replaced", REPLACED_SCHEMA)
    # Only file names reach the driver, where Spark keeps the list of all files anyway.
    rows = [] if replaced is None else replaced.collect()
    runs, gone = {row["run"] for row in rows}, {row["file"] for row in rows}
    parts = []
    for folder in (root, f"{compact_root}/data"):
        zone = read_zone(spark, folder, HISTORY_SCHEMA)
        paths = [unquote(path) for path in (zone.inputFiles() if zone is not None else [])]
        run_of = {path: re.search(r"/run=(\w+)/run_date=[^/]*/[^/]*$", path) for path in paths}
        live = [p for p in paths if "/".join(p.split("/")[-2:]) not in gone and (folder == root or run_of[p][1] in runs)]
        if live:
            files = spark.read.schema(HISTORY_SCHEMA).option("basePath", folder).parquet(*live)
            # One task gives its files in all days the same name, so the day's folder belongs to it.
            file = F.substring_index("_metadata.file_path", "/", -2)
            parts.append(files.select(*HISTORY_COLUMNS, file.alias("file"), F.col("_metadata.file_size").alias("bytes")))
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_compacted_history(spark: SparkSession, root: str, compact_root: str) -> DataFrame:
    """The history zone with one row per slot, its largest response, each read from its compacted file if
    it has one."""
    live = _live_files(spark, root, compact_root)
    return spark.createDataFrame([], HISTORY_SCHEMA).select(*HISTORY_COLUMNS) if live is None else newest_of_slots(live)


def compact_history(spark: SparkSession, root: str, compact_root: str, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite every day that has more files than its size needs; returns how many days that were.

    Larger files compress better, so a rewritten day may need fewer files than its old size suggested.
    Such days are rewritten again until none is left; another call then finds nothing to do.
    """
    n_days = 0
    while (live := _live_files(spark, root, compact_root)) is not None:
        files = live.select("run_date", "file", "bytes").distinct()
        sizes = files.groupBy("run_date").agg(F.count("*").alias("n"), F.ceil(F.sum("bytes") / target_bytes).alias("needed"))
        days = sizes.where("n > needed").orderBy("run_date").collect()
        if not days:
            break
        starts, total = [], 0
        for day in days:
            starts.append((day["run_date"], total, day["needed"]))
            total += day["needed"]
        # One row per day; each day's rows are dealt evenly to as many tasks, and so files, as it needs.
        plan = F.broadcast(spark.createDataFrame(starts, "run_date date, first long, needed long"))
        task = F.col("first") + F.pmod(F.xxhash64("location_id", "fetch_time", "response_id"), F.col("needed"))
        run = uuid.uuid4().hex
        (
            live.join(plan, "run_date").repartitionById(total, task.cast("int")).select(*HISTORY_COLUMNS)
            .write.partitionBy("run_date").parquet(f"{compact_root}/data/run={run}")
        )
        done = files.join(plan, "run_date", "left_semi").select(F.lit(run).alias("run"), "file")
        done.coalesce(1).write.mode("append").parquet(f"{compact_root}/replaced")
        n_days = max(n_days, len(days))
    return n_days
