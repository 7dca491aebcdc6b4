"""Jobs that read the change log as a stream of arriving files.

The lines of each day folder arrive together in a landing folder.  The days up to
the middle of the month are processed in one run; the stream then stops and a
second run resumes from its checkpoint with the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.paths import folder_day
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table
from tidemark.streaming import state as S

FIRST_RUN_UNTIL = "2024-03-14"


def land(log: DataFrame, landing: str) -> None:
    """Append the lines to ``landing``, by day folder; Spark splits a large day into several files."""
    by_day = log.withColumn("_day", folder_day("source_file")).hint("rebalance", F.col("_day")).drop("_day")
    by_day.sortWithinPartitions("source_file", "byte_offset").write.mode("append").parquet(landing)


def _runs(spark: SparkSession, tables_dir: str, run) -> str:
    log = read_table(spark, tables_dir, "change_log")
    work = new_work_dir(spark, "stream")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "checkpoint"))
    day = folder_day("source_file")
    cut = F.to_date(F.lit(FIRST_RUN_UNTIL))
    land(log.where(day <= cut), landing)
    run(landing, out, ckpt)
    land(log.where(~(day <= cut) | day.isNull()), landing)
    run(landing, out, ckpt)
    return out


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _runs(spark, tables_dir, lambda l, o, c: S.run_state(spark, l, o, c, "update_only"))
    return S.read_state(spark, out, read_table(spark, tables_dir, "account_export"), "update_only")


def stream_upsert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _runs(spark, tables_dir, lambda l, o, c: S.run_state(spark, l, o, c, "upsert"))
    return S.read_state(spark, out, read_table(spark, tables_dir, "account_export"), "upsert")


def stream_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _runs(spark, tables_dir, lambda l, o, c: S.run_counts(spark, l, o, c))
    return S.read_counts(spark, out)

