"""Keeping the stored change log short: old lines that no later state needs go to an archive."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.paths import file_time
from tidemark.operators.ordering import dedupe_lines
from tidemark.operators.versions import change_versions
from tidemark.plans import publishing, storage
from tidemark.plans.state import utc
from tidemark.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, KEY
from tidemark.session import new_work_dir
from tidemark.sources import files

LOG = logging.getLogger(__name__)
HORIZON = "2024-03-15 00:00:00"
LINE = ["source_file", "byte_offset"]


def before_horizon(horizon: str) -> F.Column:
    """Lines written before the horizon, or at an unknown time."""
    return F.coalesce(file_time("source_file") < utc(horizon), F.lit(True))


def needed_lines(old: DataFrame) -> DataFrame:
    """The old lines that later states build on: each key's last change and its last update.

    A delete counts as a change, so that a late file cannot revive its key; the last
    update serves readers that apply updates alone.
    """
    place = F.struct("file_time", *LINE)
    last = change_versions(old, payload=[]).groupBy(KEY).agg(
        F.max(place).alias("change"), F.max(F.when(F.col("op") == "U", place)).alias("update"))
    return last.select(F.explode(F.array_distinct(F.array("change", "update"))).alias("line")).select("line.source_file", "line.byte_offset")


def shorten_stored_log(spark: SparkSession, root: str, archive: str, horizon: str) -> tuple[int, int]:
    """Move lines from before a horizon that no later state needs out of a published log.

    They are archived first, in a partition named after the generation of the log that
    held them: a run that stopped replaces its own partition when repeated, and no other.
    Readers change over when the shorter log is written in full.  The log before is then
    removed if this process wrote it.  Returns how many lines the log holds and how many
    were archived; copies of a line count once.
    """
    before = publishing.current_snapshot(root)
    log, generation = spark.read.parquet(before), os.path.basename(before)
    old = dedupe_lines(log.where(before_horizon(horizon)))
    needed = needed_lines(old)
    files.write_parquet(old.join(needed, LINE, "left_anti").select(*log.columns, F.lit(generation).alias("generation")), archive, ["generation"])
    recent = dedupe_lines(log.where(~before_horizon(horizon)))
    now = publishing.publish(recent.unionByName(old.join(needed, LINE, "left_semi")), root)
    counts = spark.read.parquet(now).count(), archived(spark, archive).where(F.col("generation") == generation).count()
    publishing.remove_written(before)
    LOG.info("%s lines held, %s archived", *counts)
    return counts


def archived(spark: SparkSession, archive: str) -> DataFrame:
    """All archived lines, with the generation of the log that they were taken from."""
    return files.read_parquet(spark, archive, T.StructType([*CHANGE_SCHEMA.fields, T.StructField("generation", T.StringType())]))


def shorten_log(spark: SparkSession, tables_dir: str, horizon: str = HORIZON) -> DataFrame:
    """The stored change log after archiving old lines that no later state needs."""
    root = new_work_dir(spark, "stored-log")
    publishing.publish(storage.scan_changes(spark, tables_dir).select(*CHANGE_COLUMNS), root)
    shorten_stored_log(spark, root, new_work_dir(spark, "log-archive"), horizon)
    return publishing.read_published(spark, root)
