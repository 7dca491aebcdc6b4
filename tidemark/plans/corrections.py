"""Corrections after the fact: undoing a faulty delivery, erasing personal data from the log."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.paths import folder_date_parts, folder_hour
from tidemark.operators.joins import flag_known
from tidemark.operators.versions import VERSION_ORDER, change_versions, export_versions, latest_per_key
from tidemark.plans import catalog, publishing, storage
from tidemark.plans.state import utc
from tidemark.schema import CHANGE_COLUMNS, DATE_PARTS, KEY, PAYLOAD
from tidemark.session import new_work_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table, written

FAULTY_SINCE, FAULTY_UNTIL = "2024-03-15 00", "2024-03-16 11"
DELETED_BY = "2024-03-15 00:00:00"
LANDED = "cdc_landed_files"
PERSONAL = ["email", "meter_id", "full_name", "phone", "attrs", "notes"]
HOUR_PARTS = [*DATE_PARTS, "hour"]


def register_landed(spark: SparkSession, arrivals: DataFrame, table: str = LANDED) -> DataFrame:
    """Register the deliveries as a catalog table with one partition per landing hour."""
    out = new_work_dir(spark, "landed")
    landed = arrivals.select("landing_path", "source_file", *folder_date_parts("landing_path"), folder_hour("landing_path").alias("hour"))
    files.write_parquet(landed.hint("rebalance", *map(F.col, HOUR_PARTS)), out, HOUR_PARTS)
    columns = T.StructType([T.StructField(c, T.StringType()) for c in ("landing_path", "source_file")])
    catalog.register_partitioned(spark, table, out, columns, HOUR_PARTS)
    return spark.table(table)


def delivered_within(landed: DataFrame, since: str, until: str) -> DataFrame:
    """Files all of whose deliveries landed in the hours from ``since`` to ``until``, such as '2024-03-15 00'.

    Both sides of the anti join are chosen by partition."""
    hour = F.concat_ws(" ", F.concat_ws("-", *DATE_PARTS), "hour")
    inside = hour.between(since, until)
    return landed.where(inside).select("source_file").distinct().join(landed.where(~inside), "source_file", "left_anti")


def without_files(export: DataFrame, log: DataFrame, bad_files: DataFrame) -> DataFrame:
    """The update-only state as if some files had never come.

    ``bad_file`` and ``bad_offset`` name the line that an account's row came from before,
    where it was in one of them.  One aggregation finds the newest version of each account
    with and without these files."""
    versions = export_versions(export).unionByName(change_versions(log, ("U",)))
    versions = flag_known(versions, bad_files, "source_file", "_bad")
    newest = F.max(F.struct(*VERSION_ORDER, "_bad")).alias("newest")
    good = F.max(F.when(~F.col("_bad"), F.struct(*VERSION_ORDER, *PAYLOAD))).alias("good")
    state = versions.groupBy(KEY).agg(newest, good, F.max(F.col("_src") == 0).alias("exported")).where("exported")
    bad = [F.when(F.col("newest._bad"), F.col(f"newest.{c}")).alias(name) for c, name in (("source_file", "bad_file"), ("byte_offset", "bad_offset"))]
    return state.select(KEY, *[F.col(f"good.{c}").alias(c) for c in [*PAYLOAD, "source_file", "byte_offset"]], *bad)


def rollback_delivery(spark: SparkSession, tables_dir: str, since: str = FAULTY_SINCE, until: str = FAULTY_UNTIL) -> DataFrame:
    """Publish the state without the files delivered in some faulty hours; returns the accounts it restored."""
    landed = register_landed(spark, read_table(spark, tables_dir, "file_arrivals"))
    restored = without_files(storage.scan_export(spark, tables_dir), storage.scan_changes(spark, tables_dir),
                             delivered_within(landed, since, until))
    root = new_work_dir(spark, "restored")
    publishing.publish(restored, root)
    return publishing.read_published(spark, root).where("bad_file is not null")


def erased(log: DataFrame, deleted_by: str) -> DataFrame:
    """All change lines, without the personal data of accounts deleted by a time and not revived since.

    Spellings of a key that differ in case or in spaces around it are one account.  The keys
    to erase are written first and then hashed, so that lines pass by them unsorted and Spark
    can split the lines of a frequent account over tasks."""
    rows = log.withColumn("_key", F.translate(F.trim(KEY), ascii_lowercase, ascii_uppercase))
    last = latest_per_key(change_versions(rows, payload=[], key="_key"), "_key", VERSION_ORDER, ["op"])
    due = written(last.where((F.col("op") == "D") & (F.col("file_time") <= utc(deleted_by))).select("_key", F.lit(True).alias("_due")))
    rows = rows.join(due.hint("shuffle_hash"), "_key", "left")
    return rows.select(*[F.when(F.col("_due").isNull(), F.col(c)).alias(c) if c in PERSONAL else c for c in log.columns])


def erase_stored_log(spark: SparkSession, root: str, deleted_by: str) -> list[str]:
    """Replace a published log by one without the personal data of deleted accounts.

    Readers change over when the new log is written in full.  The log before is then
    removed if this process wrote it; else its folder is returned, for the store's owner
    to delete."""
    before = publishing.current_snapshot(root)
    publishing.publish(erased(spark.read.parquet(before), deleted_by), root)
    return publishing.remove_written(before)


def erase_deleted_accounts(spark: SparkSession, tables_dir: str, deleted_by: str = DELETED_BY) -> DataFrame:
    """The stored change log after erasing the personal data of deleted accounts; every line stays."""
    root = new_work_dir(spark, "stored-log")
    publishing.publish(storage.scan_changes(spark, tables_dir).select(*CHANGE_COLUMNS), root)
    erase_stored_log(spark, root, deleted_by)
    return publishing.read_published(spark, root)
