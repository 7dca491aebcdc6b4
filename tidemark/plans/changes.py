"""Jobs over change lines: filtering, de-duplication, validation and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lines as L
from tidemark.operators.joins import flag_known, known_only
from tidemark.operators.ordering import dedupe_lines
from tidemark.operators.versions import VALID_OPS, change_versions, export_versions, op_is
from tidemark.schema import CHANGE_COLUMNS, KEY, PAYLOAD
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_log")


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_export")


def filter_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows whose op is exactly 'U'; copies stay copies."""
    return L.filter_op(_log(spark, tables_dir)).select(*CHANGE_COLUMNS)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows without the operational columns (op and date parts)."""
    log = _log(spark, tables_dir).select(*CHANGE_COLUMNS)
    return L.drop_columns(log)


def dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered line with the number of copies delivered."""
    return L.with_copies(_log(spark, tables_dir).select(*CHANGE_COLUMNS))


def _accepted_updates(export: DataFrame, log: DataFrame) -> DataFrame:
    updates = dedupe_lines(L.filter_op(log).where(F.col(KEY).isNotNull()))
    return known_only(updates, export, KEY)


def existing_keys_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct 'U' lines whose account is in the export (semi join)."""
    accepted = _accepted_updates(_export(spark, tables_dir), _log(spark, tables_dir))
    return accepted.select("op", KEY, *PAYLOAD, "commit_ts", "source_file", "byte_offset")


def unknown_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines not applied in update-only mode, with the reason."""
    lines = dedupe_lines(_log(spark, tables_dir).select("op", KEY, "source_file", "byte_offset"))
    flagged = flag_known(lines, _export(spark, tables_dir).hint("shuffle_hash"), KEY)
    return (flagged.withColumn("reason", L.update_only_reject_reason())
            .where(F.col("reason").isNotNull())
            .select(KEY, "op", "source_file", "byte_offset", "reason"))


def tag_routes(log: DataFrame) -> DataFrame:
    """Distinct lines with ``reason`` (null if applicable) and ``route``, valid or quarantine."""
    tagged = dedupe_lines(log).withColumn("reason", L.quarantine_reason())
    return tagged.withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")))


def quarantine_bad_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid lines onward and rejects to a quarantine table; return the quarantine.

    Both outputs come from one scan and one de-duplication: the tagged lines are
    written once, partitioned by ``route``, so ``route=valid`` is the onward
    table and ``route=quarantine`` the quarantine, and the read-back prunes to
    the quarantine folder.
    """
    out = new_work_dir(spark, "quarantine")
    (tag_routes(_log(spark, tables_dir).select(*CHANGE_COLUMNS))
     .write.mode("overwrite").partitionBy("route").parquet(out))
    return (spark.read.parquet(out).where(F.col("route") == "quarantine")
            .select("op", KEY, "source_file", "byte_offset", "commit_ts", "reason"))


def union_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows (op 'I') plus accepted updates, in one schema matched by name."""
    export = _export(spark, tables_dir)
    base = export_versions(export).select(KEY, *PAYLOAD, "op", "source_file", "byte_offset")
    updates = _accepted_updates(export, _log(spark, tables_dir)).select(
        KEY, *PAYLOAD, "op", "source_file", "byte_offset")
    return base.unionByName(updates)


def versions_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions per exported account: its export row plus accepted updates."""
    export = _export(spark, tables_dir)
    narrow = lambda v: v.select(KEY, "_src", "source_file", "byte_offset")
    updates = dedupe_lines(narrow(change_versions(_log(spark, tables_dir), ("U",))))
    versions = narrow(export_versions(export)).unionByName(updates)
    return (versions.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.max(F.col("_src") == 0).alias("_exported"))
            .where("_exported").select(KEY, "n_versions"))


def key_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: exported?, changes per op, first and last change, last op, live?"""
    export = _export(spark, tables_dir)
    narrow = lambda v: v.select(KEY, "_src", "op", "file_time", "source_file", "byte_offset")
    changes = dedupe_lines(narrow(change_versions(_log(spark, tables_dir), VALID_OPS)))
    versions = narrow(export_versions(export)).unionByName(changes)
    is_change = F.col("_src") == 1

    def n(op: str) -> F.Column:
        return F.count(F.when(is_change & (F.col("op") == op), 1)).alias(f"n_{op}")

    agg = versions.groupBy(KEY).agg(
        F.max(F.col("_src") == 0).alias("exported"),
        n("I"), n("U"), n("D"),
        F.min(F.when(is_change, F.col("file_time"))).alias("first_change"),
        F.max(F.when(is_change, F.col("file_time"))).alias("last_change"),
        F.max(F.when(is_change, F.struct("file_time", "source_file", "byte_offset",
                                          "op"))).alias("_last"))
    return agg.select(
        KEY, "exported", F.col("n_I").alias("n_inserts"), F.col("n_U").alias("n_updates"),
        F.col("n_D").alias("n_deletes"), "first_change", "last_change",
        F.col("_last.op").alias("last_op"),
        F.coalesce(F.col("_last.op") != "D", F.lit(True)).alias("live"))
