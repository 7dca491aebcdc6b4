"""Jobs that number lines and follow keys version by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.paths import file_time, folder_day
from tidemark.operators import history as H
from tidemark.operators.ordering import dedupe_lines, number_lines
from tidemark.operators.population import last_per_day, tariff_moves
from tidemark.operators.versions import VALID_OPS, change_versions, export_versions
from tidemark.schema import KEY, PAYLOAD
from tidemark.sources.tables import read_table


def _distinct_lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    log = read_table(spark, tables_dir, "change_log")
    return dedupe_lines(log.select(*cols) if cols else log)


def sequence_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of every distinct line within its own file."""
    lines = _distinct_lines(spark, tables_dir, "source_file", "byte_offset")
    return number_lines(lines).select("source_file", "byte_offset", "new_id")


def order_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total order over all distinct lines: file time, file, then position."""
    lines = _distinct_lines(spark, tables_dir, "source_file", "byte_offset")
    return number_lines(lines, global_seq=True).select("source_file", "byte_offset",
                                                        "file_time", "seq")


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every key with its version number and validity interval."""
    export = read_table(spark, tables_dir, "account_export")
    log = read_table(spark, tables_dir, "change_log")
    versions = (export_versions(export).withColumn("valid_from", F.col("commit_ts"))
                .unionByName(dedupe_lines(change_versions(log, VALID_OPS))
                             .withColumn("valid_from", F.col("file_time"))))
    seq = H.sequence_versions(versions, rank=True, lead_cols=["valid_from"])
    return seq.select(
        KEY, *PAYLOAD, F.col("_version").alias("version"), "op", "source_file", "byte_offset",
        "valid_from", F.when(F.col("_has_next"), F.col("_next.valid_from")).alias("valid_to"))


def _update_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = read_table(spark, tables_dir, "account_export")
    log = read_table(spark, tables_dir, "change_log")
    return export_versions(export).unionByName(dedupe_lines(change_versions(log, ("U",))))


def changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each applied update, the payload columns that differ from the previous version."""
    updates = H.updates_against_previous(_update_versions(spark, tables_dir))
    return updates.select(KEY, "source_file", "byte_offset",
                          F.explode("changed").alias("column_name"))


def noop_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder day: applied updates and how many of them change nothing."""
    updates = H.updates_against_previous(_update_versions(spark, tables_dir))
    return (updates.groupBy(folder_day("source_file").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_updates"),
                 F.count(F.when(F.size("changed") == 0, 1)).alias("n_noop")))


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose commit time is older than an earlier line of the same key."""
    log = read_table(spark, tables_dir, "change_log")
    lines = dedupe_lines(
        log.where(F.col(KEY).isNotNull() & F.col("commit_ts").isNotNull())
        .select(KEY, "source_file", "byte_offset", "commit_ts"))
    lines = lines.withColumn("_src", F.lit(1)).withColumn("file_time", file_time("source_file"))
    return H.late_lines(lines).select(KEY, "source_file", "byte_offset", "commit_ts",
                                      "max_prior_ts")


def tariff_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live accounts per tariff at the end of each day, and how many joined and left it.

    An account's changes of a day are reduced to the last one before anything is
    ordered, so a busy account is one row per day.  Moves between tariffs are then
    counted, and their running total gives the population.
    """
    log = read_table(spark, tables_dir, "change_log")
    start = F.lit("0001-01-01").cast("date")
    export = export_versions(read_table(spark, tables_dir, "account_export")).withColumn("day", start)
    changes = change_versions(log, VALID_OPS).withColumn("day", folder_day("source_file")).where("day IS NOT NULL")
    moves = tariff_moves(last_per_day(export.unionByName(changes), "day"))

    days = log.select(folder_day("source_file").alias("day")).where("day IS NOT NULL").distinct()
    days = days.unionByName(days.limit(1).select(start.alias("day"))).agg(F.collect_set("day").alias("days"))
    grid = moves.select("tariff").distinct().join(days).select("tariff", F.explode("days").alias("day"))
    both = grid.join(moves.withColumnsRenamed({"tariff": "t", "day": "d"}), F.col("tariff").eqNullSafe(F.col("t")) & (F.col("day") == F.col("d")), "left")
    both = both.select("day", "tariff", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_joined", "n_left")))
    total = F.sum(F.col("n_joined") - F.col("n_left")).over(Window.partitionBy("tariff").orderBy("day"))
    counted = both.withColumn("n_accounts", total)
    return (counted.where((F.col("day") > start) & ((F.col("n_accounts") > 0) | (F.col("n_left") > 0)))
            .select("day", "tariff", "n_accounts", "n_joined", "n_left"))
