"""Jobs that read the tiers with explicit schemas and write them back.

Writers put their output in a fresh folder under the session's checkpoint
folder (shared storage on a cluster) and return what they wrote, read back,
so a job's result is the stored data itself.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.checks import json_field_type
from tidemark.functions.paths import folder_date_parts
from tidemark.operators.ordering import dedupe_lines, number_lines
from tidemark.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, DATE_PARTS, EXPORT_SCHEMA, KEY
from tidemark.session import new_work_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table, table_path

LOG = logging.getLogger(__name__)
DAY = "2024-03-05"

_S = T.StringType()
DATE_PART_FIELDS = [T.StructField(c, _S) for c in DATE_PARTS]
SEQUENCED_SCHEMA = T.StructType(
    [T.StructField("new_id", T.LongType())] + list(CHANGE_SCHEMA.fields) + DATE_PART_FIELDS)
SEQUENCED_COLUMNS = [f.name for f in SEQUENCED_SCHEMA.fields]

# Rows per output file of a key folder; a key larger than this gets more files.
MAX_ROWS_PER_FILE = 1_000_000

# Copies of change logs in day partitions that this process wrote.
_DAY_COPIES: dict[tuple, str] = {}


def scan_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as delivered, read with its explicit schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(tables_dir, "account_export"))


def scan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered change lines with their explicit schema, copies included."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(table_path(tables_dir, "change_log"))


def scan_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row and value exactly as delivered."""
    return scan_export(spark, tables_dir)


def scan_change_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered change line with its file and position, copies included.

    Raw change-file folders are read by :func:`tidemark.sources.files.read_change_files`;
    this job reads the delivered log table, which carries the same columns.
    """
    return scan_changes(spark, tables_dir).select(*CHANGE_COLUMNS)


def with_date_parts(df: DataFrame) -> DataFrame:
    return df.select("*", *folder_date_parts("source_file"))


def store_by_day(log: DataFrame, path: str) -> None:
    """Write change lines in one partition per day folder; Spark splits a large day."""
    rows = with_date_parts(log).hint("rebalance", *[F.col(c) for c in DATE_PARTS])
    files.write_parquet(rows, path, DATE_PARTS)


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    return files.read_parquet(spark, path, T.StructType(list(CHANGE_SCHEMA.fields) + DATE_PART_FIELDS))


def log_day() -> Column:
    """The day folder of a stored line, as '2024-03-05'; empty without one.

    Filters on it read only the partitions of the days they keep."""
    return F.concat_ws("-", *DATE_PARTS)


def before_day(day: str) -> Column:
    return F.col("year").isNotNull() & (log_day() < day)


def log_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log from its copy in day partitions.

    The copy is written when first asked for, and again when the log's files have changed."""
    path = table_path(tables_dir, "change_log")
    state = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first())
    key = (spark.sparkContext.applicationId, path, *state)
    if key not in _DAY_COPIES:
        out = new_work_dir(spark, "by-day")
        store_by_day(scan_changes(spark, tables_dir), out)
        _DAY_COPIES[key] = out
    return read_by_day(spark, _DAY_COPIES[key])


def scan_partition_pruned(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """The change lines of one day folder, read from that day's partition alone."""
    return log_by_day(spark, tables_dir).where(log_day() == day).select(*CHANGE_COLUMNS)


def date_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of each distinct change line, from its dated folder."""
    lines = dedupe_lines(scan_changes(spark, tables_dir).select("source_file", "byte_offset"))
    return with_date_parts(lines)


def sequenced(log: DataFrame) -> DataFrame:
    """Distinct lines numbered within their file, with date partitions."""
    return with_date_parts(number_lines(log, copies=True)).select(*SEQUENCED_COLUMNS)


def write_sequenced(df: DataFrame, path: str) -> None:
    """Write the sequenced log as header CSV, one partition per day folder."""
    files.write_csv(df.select(*SEQUENCED_COLUMNS), path, DATE_PARTS)


def read_sequenced(spark: SparkSession, path: str) -> DataFrame:
    return files.read_csv(spark, path, SEQUENCED_SCHEMA).select(*SEQUENCED_COLUMNS)


def store_sequenced(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Sequence the lines of every change file into the sequenced tier; returns it as stored."""
    out = new_work_dir(spark, "sequenced")
    write_sequenced(sequenced(lines), out)
    return read_sequenced(spark, out)


def sequence_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log, sequenced and stored."""
    return store_sequenced(spark, scan_changes(spark, tables_dir))


def write_sequenced_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequenced log written as partitioned header CSV and read back."""
    return sequence_log(spark, tables_dir)


def write_columnar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log as zstd Parquet partitioned by change day, read back."""
    out = new_work_dir(spark, "columnar")
    files.write_parquet(with_date_parts(scan_changes(spark, tables_dir)), out, DATE_PARTS)
    schema = T.StructType(list(CHANGE_SCHEMA.fields) + DATE_PART_FIELDS)
    return files.read_parquet(spark, out, schema).select(*CHANGE_COLUMNS, *DATE_PARTS)


def write_by_key(df: DataFrame, path: str, key: str = KEY,
                 max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """One folder per key value with a bounded number of files in each.

    Rows are hash-partitioned on the key first, so a key's rows sit in one
    task and its folder gets one file, or more when it exceeds
    ``max_rows_per_file``.
    """
    files.write_key_folders(df, path, key, max_rows_per_file)


def read_by_key(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_by_key`; the key keeps its text (no type inference)."""
    return files.read_key_folders(spark, path, schema)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export written with one folder per account and read back losslessly."""
    out = new_work_dir(spark, "by-key")
    write_by_key(scan_export(spark, tables_dir), out)
    return read_by_key(spark, out, EXPORT_SCHEMA)


def non_null_columns(df: DataFrame, keep: list[str] = (KEY,)) -> list[str]:
    """Columns of ``df`` holding at least one value (all, when ``df`` is empty).

    One aggregation counts the values of every column at once.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    if counts["__rows"] == 0:
        return list(df.columns)
    return [c for c in df.columns if c in keep or counts[c] > 0]


def drop_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export without columns that are null in every row (key kept)."""
    export = scan_export(spark, tables_dir)
    return export.select(*non_null_columns(export))


def export_mapping(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, str]]:
    """(src_name, dst_name, dst_type) for the export, in output order (schema metadata)."""
    rows = (read_table(spark, tables_dir, "column_mappings")
            .where(F.col("table_name") == "account_export")
            .select("position", "src_name", "dst_name", "dst_type").distinct()
            .orderBy("position").collect())
    return [(r["src_name"], r["dst_name"], r["dst_type"]) for r in rows]


def typed_export(export: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Export columns renamed and cast as mapped; failed casts become null."""
    cols = []
    for src, dst, dst_type in mapping:
        if src not in export.columns:
            raise ValueError(f"column mapping names a missing source column: {src}")
        c = F.col(src) if dst_type == "string" else F.col(src).try_cast(dst_type)
        cols.append(c.alias(dst))
    return export.select(*cols)


def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the versioned table: typed export, empty columns dropped, one folder per key.

    Returns the table as written; the number of rows loaded is logged.
    """
    mapping = export_mapping(spark, tables_dir)
    typed = typed_export(scan_export(spark, tables_dir), mapping)
    typed = typed.select(*non_null_columns(typed))
    out = new_work_dir(spark, "snapshot-load")
    loaded = Observation()
    write_by_key(typed.observe(loaded, F.count("*").alias("rows")), out)
    LOG.info("loaded %s accounts", loaded.get.get("rows", 0))
    return read_by_key(spark, out, typed.schema)


def resolve_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """attrs.k split by JSON type into struct<long, string>; null when absent or JSON null."""
    export = scan_export(spark, tables_dir)
    kind = json_field_type("attrs", "k")
    v = F.try_variant_get(F.try_parse_json("attrs"), F.lit("$.k"), "variant")
    k = F.when(kind.isin("number", "string"), F.struct(
        F.when(kind == "number", F.try_variant_get(v, F.lit("$"), "bigint")).alias("long"),
        F.when(kind == "string", F.try_variant_get(v, F.lit("$"), "string")).alias("string")))
    return export.select(KEY, k.alias("k"))
