"""Versions and publishing: versioned tables, snapshots, replays, exports.

Storage layout under one workspace folder (shared storage on a cluster):

* ``versions/`` — the versioned accounts table, Parquet partitioned by
  ``run``: the export seeded as run ``base``, every later run appends its
  accepted updates as a new ``run`` partition in one write, so rerunning a
  run replaces exactly its own rows;
* ``snapshots/`` — published current states, each in a new folder; the
  ``_CURRENT`` pointer names the live one and is switched only after the
  snapshot is fully written, so readers never see a partial table and a
  reader of an older snapshot keeps reading it.

Superseded data is removed only where the same process wrote it.  Jobs that run again and again in one workspace are
in :mod:`tidemark.plans.runs`.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.paths import file_time, folder_day, utc_date_parts
from tidemark.operators import lines as L
from tidemark.operators.joins import known_only
from tidemark.operators.ordering import dedupe_lines, number_lines
from tidemark.operators.versions import VERSION_ORDER, change_versions, consolidate, latest_per_key
from tidemark.plans import storage
from tidemark.plans.state import utc
from tidemark.schema import CHANGE_COLUMNS, DATE_PARTS, KEY, PAYLOAD, STATE_COLUMNS
from tidemark.session import new_work_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table

APPLY_DAY = "2024-03-05"
MERGE_DAY = "2024-03-15"
EXPORT_SINCE = "2024-03-10 00:00:00"
EXPORT_UNTIL = "2024-03-17 00:00:00"

_S = T.StringType()
VERSION_LAYOUT = [KEY, *PAYLOAD, "new_id", "source_file", "byte_offset"]
# Stored layout: the version columns, the change's commit time and the run.
STORED_LAYOUT = [*VERSION_LAYOUT, "commit_ts"]
VERSION_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in [KEY, *PAYLOAD]]
    + [T.StructField("new_id", T.LongType()), T.StructField("source_file", _S),
       T.StructField("byte_offset", T.LongType()), T.StructField("commit_ts", T.TimestampType()),
       T.StructField("run", _S)])
UPDATE_COLUMNS = [KEY, "new_id", "source_file", "byte_offset", *PAYLOAD, "commit_ts"]
POINTER = "_CURRENT"
BUCKETS = 64
BUCKET_LAYOUT = [KEY, *PAYLOAD, "op", "source_file", "byte_offset"]
LOOKUP_KEY = "BAN0000000007"


@dataclass(frozen=True)
class Workspace:
    """Folders of one deployment of the change-apply jobs."""

    root: str

    @property
    def versions(self) -> str:
        return os.path.join(self.root, "versions")

    @property
    def snapshots(self) -> str:
        return os.path.join(self.root, "snapshots")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "workspace") -> "Workspace":
        return cls(new_work_dir(spark, purpose))


# ---- versions ---------------------------------------------------------------

def base_versions(export: DataFrame) -> DataFrame:
    """Export rows as stored versions: no line number, file or offset."""
    return export.select(KEY, *PAYLOAD, F.lit(None).cast("bigint").alias("new_id"),
                         F.lit(None).cast("string").alias("source_file"),
                         F.lit(None).cast("bigint").alias("byte_offset"),
                         F.col("exported_at").alias("commit_ts"))


def accepted_updates(export: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct 'U' lines of exported keys, numbered within their file.

    Every line of a file is numbered before filtering, so ``new_id`` is the
    line's position among all lines of its file.
    """
    numbered = number_lines(lines, copies=True)
    updates = numbered.where((F.col("op") == "U") & F.col(KEY).isNotNull())
    return known_only(updates, export, KEY)


def append_run(versions: DataFrame, root: str, run: str) -> int:
    """Write ``versions`` as partition ``run`` of the versioned table in one write.

    A rerun of the same run replaces that partition only; returns the
    number of versions now stored for the run, counted by an observation on
    the write itself rather than by reading the partition back.
    """
    written = Observation(f"append-{run}")
    out = (versions.select(*STORED_LAYOUT).withColumn("run", F.lit(run))
           .observe(written, F.count(F.lit(1)).alias("rows")))
    files.write_parquet(out, root, ["run"], mode="overwrite")
    return int(written.get["rows"])


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(root)


def append_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the versioned table with the export, append the accepted updates, read back."""
    export = storage.scan_export(spark, tables_dir)
    log = storage.scan_changes(spark, tables_dir)
    root = Workspace.fresh(spark).versions
    append_run(base_versions(export), root, "base")
    append_run(accepted_updates(export, log), root, "batch")
    return read_versions(spark, root).select(*VERSION_LAYOUT)


def bucket_of(key: str | F.Column) -> F.Column:
    """The storage bucket of a key, the same for all of its versions."""
    return F.pmod(F.hash(key), F.lit(BUCKETS)).cast("int")


def append_to_buckets(versions: DataFrame, root: str) -> None:
    """Append versions to the table stored by hash bucket of the key.

    Rows are brought together by bucket before the write, so a batch adds a
    few files to each bucket however many keys there are; Spark splits a
    bucket that a frequent key makes large.
    """
    rows = versions.select(*BUCKET_LAYOUT, bucket_of(KEY).alias("bucket")).hint("rebalance", F.col("bucket"))
    files.write_parquet(rows, root, ["bucket"], mode="append")


def read_bucketed(spark: SparkSession, root: str) -> DataFrame:
    return files.read_parquet(spark, root, T.StructType(
        [T.StructField(c, T.LongType() if c == "byte_offset" else _S) for c in BUCKET_LAYOUT]
        + [T.StructField("bucket", T.IntegerType())]))


def _in_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export and then the accepted updates, stored in buckets and read back."""
    export = storage.scan_export(spark, tables_dir)
    updates = L.filter_op(dedupe_lines(storage.scan_changes(spark, tables_dir)))
    root = Workspace.fresh(spark, "buckets").versions
    append_to_buckets(base_versions(export).withColumn("op", F.lit("I")), root)
    append_to_buckets(known_only(updates, export, KEY), root)
    return read_bucketed(spark, root)


def bucketed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned accounts table in 64 buckets of the key: few files, one bucket per account."""
    return _in_buckets(spark, tables_dir)


def versions_of(table: DataFrame, key: str) -> DataFrame:
    """All stored versions of one account, read from its bucket alone."""
    rows = table.where((F.col("bucket") == bucket_of(F.lit(key))) & (F.col(KEY) == key))
    return rows.select(KEY, *PAYLOAD, "source_file", "byte_offset")


def lookup_by_key(spark: SparkSession, tables_dir: str, key: str = LOOKUP_KEY) -> DataFrame:
    """Every stored version of one account: its export row and its accepted updates."""
    return versions_of(_in_buckets(spark, tables_dir), key)


def apply_updates(spark: SparkSession, tables_dir: str, day: str = APPLY_DAY) -> DataFrame:
    """Append one day's accepted updates to the versioned table; return them as stored."""
    export = storage.scan_export(spark, tables_dir)
    lines = storage.log_by_day(spark, tables_dir).where(storage.log_day() == day).drop(*DATE_PARTS)
    root = Workspace.fresh(spark).versions
    append_run(accepted_updates(export, lines), root, day)
    return read_versions(spark, root).where(F.col("run") == day).select(*UPDATE_COLUMNS)


# ---- snapshots ----------------------------------------------------------------

def _fs(root: str):
    import pyarrow.fs as pafs
    fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + os.path.abspath(root))
    return fs, base.rstrip("/")


def _exists(path: str) -> bool:
    import pyarrow.fs as pafs
    fs, base = _fs(path)
    return fs.get_file_info(base).type != pafs.FileType.NotFound


def put_text(folder: str, name: str, text: str) -> None:
    """Write a small file whole: under a name of its own first, then moved to its place."""
    fs, base = _fs(folder)
    fs.create_dir(base, recursive=True)
    tmp = f"{base}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp) as out:
        out.write(text.encode())
    fs.move(tmp, f"{base}/{name}")


# Folders this process wrote; no others are ever removed.
_WRITTEN: set[str] = set()


def remove_written(*folders: str) -> list[str]:
    """Remove those of the folders that this process wrote; returns the others, which stay."""
    for folder in _WRITTEN.intersection(folders):
        fs, base = _fs(folder)
        fs.delete_dir(base)
        _WRITTEN.discard(folder)
        folders = [f for f in folders if f != folder]
    return list(folders)


def write_snapshot(df: DataFrame, snapshots_root: str) -> str:
    """Write ``df`` to a new folder that no reader uses yet; returns the folder's name."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    name = f"snapshot-{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", files.COMPRESSION).parquet(os.path.join(snapshots_root, name))
    _WRITTEN.add(os.path.join(snapshots_root, name))
    return name


def publish(df: DataFrame, snapshots_root: str) -> str:
    """Write ``df`` as a new snapshot, then point readers at it.

    The pointer file is replaced only after the write succeeded.  Returns the
    new snapshot's folder.
    """
    name = write_snapshot(df, snapshots_root)
    put_text(snapshots_root, POINTER, name)
    return os.path.join(snapshots_root, name)


def current_snapshot(snapshots_root: str) -> str:
    """Folder of the live snapshot, from the pointer."""
    fs, base = _fs(snapshots_root)
    with fs.open_input_stream(f"{base}/{POINTER}") as src:
        return os.path.join(snapshots_root, src.read().decode().strip())


def read_published(spark: SparkSession, snapshots_root: str) -> DataFrame:
    return spark.read.parquet(current_snapshot(snapshots_root))


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the update-only current state as a new snapshot and read it back."""
    export = storage.scan_export(spark, tables_dir)
    log = storage.scan_changes(spark, tables_dir)
    ws = Workspace.fresh(spark)
    publish(consolidate(export, log, "update_only"), ws.snapshots)
    return read_published(spark, ws.snapshots).select(*STATE_COLUMNS)


# ---- merging a day into the previous snapshot ----------------------------------

STORED_STATE = [KEY, *PAYLOAD, "source_file", "byte_offset", "op", "file_time"]


def stored_as_versions(state: DataFrame) -> DataFrame:
    """A stored upsert state (tombstones included) as versions for a merge."""
    src = F.when(F.col("source_file").isNull(), F.lit(0)).otherwise(F.lit(1))
    return state.select(KEY, *PAYLOAD, src.alias("_src"), "file_time", "source_file",
                        "byte_offset", "op",
                        F.lit(None).cast("timestamp").alias("commit_ts"))


def merge_changes(state: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert ``lines`` into a stored state; deletes stay as tombstones.

    The stored state has one row per key, so the merge is one aggregation
    over (state + new lines) and never rereads older changes.
    """
    versions = stored_as_versions(state).unionByName(change_versions(lines))
    merged = latest_per_key(versions, KEY, VERSION_ORDER, [*PAYLOAD, "op"])
    return merged.select(*STORED_STATE)


def merge_day_into_snapshot(spark: SparkSession, tables_dir: str, day: str = MERGE_DAY
                            ) -> DataFrame:
    """Yesterday's published upsert state plus one day's changes, as a new snapshot."""
    export = storage.scan_export(spark, tables_dir)
    log = storage.log_by_day(spark, tables_dir)
    ws = Workspace.fresh(spark)
    previous = consolidate(export, log.where(storage.before_day(day)), "upsert", keep_deletes=True)
    publish(previous, ws.snapshots)
    merged = merge_changes(read_published(spark, ws.snapshots), log.where(storage.log_day() == day))
    publish(merged, ws.snapshots)
    live = read_published(spark, ws.snapshots).where(F.col("op") != "D")
    return live.select(*STATE_COLUMNS)


# ---- idempotent replay ----------------------------------------------------------

DELIVERED = "delivered"


def delivery_day() -> F.Column:
    """The day folder of a version's change file; 'none' for export rows and files outside dated folders."""
    return F.coalesce(folder_day("source_file").cast("string"), F.lit("none"))


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stored versions with ``delivered``; a filter on it reads only the partitions of its days."""
    return files.read_parquet(spark, root, T.StructType([*VERSION_SCHEMA.fields, T.StructField(DELIVERED, _S)]))


def append_new_lines(root: str, batch: DataFrame, run: str, lines: DataFrame | None = None) -> int:
    """Append the batch's versions that are not stored yet; returns their number.

    Versions are stored by delivery day, and only the days of the batch are
    read: a batch costs the same however much is stored.  The line id
    (source_file, byte_offset) is unique per version, so the anti join shuffles
    evenly however skewed the keys are.  Every attempt writes partitions of its
    own, so what earlier ones stored stays.  Where the change lines that the batch
    was made of are given, its days are taken from them, which spares making it twice.
    """
    batch = batch.select(*STORED_LAYOUT, delivery_day().alias(DELIVERED))
    if _exists(root):
        days = [r[0] for r in (batch if lines is None else lines).select(delivery_day()).distinct().collect()]
        stored = read_deliveries(batch.sparkSession, root).where(F.col(DELIVERED).isin(days) & F.col("source_file").isNotNull())
        batch = batch.join(stored.select("source_file", "byte_offset"), ["source_file", "byte_offset"], "left_anti")
    run = f"{run}-{uuid.uuid4().hex[:12]}"
    files.write_parquet(batch.withColumn("run", F.lit(run)).hint("rebalance", F.col(DELIVERED)), root, [DELIVERED, "run"], mode="append")
    return read_deliveries(batch.sparkSession, root).where(F.col("run") == run).count()


def file_order(log: DataFrame) -> DataFrame:
    """Distinct change files with their write time, for applying in change order."""
    return log.select("source_file").distinct().withColumn("file_time", file_time("source_file"))


def replay_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change files in batches, then the first three files again.

    Batches are the files up to the median file time, then the rest, in
    change order; the replayed files add nothing because every line is
    checked against the stored versions of its day before it is appended.  The
    median comes from one approximate-percentile aggregate over the distinct files.
    """
    export = storage.scan_export(spark, tables_dir)
    log = storage.scan_changes(spark, tables_dir)
    root = os.path.join(Workspace.fresh(spark).root, "deliveries")
    append_new_lines(root, base_versions(export), "base")
    delivered = file_order(log)
    mid = delivered.agg(F.percentile_approx(F.unix_micros("file_time"), 0.5)).first()[0]
    early = F.coalesce(F.unix_micros(file_time("source_file")) <= F.lit(mid), F.lit(False))
    first = delivered.orderBy("file_time", "source_file").limit(3).select("source_file")
    for run, lines in (("batch-1", log.where(early)), ("batch-2", log.where(~early)),
                       ("replay", log.join(F.broadcast(first), ["source_file"], "left_semi"))):
        append_new_lines(root, accepted_updates(export, lines), run, lines)
    return read_deliveries(spark, root).select(*STATE_COLUMNS)


# ---- periodic export of source changes ------------------------------------------

def change_window(source: DataFrame, since: F.Column, until: F.Column) -> DataFrame:
    """Distinct changes committed in (since, until]; null commit times are outside."""
    window = source.where((F.col("commit_ts") > since) & (F.col("commit_ts") <= until))
    return dedupe_lines(window)


def export_changes(spark: SparkSession, tables_dir: str, since: str = EXPORT_SINCE,
                   until: str = EXPORT_UNTIL) -> DataFrame:
    """Export one commit-time window of the source's changes into dated folders.

    The window filter is pushed into the scan of the source table, which is
    read in parallel splits; rows land in year/month/day folders of their
    commit date, so adjacent windows write disjoint rows.
    """
    source = read_table(spark, tables_dir, "change_log").select(*CHANGE_COLUMNS)
    rows = change_window(source, utc(since), utc(until))
    rows = rows.select(*CHANGE_COLUMNS, *utc_date_parts("commit_ts"))
    out = new_work_dir(spark, "raw-export")
    files.write_parquet(rows, out, DATE_PARTS, mode="append")
    schema = T.StructType(list(storage.CHANGE_SCHEMA.fields) + storage.DATE_PART_FIELDS)
    return files.read_parquet(spark, out, schema).select(*CHANGE_COLUMNS, *DATE_PARTS)
