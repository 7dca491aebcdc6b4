"""Consolidation and monitoring over change files arriving in a landing folder.

Change files land in a folder as they are delivered; a run starts the query
from its checkpoint, processes every file not yet committed
(``Trigger.availableNow``) and stops.  Progress (the files read and the
aggregation state) lives in the checkpoint, so a restarted run skips files
already committed and a file delivered again changes nothing.

State is a streaming aggregation keyed by account: per key the greatest
``struct(change order..., op, payload...)`` seen so far.  The maximum is
idempotent, so duplicate lines and re-read batches cannot change it, and no
watermark is used, so no late change is ever dropped.  Each micro-batch
emits the keys it changed; ``foreachBatch`` writes them to a folder named by
the batch id, overwriting on retry, which makes every batch write
idempotent.  Readers combine the export with the newest emitted row per key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.paths import file_time, folder_day
from tidemark.operators.versions import (VALID_OPS, VERSION_ORDER, export_versions,
                                         latest_per_key, op_is)
from tidemark.schema import CHANGE_SCHEMA, KEY, PAYLOAD, STATE_COLUMNS

# A delivery may be older than any other by this much and is still read.
MAX_FILE_AGE = "36500d"

_MODES = {"update_only": ("U",), "upsert": VALID_OPS}


def change_stream(spark: SparkSession, landing: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The change lines of the Parquet files arriving in ``landing``.

    A file is read however old its modification time is.  One batch takes all
    files that have arrived unless ``max_files_per_trigger`` is given.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
    return write


def _run(query_df: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    q = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(_batch_writer(out)).trigger(availableNow=True).start())
    q.awaitTermination()


def state_updates(changes: DataFrame, ops: Sequence[str]) -> DataFrame:
    """Per key, the winning change so far as ``_w`` (order, op and payload)."""
    valid = changes.where(op_is(ops) & F.col(KEY).isNotNull())
    versions = valid.select(KEY, F.struct(
        F.lit(1).alias("_src"), file_time("source_file").alias("file_time"), "source_file",
        "byte_offset", "op", *PAYLOAD).alias("v"))
    return versions.groupBy(KEY).agg(F.max("v").alias("_w"))


def run_state(spark: SparkSession, landing: str, out: str, checkpoint: str,
              mode: str = "update_only") -> None:
    """One run of the consolidation stream: process all arrived files, then stop."""
    _run(state_updates(change_stream(spark, landing), _MODES[mode]), out, checkpoint)


def read_state(spark: SparkSession, out: str, export: DataFrame,
               mode: str = "update_only") -> DataFrame:
    """The consolidated table: export rows overlaid by the newest emitted change per key.

    Delete markers stay in the stored rows; upsert mode drops keys whose
    winner is a delete, update-only mode keeps exported keys only.
    """
    schema = T.StructType([T.StructField(KEY, T.StringType()),
                           T.StructField("_w", state_updates_schema()),
                           T.StructField("batch_id", T.LongType())])
    emitted = spark.read.schema(schema).parquet(out)
    changes = emitted.select(KEY, "_w.*").drop("commit_ts")
    versions = export_versions(export).drop("commit_ts").unionByName(changes)
    state = latest_per_key(versions, KEY, VERSION_ORDER, [*PAYLOAD, "op"],
                           {"_exported": F.max(F.col("_src") == 0)})
    if mode == "update_only":
        state = state.where("_exported")
    else:
        state = state.where(F.col("op") != "D")
    return state.select(*STATE_COLUMNS)


def state_updates_schema() -> T.StructType:
    s = T.StringType()
    return T.StructType(
        [T.StructField("_src", T.IntegerType(), False), T.StructField("file_time", T.TimestampType()),
         T.StructField("source_file", s), T.StructField("byte_offset", T.LongType()),
         T.StructField("op", s)] + [T.StructField(c, s) for c in PAYLOAD])


def line_counts(changes: DataFrame) -> DataFrame:
    """Running count of distinct valid lines per folder day and op.

    Line ids seen are kept in the de-duplication state (no watermark, so a
    late or re-delivered line is recognised however late it comes).
    """
    lines = changes.where(op_is(VALID_OPS)).select(
        folder_day("source_file").alias("day"), "op", "source_file", "byte_offset")
    return (lines.dropDuplicates(["source_file", "byte_offset"])
            .groupBy("day", "op").agg(F.count(F.lit(1)).alias("n_lines")))


def run_counts(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    _run(line_counts(change_stream(spark, landing)), out, checkpoint)


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted count of every (day, op)."""
    emitted = spark.read.parquet(out)
    latest = emitted.groupBy("day", "op").agg(
        F.max(F.struct("batch_id", "n_lines")).alias("_w"))
    return latest.select("day", "op", F.col("_w.n_lines").alias("n_lines"))
