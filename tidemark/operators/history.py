"""Version-by-version views of keys: history, column changes, late lines.

All of them need each row's neighbours within its key in change order; they
use :func:`tidemark.operators.ordering.keyed_sequence`, which splits hot keys
into bounded segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import BLOCK_BYTES, keyed_sequence, line_segments
from tidemark.operators.versions import VERSION_ORDER
from tidemark.schema import KEY, PAYLOAD

SEGMENT = ["_seg_f", "_seg_b"]
SEGMENT_ORDER = ["_src", "file_time", "_seg_f", "_seg_b"]


def sequence_versions(versions: DataFrame, key: str = KEY, block_bytes: int = BLOCK_BYTES,
                      **wanted) -> DataFrame:
    """:func:`keyed_sequence` over a version set in change order (export rows first)."""
    return keyed_sequence(line_segments(versions, block_bytes), key, VERSION_ORDER, SEGMENT,
                          SEGMENT_ORDER, **wanted).drop(*SEGMENT)


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def changed_payload_columns(df: DataFrame, payload: Sequence[str] = PAYLOAD) -> Column:
    """Names of payload columns that differ from the previous version (``_prev``)."""
    names = [F.when(null_safe_differs(F.col(c), F.col(f"_prev.{c}")), F.lit(c)) for c in payload]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def updates_against_previous(versions: DataFrame, payload: Sequence[str] = PAYLOAD,
                             key: str = KEY, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each update of an exported key with ``changed``: payload columns it alters.

    ``versions`` holds export rows (``_src`` 0) and 'U' lines (``_src`` 1).
    Keys without an export row are dropped here, after the segmented window,
    so no join with the export is needed on the skewed change side.
    """
    seq = sequence_versions(versions, key, block_bytes, lag_cols=list(payload),
                            first_cols=["_src"])
    updates = seq.where((F.col("_first._src") == 0) & (F.col("_src") == 1))
    return updates.withColumn("changed", changed_payload_columns(updates, payload))


def late_lines(lines: DataFrame, key: str = KEY, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Lines whose commit time is older than one already seen earlier for the key.

    Adds ``max_prior_ts``, the greatest commit time of the key's earlier lines.
    """
    seq = sequence_versions(lines, key, block_bytes, prior_max="commit_ts")
    return (seq.withColumnRenamed("_prior_max", "max_prior_ts")
            .where(F.col("max_prior_ts") > F.col("commit_ts")))
