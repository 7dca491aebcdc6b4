"""Version sets and consolidation: the newest version of every key.

A *version* is either an export row (ordered before every change) or a change
line.  Consolidation picks, per key, the version that is last in change order
with a single aggregation: ``max(struct(order..., payload...))``.  The maximum
is computed partially on the map side before the shuffle, so a key holding a
large share of the log reaches the reducer as one row per map task, and no
per-key sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.paths import file_time
from tidemark.schema import KEY, PAYLOAD

VERSION_ORDER = ["_src", "file_time", "source_file", "byte_offset"]
VALID_OPS = ("I", "U", "D")


def export_versions(export: DataFrame, payload: Sequence[str] = PAYLOAD,
                    key: str = KEY) -> DataFrame:
    """Export rows as versions: op 'I', no file, ordered before all changes."""
    return export.select(
        key, *payload, F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("file_time"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("byte_offset"),
        F.lit("I").alias("op"), F.col("exported_at").alias("commit_ts"))


def op_is(ops: Sequence[str]) -> Column:
    """Exact, case-sensitive op code test (' U', 'u' and null do not match)."""
    return F.col("op").isin(list(ops))


def change_versions(changes: DataFrame, ops: Sequence[str] = VALID_OPS,
                    payload: Sequence[str] = PAYLOAD, key: str = KEY) -> DataFrame:
    """Change lines with one of ``ops`` and a non-null key, as versions."""
    return changes.where(op_is(ops) & F.col(key).isNotNull()).select(
        key, *payload, F.lit(1).alias("_src"), file_time("source_file").alias("file_time"),
        "source_file", "byte_offset", "op", "commit_ts")


def latest_per_key(versions: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   values: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """The row that is greatest in ``order`` for each key, with ``values``.

    Ties in ``order`` only occur between identical copies of a line, so the
    pick is deterministic.  ``extra`` aggregates are computed in the same pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = [*order, *[v for v in values if v not in order]]
    extra = extra or {}
    agg = versions.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_w"),
                                      *[c.alias(n) for n, c in extra.items()])
    return agg.select(*keys, *[F.col(f"_w.{f}").alias(f) for f in fields], *extra)


def consolidate(export: DataFrame, changes: DataFrame, mode: str = "update_only",
                as_of: Column | None = None, keep_deletes: bool = False,
                payload: Sequence[str] = PAYLOAD, key: str = KEY,
                with_exported: bool = False) -> DataFrame:
    """Current row of every key after applying the changes to the export.

    ``update_only``: only op 'U' for keys present in the export applies.
    ``upsert``: 'I', 'U' and 'D' apply to any key; a key whose last version is
    'D' is removed (kept as a tombstone with ``keep_deletes``).
    ``inserts``: like upsert but deletes are ignored.
    ``as_of`` keeps only changes whose file time is at or before it.

    Returns key, payload, source_file, byte_offset (null for export rows),
    ``op`` / ``file_time`` when ``keep_deletes`` is set and ``exported`` when
    ``with_exported`` is set.
    """
    ops = {"update_only": ("U",), "upsert": VALID_OPS, "inserts": ("I", "U")}[mode]
    ch = change_versions(changes, ops, payload, key)
    if as_of is not None:
        ch = ch.where(F.col("file_time") <= as_of)
    versions = export_versions(export, payload, key).unionByName(ch)
    extra = {"_exported": F.max(F.col("_src") == 0)}
    state = latest_per_key(versions, key, VERSION_ORDER, [*payload, "op"], extra)
    if mode == "update_only":
        state = state.where("_exported")
    if mode == "upsert" and not keep_deletes:
        state = state.where(F.col("op") != "D")
    cols = [key, *payload, "source_file", "byte_offset"]
    if keep_deletes:
        cols += ["op", "file_time"]
    if with_exported:
        cols.append(F.col("_exported").alias("exported"))
    return state.select(*cols)
