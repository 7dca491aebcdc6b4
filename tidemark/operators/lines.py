"""Line-level operators on the change log: op filters, validation, routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.versions import VALID_OPS, op_is
from tidemark.schema import KEY

# Account keys: 'BAN' followed by exactly ten digits.
ACCOUNT_KEY_PATTERN = r"^BAN[0-9]{10}\z"

OPERATIONAL_COLUMNS = ["op", "year", "month", "day"]


def filter_op(changes: DataFrame, ops: Sequence[str] = ("U",)) -> DataFrame:
    """Rows whose op code is exactly one of ``ops`` (case-sensitive, untrimmed)."""
    return changes.where(op_is(ops))


def drop_columns(df: DataFrame, names: Sequence[str] = OPERATIONAL_COLUMNS) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*names)


def with_copies(changes: DataFrame) -> DataFrame:
    """One row per delivered line with ``copies``, how often it was delivered.

    Copies of a line are identical rows, so grouping on every column is the
    same as grouping on (source_file, byte_offset) and keeps a hash aggregate
    with map-side combining.
    """
    return changes.groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("copies"))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else null."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(list(checks)):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def quarantine_reason() -> Column:
    """Why a change line cannot be applied, in order of precedence; null if it can."""
    return first_failure([
        ("null_key", F.col(KEY).isNull()),
        ("bad_op", ~F.coalesce(op_is(VALID_OPS), F.lit(False))),
        ("null_order", F.col("commit_ts").isNull()),
        ("bad_key", ~F.regexp_like(F.col(KEY), F.lit(ACCOUNT_KEY_PATTERN))),
    ])


def update_only_reject_reason(known_flag: str = "_known") -> Column:
    """Why a line is not applied in update-only mode; null for accepted updates."""
    valid_op = F.coalesce(op_is(VALID_OPS), F.lit(False))
    return first_failure([
        ("null_key", F.col(KEY).isNull()),
        ("bad_op", ~valid_op),
        ("not_update", F.col("op") != "U"),
        ("unknown_key", ~F.col(known_flag)),
    ])
