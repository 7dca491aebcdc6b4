"""How many live accounts each tariff has, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.versions import VERSION_ORDER
from tidemark.schema import KEY


def last_per_day(versions: DataFrame, *days: str) -> DataFrame:
    """Each account's last version ``v`` per value of the day columns: a busy account is one row a day."""
    return versions.groupBy(KEY, *days).agg(F.max(F.struct(*VERSION_ORDER, "op", "tariff")).alias("v"))


def tariff_moves(last: DataFrame) -> DataFrame:
    """Accounts that joined and left each tariff on each ``day``, from their last versions ``v`` per day.

    The version that counts is the last in change order of all days so far.  An account
    whose version is a delete is in no tariff; null is a tariff of its own.
    """
    last = last.groupBy(KEY, "day").agg(F.max("v").alias("v"))
    by_day = Window.partitionBy(KEY).orderBy("day")
    state = last.select(KEY, "day", F.max("v").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("v"))
    place = state.select(KEY, "day", F.when(F.col("v.op") != "D", F.struct("v.tariff")).alias("now"))
    place = place.withColumn("before", F.lag("now").over(by_day))
    moved = place.where(~F.col("now").eqNullSafe(F.col("before")))
    joined = moved.where("now IS NOT NULL").select("day", "now.tariff", F.lit(1).alias("j"), F.lit(0).alias("l"))
    left = moved.where("before IS NOT NULL").select("day", "before.tariff", F.lit(0).alias("j"), F.lit(1).alias("l"))
    return joined.unionByName(left).groupBy("day", "tariff").agg(F.sum("j").alias("n_joined"), F.sum("l").alias("n_left"))


def daily_counts(last: DataFrame, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """``n_accounts`` per tariff that has any, for every calendar day from the first to the last.

    Without days there are no rows.
    """
    by_day = Window.partitionBy("tariff").orderBy("day")
    day = lambda value: F.lit(value).cast("date")
    counts = tariff_moves(last).select(
        "tariff", F.sum(F.col("n_joined") - F.col("n_left")).over(by_day).alias("n_accounts"),
        F.greatest("day", day(first_day)).alias("since"),
        F.least(F.date_sub(F.lead("day").over(by_day), 1), day(last_day)).alias("until"))
    held = counts.where((F.col("n_accounts") > 0) & (F.col("since") <= F.col("until")) & day(last_day).isNotNull())
    return held.select(F.explode(F.sequence("since", "until")).alias("day"), "tariff", "n_accounts")
