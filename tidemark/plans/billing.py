"""Metered use, billed by the tariff that an account was on when each reading was taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.versions import VALID_OPS, VERSION_ORDER, change_versions, export_versions
from tidemark.schema import KEY

_HOUR_US = 3_600_000_000


def _hour(time: str) -> Column:
    """The hour that a time lies in; a null time comes before all hours."""
    return F.coalesce(F.floor(F.unix_micros(time) / F.lit(_HOUR_US)).cast("bigint"), F.lit(-(1 << 62)))


def usable_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings that name an account, a time and a finite amount."""
    known = F.col(KEY).isNotNull() & F.col("read_at").isNotNull()
    finite = ~F.isnan("usage") & (F.abs("usage") < float("inf"))
    return readings.select("reading_id", KEY, "read_at", "usage").where(known & finite).distinct()


def tariffs_by_hour(export: DataFrame, log: DataFrame) -> DataFrame:
    """Per account and hour, the versions that came into force (``within``) and the ``last`` of them.

    Lines of one file time come into force together, so of these only the last counts:
    a busy account has at most one version per change file.  Export rows are in force
    from the start; lines of unknown time never are.
    """
    version = F.struct(*VERSION_ORDER, "op", "tariff")
    changes = change_versions(log, VALID_OPS, ["tariff"]).where("file_time IS NOT NULL")
    versions = export_versions(export, ["tariff"]).unionByName(changes)
    newest = versions.groupBy(KEY, "file_time").agg(F.max(version).alias("v"))
    return newest.groupBy(KEY, _hour("file_time").alias("hour")).agg(F.collect_list("v").alias("within"), F.max("v").alias("last"))


def usage_by_tariff(readings: DataFrame, export: DataFrame, log: DataFrame) -> DataFrame:
    """Total the readings of each account by the tariff in force when they were taken.

    ``readings`` has ``reading_id``, ``account_id``, ``read_at`` and ``usage``; copies count
    once, and readings without an account, time or finite amount are left out.  A
    reading is not ``billable`` if its account did not exist yet or was deleted; its
    tariff is then null, as is that of an account without a tariff.

    Readings meet their account's versions hour by hour.  What an hour inherits from
    earlier ones is found over one row per account and hour, so the readings
    themselves are never ordered, and Spark can split those of a busy account.
    """
    readings = usable_readings(readings).withColumn("hour", _hour("read_at"))
    hours = readings.select(KEY, "hour").distinct().join(tariffs_by_hour(export, log), [KEY, "hour"], "full")
    before = Window.partitionBy(KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(KEY, "hour", "within", F.max("last").over(before).alias("inherited"))

    read = readings.join(hours, [KEY, "hour"])
    started = F.array_max(F.filter("within", lambda v: (v["_src"] == 0) | (v["file_time"] <= F.col("read_at"))))
    read = read.select(KEY, "usage", F.greatest("inherited", started).alias("v"))
    read = read.withColumn("billable", F.coalesce(F.col("v.op") != "D", F.lit(False)))
    return (read.groupBy(KEY, "billable", F.when(F.col("billable"), F.col("v.tariff")).alias("tariff"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("usage").alias("usage")))
