"""Which accounts belong to one customer, and what each tariff's published counts should have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.paths import folder_day, utc_date
from tidemark.operators.graph import components
from tidemark.operators.population import daily_counts, last_per_day
from tidemark.operators.versions import VALID_OPS, change_versions, consolidate, export_versions
from tidemark.schema import KEY
from tidemark.session import new_work_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table, written

CONTACTS = ["email", "phone"]
COUNTS_SCHEMA = T.StructType([T.StructField("tariff", T.StringType()), T.StructField("n_accounts", T.LongType()),
                              T.StructField("day", T.DateType())])


# ---- accounts of one customer ---------------------------------------------------

def link_by_contact(accounts: DataFrame) -> DataFrame:
    """Accounts that share an email or phone with another, with their group and its size.

    Emails are compared in lower case, both without outer spaces; null and blank ones
    link nothing.  A contact links each of its accounts to the first of them, so one
    that very many accounts share adds one edge per account and no pairs.
    """
    contact = F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
                                F.struct(F.lit("phone").alias("kind"), F.trim("phone").alias("value"))))
    held = written(accounts.select(KEY, contact.alias("c")).select(KEY, "c.*").where("value <> ''"))
    first = held.groupBy("kind", "value").agg(F.min(KEY).alias("b"), F.max(KEY).alias("last")).where("b < last")
    edges = held.join(first.drop("last"), ["kind", "value"]).select(F.col(KEY).alias("a"), "b").where("a <> b")
    groups = components(edges)
    sizes = groups.groupBy("component").agg(F.count("*").alias("n_accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias(KEY), F.col("component").alias("group_id"), "n_accounts")


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live accounts that probably belong to one customer, directly or through other accounts."""
    live = consolidate(read_table(spark, tables_dir, "account_export"), read_table(spark, tables_dir, "change_log"),
                       "upsert", payload=CONTACTS)
    return link_by_contact(live)


# ---- published counts -----------------------------------------------------------

def published_counts(spark: SparkSession, root: str) -> DataFrame:
    return files.read_parquet(spark, root, COUNTS_SCHEMA)


def publish_counts(counts: DataFrame, root: str) -> None:
    """Write the counts of some days, each into its own partition; other days stay as they are."""
    files.write_parquet(counts.select(*COUNTS_SCHEMA.names).repartition("day"), root, ["day"])


def restate(spark: SparkSession, root: str, corrected: DataFrame) -> DataFrame:
    """Replace the published days whose counts were wrong; returns the counts that changed.

    A tariff that has no accounts after all stays in its day with a count of 0.  Running
    it again changes nothing; after a stop it replaces the days that are still wrong.
    """
    of = lambda counts, name: counts.select("day", "tariff", F.col("n_accounts").alias(name))
    sides = of(published_counts(spark, root), "n_reported").unionByName(of(corrected, "n_corrected"), allowMissingColumns=True)
    both = written(sides.groupBy("day", "tariff").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_reported", "n_corrected"))))
    wrong = both.where("n_reported <> n_corrected")
    if not wrong.isEmpty():
        days = both.join(wrong.select("day").distinct(), "day", "left_semi")
        publish_counts(days.withColumnRenamed("n_corrected", "n_accounts"), root)
    return wrong


def restated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of accounts per tariff that late change files made wrong, as published and as corrected.

    A day is first counted with the files that had arrived by its end, which is what was
    known when it was published, and then with all files of the days up to it.  A file
    without a listed arrival counts as punctual.
    """
    log = read_table(spark, tables_dir, "change_log")
    arrivals = read_table(spark, tables_dir, "file_arrivals").groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    changes = (change_versions(log, VALID_OPS, ["tariff"]).withColumn("due", folder_day("source_file")).where("due IS NOT NULL")
               .join(arrivals, "source_file", "left").withColumn("known", F.greatest("due", utc_date("arrived_at"))))
    start = F.lit("0001-01-01").cast("date")
    export = export_versions(read_table(spark, tables_dir, "account_export"), ["tariff"]).withColumns({"due": start, "known": start})
    last = written(last_per_day(export.unionByName(changes, allowMissingColumns=True), "due", "known"))
    first_day, last_day = log.select(folder_day("source_file").alias("day")).agg(F.min("day"), F.max("day")).first()
    counts = lambda day: daily_counts(last.withColumn("day", F.col(day)), first_day, last_day)
    root = new_work_dir(spark, "tariff-counts")
    publish_counts(counts("known"), root)
    return restate(spark, root, counts("due"))
