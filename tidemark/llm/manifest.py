"""A tree of digests over a table, by which any row can be proved to belong to it unchanged.

Every row is a leaf.  The leaves of a group, in order, are hashed in runs of ``FANOUT``
to their parents, these again, until one digest stands for the group; the digests of all
groups make one for the table in the same way.  A row is checked by folding it up to
that root with the digests beside its path, without reading any other row.

A level is a pivot: conditional aggregates spread the children of each parent into one
column per slot.  All columns together hash to the parent; leaving out a child's own
column gives its siblings.  No group is ordered in one task: places come from a range
partitioning of the table and the row counts of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import written

FANOUT = 16
_PATH = "array<struct<before: string, after: string>>"
#: Bits of a monotonically increasing id that number the rows of one partition.
_ROW_BITS = 33


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of values that say their length in bytes, so that none can run into the next; null is a dash."""
    told = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*told), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``group``, from 0, and the group's ``size``."""
    order = ["group", *order]
    ranged = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("part", F.shiftright("at", _ROW_BITS))
    parts = ranged.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    parts = parts.select("group", "part", "first", F.sum("n").over(group).alias("size"),
                         (F.sum("n").over(group.orderBy("part")) - F.col("n")).alias("before"))
    return (ranged.join(parts, ["group", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before"))
            .drop("at", "part", "first", "before"))


def _slots(wanted=lambda slot: F.lit(True)) -> Column:
    """The digests of the wanted slots, one after another."""
    return F.concat_ws("", *(F.when(wanted(F.lit(k)), F.col(f"slot{k}")) for k in range(FANOUT)))


def _levels(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top digest of each group, and the pivot of every level from the leaves up.

    ``nodes`` have ``group``, ``place``, ``size`` and ``digest``."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tops, levels = nodes.where("size = 1").select("group", "digest"), []
    while largest > 1:
        slot = F.pmod("place", F.lit(FANOUT))
        pivot = nodes.where("size > 1").groupBy("group", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.max("size") / FANOUT).alias("size"), *(F.max(F.when(slot == k, F.col("digest"))).alias(f"slot{k}") for k in range(FANOUT)))
        levels.append(written(pivot))
        nodes = levels[-1].select("group", "place", "size", F.sha2(_slots(), 256).alias("digest"))
        tops = tops.unionByName(nodes.where("size = 1").select("group", "digest"))
        largest = -(-largest // FANOUT)
    return tops, levels


def _with_paths(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add the ``path`` of each node: per level, the digests before and after it among its siblings."""
    own, none = F.pmod("place", F.lit(FANOUT)), F.array().cast(_PATH)
    if not levels:
        return nodes.withColumn("path", none)
    above = _with_paths(levels[0].select("group", "place"), levels[1:]).withColumnRenamed("path", "above")
    pivot = levels[0].join(above, ["group", "place"]).withColumnRenamed("place", "parent").drop("size")
    found = nodes.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(pivot, ["group", "parent"], "left")
    beside = F.struct(_slots(lambda k: k < own).alias("before"), _slots(lambda k: k > own).alias("after"))
    path = F.when(F.col("above").isNull(), none).otherwise(F.concat(F.array(beside), F.col("above")))
    return found.select(*nodes.columns, path.alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path give."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proved_rows(rows: DataFrame, fields: list[str], group: str, order: str, claimed: dict[str, str] | None = None) -> DataFrame:
    """Digests of every row, its group and the table, and whether the row as claimed belongs there.

    A leaf is the digest of ``fields``; leaves of one ``group`` stand by ``order``, null first,
    equal ones by digest, and groups by name, null first.  ``claimed`` names columns that hold a
    field's value as someone presents it; without any, rows are checked against themselves.

    Returns the ``order`` column, ``leaf``, ``subroot``, ``root``, ``path`` (per level, the digests
    before and after), ``folded_root`` of the row as claimed and ``verified``, whether it equals
    ``root``.  Repeated rows are leaves of their own; an empty table has no rows; other columns are ignored.
    """
    claimed = claimed or {}
    leaf, told = row_digest([F.col(f) for f in fields]), row_digest([F.col(claimed.get(f, f)) for f in fields])
    leaves = written(rows.select(F.col(order).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
                                 leaf.alias("digest"), told.alias("told")))
    leaves = _numbered(leaves, ["key", "digest"])
    tops, levels = _levels(leaves)
    groups = _numbered(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), ["name"])
    roots, above = _levels(groups)
    root = roots.first()
    top = _with_paths(groups, above).select(F.col("name").alias("group"), F.col("digest").alias("subroot"),
                                            F.lit(root and root["digest"]).alias("root"), F.col("path").alias("beyond"))
    found = _with_paths(leaves, levels).join(top, "group").withColumn("path", F.concat("path", "beyond"))
    return (found.select(F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path", folded(F.col("told"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests beside a path, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
