"""Change order, line numbering and per-key ordered windows that survive skew.

Change order is (file time, source_file, byte_offset): files are applied in
the order they were written and lines in the order they sit in a file.

Two shapes of skew are expected: one key (or one file) may hold a large share
of all lines.  A plain ``Window.partitionBy(key)`` would put such a key into a
single task, so the ordered operators here split every key into *segments*
— the lines of that key inside one byte block of one file — run the window
inside segments, summarise each segment, and carry values between segments
with a second, much smaller window over the summaries.  A segment's size is
bounded by the block size, whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.paths import file_time

# Byte range of a file that forms one segment (same scale as a file split).
BLOCK_BYTES = 64 * 1024 * 1024

ORDER = ["file_time", "source_file", "byte_offset"]


def with_file_time(df: DataFrame, path_col: str = "source_file",
                   out: str = "file_time") -> DataFrame:
    """Add the write time of each line's file (name time, else folder midnight)."""
    return df.withColumn(out, file_time(path_col))


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep one copy of each delivered line.

    A line is identified by (source_file, byte_offset), and rows sharing those
    are copies, identical in every column, so ``distinct`` keeps one of each.
    ``distinct`` groups on the row itself and runs as a hash aggregate with
    map-side combining, so a line delivered very many times reaches its
    reducer as one row per map task. ``dropDuplicates`` on the two ids would
    instead take ``first`` of every other column, which over strings forces a
    sort-based aggregate.
    """
    return df.distinct()


def block_of(offset: str | Column, block_bytes: int = BLOCK_BYTES) -> Column:
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.coalesce(F.floor(c / F.lit(block_bytes)).cast("bigint"), F.lit(-1).cast("bigint"))


def exclusive_prefix_sum(df: DataFrame, value: str, order: Sequence[str],
                         partition: Sequence[str] = (), out: str = "offset") -> DataFrame:
    """Sum of ``value`` over the rows before each row (in ``order``) of its partition.

    Without ``partition`` the window is global; use that only on tables whose
    size has a fixed bound (such as one row per day).
    """
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))


def number_lines(lines: DataFrame, global_seq: bool = False,
                 block_bytes: int = BLOCK_BYTES, copies: bool = False) -> DataFrame:
    """Number distinct lines by position: ``new_id`` within the file, ``seq`` overall.

    ``lines`` must hold one row per (source_file, byte_offset), or may hold copies of
    lines with ``copies``, which keeps one of each.  Copies then go in the sort that the
    numbers need anyway, so that whole lines are shuffled once, and no task holds its
    share of the input to compare them.  ``new_id`` is
    the 0-based rank of byte_offset within source_file.  With ``global_seq``
    also ``file_time`` and ``seq``, the 0-based rank in change order over all
    lines, are added.

    Ranks are assembled from small tables of counts: lines per (file, block),
    blocks per file, files per day and days overall, so no task ever holds more
    than one block of one file.
    """
    in_block = Window.partitionBy("source_file", "_blk").orderBy("byte_offset")
    ranked = lines.withColumn("_blk", block_of("byte_offset", block_bytes))
    if copies:
        in_block = in_block.orderBy("byte_offset", *[c for c in lines.columns if c not in ("source_file", "byte_offset")])
        ranked = (ranked.select("*", (F.dense_rank().over(in_block) - 1).alias("_r"),
                                (F.row_number().over(in_block) > F.rank().over(in_block)).alias("_copy"))
                  .where(~F.col("_copy")).drop("_copy"))
    else:
        ranked = ranked.withColumn("_r", F.row_number().over(in_block) - 1)
    blocks = ranked.groupBy("source_file", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    blocks = exclusive_prefix_sum(blocks, "_n", ["_blk"], ["source_file"], "_blk_off")
    if global_seq:
        files = (blocks.groupBy("source_file").agg(F.sum("_n").alias("_fn"))
                 .withColumn("file_time", file_time("source_file"))
                 .withColumn("_day", F.floor(F.unix_micros("file_time") / F.lit(86_400_000_000))))
        files = exclusive_prefix_sum(files, "_fn", ["file_time", "source_file"], ["_day"],
                                     "_file_off")
        days = files.groupBy("_day").agg(F.sum("_fn").alias("_dn"))
        days = exclusive_prefix_sum(days, "_dn", ["_day"], [], "_day_off")
        files = files.join(days.select("_day", "_day_off"), ["_day"], "left")
        blocks = blocks.join(
            files.select("source_file", "file_time",
                         (F.coalesce("_day_off", F.lit(0)) + F.col("_file_off")).alias("_fstart")),
            ["source_file"])
    out = ranked.join(blocks.drop("_n"), ["source_file", "_blk"])
    out = out.withColumn("new_id", (F.col("_blk_off") + F.col("_r")).cast("bigint"))
    if global_seq:
        out = out.withColumn("seq", (F.col("_fstart") + F.col("new_id")).cast("bigint"))
        out = out.drop("_fstart")
    return out.drop("_blk", "_r", "_blk_off")


def line_segments(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Non-null segment columns for change lines: ``_seg_f`` (file) and ``_seg_b`` (block).

    Rows without a file (such as export rows) all share the segment ('', -1).
    """
    return (df.withColumn("_seg_f", F.coalesce(F.col("source_file"), F.lit("")))
            .withColumn("_seg_b", block_of("byte_offset", block_bytes)))


def keyed_sequence(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   segment: Sequence[str], segment_order: Sequence[str], *,
                   lag_cols: Sequence[str] = (), lead_cols: Sequence[str] = (),
                   rank: bool = False, prior_max: str | None = None,
                   first_cols: Sequence[str] = ()) -> DataFrame:
    """Ordered per-key window values computed segment by segment.

    ``order`` totally orders the rows of a key.  ``segment`` columns are
    non-null and split a key's rows into runs that are contiguous in
    ``order``; ``segment_order`` columns are constant within a segment and
    order the segments consistently with ``order``.

    Adds, as requested:

    * ``_version``: 1-based rank of the row within its key;
    * ``_has_prev`` and ``_prev`` (struct of ``lag_cols`` of the previous row);
    * ``_has_next`` and ``_next`` (struct of ``lead_cols`` of the next row);
    * ``_prior_max``: greatest non-null ``prior_max`` over earlier rows;
    * ``_first`` (struct of ``first_cols`` of the key's first row).
    """
    keys = [key] if isinstance(key, str) else list(key)
    seg_keys = [*keys, *segment]
    w_in = Window.partitionBy(*seg_keys).orderBy(*order)
    x = df.withColumn("_rn", F.row_number().over(w_in))
    ord_struct = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    aggs = [F.count(F.lit(1)).alias("_n"),
            *[F.min(c).alias(f"_so{i}") for i, c in enumerate(segment_order)]]
    if lag_cols:
        x = x.withColumn("_prev_in", F.lag(F.struct(*lag_cols)).over(w_in))
        aggs.append(F.max(F.struct(ord_struct.alias("o"),
                                   F.struct(*lag_cols).alias("v"))).alias("_last"))
    if lead_cols:
        x = x.withColumn("_next_in", F.lead(F.struct(*lead_cols)).over(w_in))
        aggs.append(F.min(F.struct(ord_struct.alias("o"),
                                   F.struct(*lead_cols).alias("v"))).alias("_firstrow"))
    if first_cols:
        aggs.append(F.min(F.struct(ord_struct.alias("o"),
                                   F.struct(*first_cols).alias("v"))).alias("_kfirst"))
    if prior_max is not None:
        x = x.withColumn("_pm_in", F.max(prior_max).over(
            w_in.rowsBetween(Window.unboundedPreceding, -1)))
        aggs.append(F.max(prior_max).alias("_segmax"))

    summary = x.groupBy(*seg_keys).agg(*aggs)
    so = [f"_so{i}" for i in range(len(segment_order))]
    w_seg = Window.partitionBy(*keys).orderBy(*so)
    w_before = w_seg.rowsBetween(Window.unboundedPreceding, -1)
    carry = [*seg_keys, "_n"]
    if rank:
        carry.append(F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_c_n"))
    if lag_cols:
        carry.append(F.lag("_last").over(w_seg).alias("_c_last"))
    if lead_cols:
        carry.append(F.lead("_firstrow").over(w_seg).alias("_c_next"))
    if first_cols:
        carry.append(F.min("_kfirst").over(Window.partitionBy(*keys)).alias("_c_first"))
    if prior_max is not None:
        carry.append(F.max("_segmax").over(w_before).alias("_c_max"))
    summary = summary.select(*carry)

    out = x.join(summary, seg_keys)
    first_in_seg = F.col("_rn") == 1
    last_in_seg = F.col("_rn") == F.col("_n")
    drop = ["_rn", "_n"]
    if rank:
        out = out.withColumn("_version", (F.col("_c_n") + F.col("_rn")).cast("int"))
        drop.append("_c_n")
    if lag_cols:
        out = (out.withColumn("_has_prev", ~first_in_seg | F.col("_c_last").isNotNull())
               .withColumn("_prev", F.when(first_in_seg, F.col("_c_last.v"))
                           .otherwise(F.col("_prev_in"))))
        drop += ["_prev_in", "_c_last"]
    if lead_cols:
        out = (out.withColumn("_has_next", ~last_in_seg | F.col("_c_next").isNotNull())
               .withColumn("_next", F.when(last_in_seg, F.col("_c_next.v"))
                           .otherwise(F.col("_next_in"))))
        drop += ["_next_in", "_c_next"]
    if first_cols:
        out = out.withColumn("_first", F.col("_c_first.v"))
        drop.append("_c_first")
    if prior_max is not None:
        out = out.withColumn("_prior_max", F.greatest("_pm_in", "_c_max"))
        drop += ["_pm_in", "_c_max"]
    return out.drop(*drop)
