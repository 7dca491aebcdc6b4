"""Segmented ordering operators agree with plain windows, whatever the block size.

The inputs are small rows built here, with one hot key spread over many files
and blocks, null payloads, a null commit time and copies of lines.
"""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.paths import file_time
from tidemark.operators.history import late_lines, sequence_versions
from tidemark.operators.ordering import dedupe_lines, number_lines


def _lines(spark):
    rows = []
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for f in range(6):
        name = (f"cdc/2024/03/0{f % 3 + 1}/2024030{f % 3 + 1}-0{f}0000000-x.csv" if f != 4
                else "cdc/2024/03/02/changes-no-time.csv")
        for i in range(40):
            key = "HOT" if i % 3 else f"K{i % 7}"
            value = None if i % 11 == 0 else f"v{f}-{i % 5}"
            ts = None if (f, i) == (2, 5) else t0 + dt.timedelta(hours=f * 10 + (i % 9) - 3)
            rows.append((name, i * 100 + f, key, value, ts))
    rows += rows[:5]
    return spark.createDataFrame(
        rows, "source_file string, byte_offset long, account_id string, email string, "
              "commit_ts timestamp")


@pytest.mark.parametrize("block", [64, 1000, 1 << 26])
def test_number_lines_matches_row_number(spark, block):
    lines = dedupe_lines(_lines(spark).select("source_file", "byte_offset"))
    got = number_lines(lines, global_seq=True, block_bytes=block)
    want = (lines.withColumn("file_time", file_time("source_file"))
            .withColumn("new_id", F.row_number().over(
                Window.partitionBy("source_file").orderBy("byte_offset")) - 1)
            .withColumn("seq", F.row_number().over(
                Window.orderBy("file_time", "source_file", "byte_offset")) - 1))
    cols = ["source_file", "byte_offset", "file_time", "new_id", "seq"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


@pytest.mark.parametrize("block", [64, 1 << 26])
def test_number_lines_keeps_one_of_each_copy(spark, block):
    lines = _lines(spark)
    lines = lines.unionByName(lines.where("byte_offset % 300 = 0"))
    got, want = number_lines(lines, block_bytes=block, copies=True), number_lines(dedupe_lines(lines), block_bytes=block)
    assert sorted(got.collect(), key=repr) == sorted(want.select(got.columns).collect(), key=repr)


@pytest.mark.parametrize("block", [64, 1000, 1 << 26])
def test_sequence_versions_matches_plain_windows(spark, block):
    lines = dedupe_lines(_lines(spark)).withColumn("_src", F.lit(1)).withColumn(
        "file_time", file_time("source_file"))
    got = sequence_versions(lines, block_bytes=block, rank=True, lag_cols=["email"],
                            lead_cols=["byte_offset"], prior_max="commit_ts")
    w = Window.partitionBy("account_id").orderBy("_src", "file_time", "source_file",
                                                 "byte_offset")
    want = (lines.withColumn("_version", F.row_number().over(w))
            .withColumn("prev_email", F.lag("email").over(w))
            .withColumn("has_prev", F.row_number().over(w) > 1)
            .withColumn("next_off", F.lead("byte_offset").over(w))
            .withColumn("prior", F.max("commit_ts").over(
                w.rowsBetween(Window.unboundedPreceding, -1))))
    g = got.select("source_file", "byte_offset", "_version", F.col("_prev.email"),
                   "_has_prev", F.col("_next.byte_offset"), "_prior_max")
    h = want.select("source_file", "byte_offset", "_version", "prev_email", "has_prev",
                    "next_off", "prior")
    assert sorted(map(tuple, g.collect())) == sorted(map(tuple, h.collect()))


def test_late_lines_with_small_blocks(spark):
    lines = dedupe_lines(_lines(spark).where("commit_ts IS NOT NULL")).withColumn(
        "_src", F.lit(1)).withColumn("file_time", file_time("source_file"))
    small = late_lines(lines, block_bytes=128).select("source_file", "byte_offset",
                                                      "max_prior_ts")
    big = late_lines(lines).select("source_file", "byte_offset", "max_prior_ts")
    assert small.count() > 0
    assert sorted(small.collect()) == sorted(big.collect())
