"""Readings take the tariff that their account had when they were taken (small rows built here)."""

import datetime as dt

from tidemark.plans import billing


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


EXPORT = [("A", "basic"), ("B", None), ("D", "basic")]
LOG = [("A", "U", "night", "cdc/2024/03/02/20240302-101500000-x.csv", 0),
       ("A", "U", "day", "cdc/2024/03/02/20240302-101500000-x.csv", 90),  # same file: the later line counts
       ("A", "U", "day", "cdc/2024/03/02/20240302-101500000-x.csv", 90),  # delivered twice
       ("A", "u", "wrong", "cdc/2024/03/02/20240302-102000000-x.csv", 0),
       ("A", "D", "day", "cdc/2024/03/04/20240304-000000000-x.csv", 0),
       ("A", "I", "night", "cdc/2024/03/05/changes-x.csv", 0),  # named without a time: from midnight
       ("C", "I", "basic", "cdc/2024/03/03/20240303-120000000-x.csv", 5),
       ("D", "U", "never", "undated.csv", 5), (None, "I", "basic", "cdc/2024/03/01/x.csv", 9)]
READINGS = [(1, "A", at(1), 1.0), (2, "A", at(2, 10, 14), 2.0), (3, "A", at(2, 10, 15), 4.0), (3, "A", at(2, 10, 15), 4.0),
            (4, "A", at(3, 23), 8.0), (5, "A", at(4), 16.0), (6, "A", at(5), 32.0), (7, "B", at(9), 1.5), (8, "C", at(3, 11, 59), 3.0),
            (9, "C", at(3, 12), 5.0), (10, "D", at(9), 7.0), (11, "X", at(1), 9.0), (12, None, at(1), 1.0), (13, "A", None, 1.0),
            (14, "A", at(1), None), (15, "A", at(1), float("nan")), (16, "A", at(1), float("-inf"))]


def tables(spark, readings, export, log):
    return (spark.createDataFrame(readings, "reading_id long, account_id string, read_at timestamp, usage double"),
            spark.createDataFrame([(*r, at(1)) for r in export], "account_id string, tariff string, exported_at timestamp"),
            spark.createDataFrame([(*r, None) for r in log], "account_id string, op string, tariff string, source_file string, byte_offset long, commit_ts timestamp"))


def test_readings_follow_the_tariffs(spark):
    got = {tuple(r) for r in billing.usage_by_tariff(*tables(spark, READINGS, EXPORT, LOG)).collect()}
    assert got == {("A", True, "basic", 2, 3.0), ("A", True, "day", 2, 12.0), ("A", False, None, 1, 16.0), ("A", True, "night", 1, 32.0),
                   ("B", True, None, 1, 1.5), ("C", False, None, 1, 3.0), ("C", True, "basic", 1, 5.0), ("D", True, "basic", 1, 7.0),
                   ("X", False, None, 1, 9.0)}


def test_empty_tables(spark):
    assert billing.usage_by_tariff(*tables(spark, [], EXPORT, LOG)).isEmpty()
    only = billing.usage_by_tariff(*tables(spark, READINGS[:1], [], [])).collect()
    assert [tuple(r) for r in only] == [("A", False, None, 1, 1.0)]
