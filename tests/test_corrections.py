"""Erasing personal data and undoing deliveries, on made-up change lines."""

import datetime as dt
import os

import pytest

from tidemark.plans import corrections, publishing
from tidemark.schema import CHANGE_COLUMNS, CHANGE_SCHEMA


def change(op, key, email, file, offset):
    return tuple({"op": op, "account_id": key, "email": email, "tariff": "T", "source_file": file, "byte_offset": offset}.get(c) for c in CHANGE_COLUMNS)


def test_no_generation_of_the_log_keeps_erased_values(spark, tmp_path):
    first, later = "cdc/2024/03/01/a.csv", "cdc/2024/03/09/b.csv"
    rows = [change("I", "K1", "gone@x", first, 0), change("U", " k1 ", "gone@y", first, 1), change("x", "k1", "gone@z", first, 2), change("D", "K1", "gone@x", first, 3),
            change("D", "K2", "back@x", first, 4), change("U", "K2", "back@y", later, 0), change("D", "K3", "recent@x", later, 1), change("D", None, "none@x", first, 5)]
    root = str(tmp_path / "log")
    publishing.publish(spark.createDataFrame([*rows, rows[0]], CHANGE_SCHEMA), root)
    assert corrections.erase_stored_log(spark, root, "2024-03-02 00:00:00") == []
    left = publishing.read_published(spark, root).collect()
    assert len(left) == 9 and {r.tariff for r in left} == {"T"}
    assert sorted(r.email for r in left if r.email) == ["back@x", "back@y", "none@x", "recent@x"]
    assert len([f for f in os.listdir(root) if f.startswith("snapshot-")]) == 1
    corrections.erase_stored_log(spark, root, "2024-03-02 00:00:00")
    assert sorted(publishing.read_published(spark, root).collect(), key=str) == sorted(left, key=str)


def test_lines_are_not_sorted_by_account_to_erase_some(spark):
    log = spark.createDataFrame([change("I", "K1", "a@x", "cdc/2024/03/01/a.csv", n) for n in range(9)], CHANGE_SCHEMA)
    plan = corrections.erased(log, "2024-03-02 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Aggregate" not in plan


def test_files_also_delivered_at_another_time_are_not_faulty(spark):
    paths = [("landing/accounts/2024/03/15/10/d1-a", "a"), ("landing/accounts/2024/03/15/12/d1-b", "b"), ("landing/accounts/2024/03/17/00/d2-b", "b"),
             ("landing/accounts/2024/03/16/d1-c", "c"), ("landing/accounts/2024/03/15/09/d1-d", "d"), ("elsewhere/e", "e")]
    arrivals = spark.createDataFrame([(p, f, dt.datetime(2024, 3, 1)) for p, f in paths], "landing_path string, source_file string, arrived_at timestamp")
    landed = corrections.register_landed(spark, arrivals, "test_landed_files")
    found = corrections.delivered_within(landed, "2024-03-15 10", "2024-03-16 00")
    assert sorted(r[0] for r in found.collect()) == ["a", "c"]
    assert "PartitionFilters: [(concat_ws( , concat_ws(-, year" in found._jdf.queryExecution().executedPlan().toString()
