"""Accounts linked by contact details, and published counts put right."""

import datetime as dt

from tests.compare import spark_rows
from tidemark.plans import customers
from tidemark.operators.population import daily_counts, last_per_day

# All accounts and contact details here are made up for the test.
ACCOUNTS = "account_id string, email string, phone string, group_id int"


def test_links_over_several_steps(spark):
    rows = [("C", "x@a.example", "1"), ("B", " X@A.example ", "2"), ("A", None, " 2"), ("D", "d@a.example", "3"),
            ("E", "3", None), ("F", "", " "), ("G", " ", ""), ("H", None, None), ("I", "i@a.example", "9"), ("J", "I@a.example", "9")]
    got = customers.link_by_contact(spark.createDataFrame([(*r, 0) for r in rows], ACCOUNTS))
    assert spark_rows(got)[1] == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("I", "I", 2), ("J", "I", 2)]


def test_a_contact_of_many_accounts_and_long_chains(spark):
    shared = [(f"S{i:04}", "office@a.example", str(i)) for i in range(2000)]
    chain = [(f"T{i:04}", f"{i // 2}@a.example", f"t{(i + 1) // 2}") for i in range(300)]
    got = customers.link_by_contact(spark.createDataFrame([(*r, 0) for r in shared + chain], ACCOUNTS))
    assert {(r.group_id, r.n_accounts) for r in got.collect()} == {("S0000", 2000), ("T0000", 300)}
    assert got.count() == 2300
    assert customers.link_by_contact(spark.createDataFrame([], ACCOUNTS)).collect() == []


def day(n):
    return dt.date(2024, 3, n)


def test_only_wrong_days_are_published_again(spark, tmp_path):
    counts = lambda *rows: spark.createDataFrame(rows, "day date, tariff string, n_accounts long")
    root = str(tmp_path / "counts")
    customers.publish_counts(counts((day(1), "a", 5), (day(2), "a", 5), (day(2), None, 1), (day(3), "b", 2)), root)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "counts").glob("day=*/*.parquet")}
    right = counts((day(1), "a", 5), (day(2), "a", 4), (day(2), "c", 1), (day(2), None, 1))
    assert spark_rows(customers.restate(spark, root, right).select("day", "tariff", "n_reported", "n_corrected"))[1] == [
        ("2024-03-02", "a", 5, 4), ("2024-03-02", "c", 0, 1), ("2024-03-03", "b", 2, 0)]
    assert spark_rows(customers.published_counts(spark, root).select("day", "tariff", "n_accounts"))[1] == [
        ("2024-03-01", "a", 5), ("2024-03-02", "a", 4), ("2024-03-02", "c", 1), ("2024-03-02", None, 1), ("2024-03-03", "b", 0)]
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "counts").glob("day=*/*.parquet")}
    assert [p.parent.name for p in before if after.get(p) == before[p]] == ["day=2024-03-01"]
    assert customers.restate(spark, root, right).isEmpty()


def test_counts_of_days_without_changes(spark):
    schema = "account_id string, _src int, file_time timestamp, source_file string, byte_offset long, op string, tariff string, day date"
    line = lambda key, n, op, tariff, at=0: (key, 1, dt.datetime(2024, 3, n), f"f{n}", at, op, tariff, day(n))
    rows = [line("K", 1, "I", "a"), line("K", 4, "U", "b"), line("K", 4, "U", "c", 1), line("L", 2, "I", None), line("L", 5, "D", None)]
    last = last_per_day(spark.createDataFrame(rows, schema), "day")
    got = {(r.day.day, r.tariff, r.n_accounts) for r in daily_counts(last, day(2), day(5)).collect()}
    assert got == {(2, "a", 1), (3, "a", 1), (4, "c", 1), (5, "c", 1), (2, None, 1), (3, None, 1), (4, None, 1)}
    assert daily_counts(last, None, None).collect() == []
