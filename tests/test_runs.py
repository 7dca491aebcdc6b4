"""Runs in one standing workspace, over made-up change files."""

import datetime as dt

import pytest

from tidemark.plans import runs, storage
from tidemark.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, PAYLOAD, STATE_COLUMNS

FILES = {"a": "cdc/2024/03/01/20240301-100000000-a.csv", "b": "cdc/2024/03/02/20240302-100000000-b.csv",
         "late": "cdc/2024/03/01/20240301-230000000-late.csv"}


def change(op, key, email, file, offset):
    return tuple({"op": op, "account_id": key, "email": email, "source_file": FILES[file], "byte_offset": offset}.get(c) for c in CHANGE_COLUMNS)


@pytest.fixture
def deployed(spark, tmp_path):
    """A workspace with accounts K1 and K2, the log by day, and deliveries on three days."""
    rows = [change("U", "K1", "1a", "a", 0), change("D", "K2", None, "a", 5), change("U", "K9", "unknown", "a", 9), change("U", None, "none", "a", 12),
            change("U", "K1", "1b", "b", 0), change("U", "K1", "1b", "b", 0), change("U", "K1", "old", "late", 0), change("U", "K2", "2", "late", 7)]
    storage.store_by_day(spark.createDataFrame(rows, CHANGE_SCHEMA), str(tmp_path / "log"))
    at = [("a", 1), ("b", 2), ("late", 3), ("a", 3)]
    arrivals = spark.createDataFrame([(FILES[f], dt.datetime(2024, 3, d, 23, 59, tzinfo=dt.timezone.utc)) for f, d in at], "source_file string, arrived_at timestamp")
    state = spark.createDataFrame([(k, "0", *[None] * (len(STATE_COLUMNS) - 2)) for k in ("K1", "K2")], ", ".join(
        f"{c} {'bigint' if c == 'byte_offset' else 'string'}" for c in STATE_COLUMNS))
    workspace = str(tmp_path / "workspace")
    runs.start_workspace(workspace, state)
    return workspace, lambda day: runs.run_arrivals(spark, workspace, day, storage.read_by_day(spark, str(tmp_path / "log")), arrivals)


def emails(spark, workspace):
    return {r.account_id: r.email for r in runs.published_state(spark, workspace).collect()}


def report(spark, workspace):
    return sorted((str(r[0]), *r[1:]) for r in runs.run_report(spark, workspace).collect())


def test_late_files_do_not_replace_newer_changes(spark, deployed):
    workspace, run = deployed
    seen = []
    for day in ("2024-03-01", "2024-03-02", "2024-03-03", "2024-03-03", "2024-03-01"):
        run(day)
        seen.append(emails(spark, workspace))
    assert seen == [{"K1": "1a", "K2": "0"}, {"K1": "1b", "K2": "0"}] + [{"K1": "1b", "K2": "2"}] * 3
    assert report(spark, workspace) == [("2024-03-01", 1, 0, 1, 1), ("2024-03-02", 1, 0, 1, 1), ("2024-03-03", 1, 1, 2, 1)]


def test_runs_write_changed_accounts_until_these_are_as_many_as_all(spark, deployed, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "CHANGES_KEPT", 1)
    workspace, run = deployed
    stored = lambda: sorted(spark.read.parquet(str(f)).count() for f in (tmp_path / "workspace" / "snapshots").iterdir())
    seen = [stored()]
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        run(day)
        seen.append(stored())
    # The third run writes both accounts; what the second left stays for its readers.
    assert seen == [[2], [1, 2], [1, 1, 2], [1, 1, 2, 2]]
    assert emails(spark, workspace) == {"K1": "1b", "K2": "2"}


def test_a_run_that_stopped_is_run_again(spark, deployed, monkeypatch):
    workspace, run = deployed
    run("2024-03-01")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(runs, "_commit", stop)
        with pytest.raises(RuntimeError):
            run("2024-03-02")
    assert emails(spark, workspace) == {"K1": "1a", "K2": "0"}
    # The next day's run takes what the stopped one had marked.
    run("2024-03-03")
    assert emails(spark, workspace) == {"K1": "1b", "K2": "2"}
    assert report(spark, workspace)[-1] == ("2024-03-03", 2, 2, 3, 2)


def test_a_used_workspace_is_not_started_again(spark, deployed):
    workspace, _ = deployed
    with pytest.raises(ValueError):
        runs.start_workspace(workspace, spark.createDataFrame([], ", ".join(f"{c} string" for c in [*PAYLOAD])))


def test_one_day_is_read_from_its_partition(spark, sf001):
    day = storage.scan_partition_pruned(spark, sf001)
    from pyspark.sql import functions as F
    read = {r[0] for r in day.select(F.col("_metadata.file_path")).distinct().collect()}
    assert all("/year=2024/month=03/day=05/" in path for path in read)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(concat_ws(-, year" in plan
