"""The accounts job, run day after day in one standing workspace.

A run takes change files that no run before took, appends their accepted updates as
versions, compacts these with the state before to one version per account, and publishes
that.  Accounts that a run left alone are not written again: the state is a snapshot and,
above it, the accounts that each later run changed.  Once these are ``CHANGES_KEPT`` times as
many as all accounts, a run writes a whole snapshot.  Folders of a workspace:

* ``sequenced/``: the numbered change lines of daily runs, by day folder;
* ``bookmarks/run=<run>/``: the files that a run took;
* ``versions/run=<run>/``: the updates that it accepted;
* ``snapshots/``: whole states, and the accounts that one run changed;
* ``commits/``: one small file per run, with its counts and the names of what makes up its state.

The commit file is written last, by a move, and makes everything else of its run count at
once: readers find the newest state through it, and bookmarks without it are void.  A run
that stopped before is simply run again; one that is committed changes nothing when
repeated.  Only one run may work in a workspace at a time.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.paths import file_time, folder_date_parts, utc_date
from tidemark.operators import lines as L
from tidemark.operators.joins import known_only
from tidemark.operators.ordering import dedupe_lines
from tidemark.operators.versions import VERSION_ORDER, consolidate, latest_per_key
from tidemark.plans import publishing as P
from tidemark.plans import storage
from tidemark.schema import DATE_PARTS, KEY, PAYLOAD, STATE_COLUMNS
from tidemark.session import new_work_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table

RUN_DAY = "2024-03-15"
# Changed accounts stored above a whole state, as a multiple of all accounts, before it is written anew.
CHANGES_KEPT = 2
REPORT = "run_day date, n_files bigint, n_late_files bigint, n_versions bigint, n_replaced bigint"


def _folder(workspace: str, *names: str) -> str:
    return os.path.join(workspace, *names)


def committed_runs(workspace: str) -> list[str]:
    """Names of the commit files, oldest first; each is ``<number>_<run>.json``."""
    import pyarrow.fs as pafs
    fs, base = P._fs(_folder(workspace, "commits"))
    found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return sorted(f.base_name for f in found if f.base_name.endswith(".json"))


def _run_of(commit: str) -> str:
    return commit.split("_", 1)[1].removesuffix(".json")


def _committed(workspace: str, commit: str) -> dict:
    """What a commit file holds, and in ``folders`` those of its state: a whole one first, then changes to it."""
    fs, base = P._fs(_folder(workspace, "commits"))
    with fs.open_input_stream(f"{base}/{commit}") as found:
        held = {"changes": [], "accounts": 0, "changed": 0} | json.loads(found.read())
    return held | {"folders": [_folder(workspace, "snapshots", name) for name in (held["snapshot"], *held["changes"])]}


def _ordered(versions: DataFrame) -> DataFrame:
    """Stored versions with the columns that order them."""
    return versions.select("*", F.col("source_file").isNotNull().alias("_src"), file_time("source_file").alias("file_time"))


def published_state(spark: SparkSession, workspace: str) -> DataFrame:
    """One row per account: its newest version after the last committed run."""
    folders = _committed(workspace, committed_runs(workspace)[-1])["folders"]
    state = spark.read.parquet(*folders)
    if len(folders) > 1:
        state = latest_per_key(_ordered(state), KEY, VERSION_ORDER, PAYLOAD)
    return state.select(*STATE_COLUMNS)


def run_report(spark: SparkSession, workspace: str) -> DataFrame:
    """One row per committed run, from the commit files."""
    return spark.read.schema(REPORT).json(_folder(workspace, "commits")).where(F.col("run_day").isNotNull())


def _commit(workspace: str, run: str, snapshot: str, **counts) -> None:
    P.put_text(_folder(workspace, "commits"), f"{len(committed_runs(workspace)):06d}_{run}.json", json.dumps({"snapshot": snapshot, **counts}))


def start_workspace(workspace: str, state: DataFrame) -> None:
    """Make ``state`` (one row per account that updates may change) what the first run builds on."""
    if committed_runs(workspace):
        raise ValueError(f"a workspace that has runs already: {workspace}")
    snapshot, counts = _write_state(workspace, state, accounts=F.count("*"))
    _commit(workspace, "start", snapshot, **counts)


def _counted(rows: DataFrame, write, **counts: Column) -> dict[str, int]:
    """Write rows and count them on the way."""
    seen = Observation()
    write(rows.observe(seen, *[c.alias(name) for name, c in counts.items()]))
    return seen.get


def _write_state(workspace: str, rows: DataFrame, **counts: Column) -> tuple[str, dict[str, int]]:
    """Write a state, or changes to one; returns the folder's name and the counts."""
    names = []
    counted = _counted(rows, lambda seen: names.append(P.write_snapshot(seen.select(*STATE_COLUMNS), _folder(workspace, "snapshots"))), **counts)
    return names[0], counted


def run_files(spark: SparkSession, workspace: str, run: str, taken: DataFrame, log: DataFrame) -> None:
    """One run over the files ``taken`` (column ``source_file``), named by its day.

    ``log`` has change lines with their date parts; of a log stored in day partitions only
    those of the taken files are read.  Accepted are updates of accounts that the state
    holds; a late file never replaces a newer change."""
    def part(name: str) -> str:
        return _folder(workspace, name, f"run={run}")

    before = committed_runs(workspace)
    day = F.concat_ws("-", *folder_date_parts("source_file")).alias("day")
    taken.select("source_file", day).distinct().write.mode("overwrite").parquet(part("bookmarks"))
    taken = spark.read.schema("source_file string, day string").parquet(part("bookmarks"))
    late = F.count_if((F.col("day") != "") & (F.col("day") < run))
    n_files, n_late, days = taken.agg(F.count("*"), late, F.collect_set("day")).first()

    last = _committed(workspace, before[-1])
    accounts = spark.read.parquet(last["folders"][0])
    lines = log.where(storage.log_day().isin(days)).join(taken.select("source_file"), "source_file", "left_semi")
    updates = known_only(L.filter_op(dedupe_lines(lines)), accounts, KEY).select(*STATE_COLUMNS, "commit_ts")
    counts = _counted(updates, lambda rows: files.write_parquet(rows, part("versions")), n_versions=F.count("*"))

    whole = last["changed"] >= CHANGES_KEPT * last["accounts"]
    state = spark.read.parquet(*last["folders"])
    if not whole:
        # Which line a row came from is enough to tell whether an update is newer.  Any is newer than an exported row.
        state = state.where(F.col("source_file").isNotNull()).select(KEY, "source_file", "byte_offset")
    versions = spark.read.schema(updates.schema).parquet(part("versions")).select(*STATE_COLUMNS, F.lit(True).alias("_new"))
    versions = _ordered(versions.unionByName(state.withColumn("_new", F.lit(False)), allowMissingColumns=True))
    newest = latest_per_key(versions, KEY, VERSION_ORDER, [*PAYLOAD, "_new"])
    written, found = _write_state(workspace, newest if whole else newest.where("_new"), n_rows=F.count("*"), n_replaced=F.count_if("_new"))
    if whole:
        stored = {"snapshot": written, "accounts": found["n_rows"]}
    else:
        stored = {"snapshot": last["snapshot"], "changes": [*last["changes"], written], "accounts": last["accounts"], "changed": last["changed"] + found["n_rows"]}
    P._WRITTEN.add(part("versions"))
    _commit(workspace, run, **stored, run_day=run, n_files=n_files, n_late_files=n_late, n_replaced=found["n_replaced"], **counts)
    # The newest version of each account is in the new state.  Readers may still use the state before.
    older = [folder for commit in before[-2:-1] for folder in _committed(workspace, commit)["folders"]]
    P.remove_written(part("versions"), *(folder for folder in older if folder not in last["folders"]))


def run_arrivals(spark: SparkSession, workspace: str, day: str, log: DataFrame, arrivals: DataFrame) -> None:
    """The run at the end of a UTC day: takes all files that have arrived and that no run took.

    ``arrivals`` has a ``source_file`` and ``arrived_at`` per delivery; files delivered again are
    left out.  Nothing happens if the run of that day, or a later one, is committed."""
    runs = [_run_of(c) for c in committed_runs(workspace)[1:]]
    if runs and day <= runs[-1]:
        return
    taken = arrivals.where(utc_date("arrived_at") <= F.lit(day).cast("date")).select("source_file")
    if runs:
        marks = spark.read.schema("source_file string, run string").parquet(_folder(workspace, "bookmarks"))
        taken = taken.join(marks.where(F.col("run").isin(runs)), "source_file", "left_anti")
    run_files(spark, workspace, day, taken, log)


def scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the accounts job at the end of each day with arrivals, in one workspace; one row per run.

    ``n_late_files`` are from day folders before the run's day; ``n_replaced`` are the accounts
    whose row comes from another line than before the run."""
    workspace, arrivals = new_work_dir(spark, "runs"), read_table(spark, tables_dir, "file_arrivals")
    export = storage.scan_export(spark, tables_dir)
    start_workspace(workspace, P.base_versions(export))
    log = storage.log_by_day(spark, tables_dir)
    days = arrivals.select(utc_date("arrived_at").cast("string").alias("day")).distinct().orderBy("day").collect()
    for row in days:
        run_arrivals(spark, workspace, row["day"], log, arrivals)
    return run_report(spark, workspace)


def daily_cdc_run(spark: SparkSession, tables_dir: str, day: str = RUN_DAY) -> DataFrame:
    """The state published by the run over one day folder, after those of all earlier days.

    The day's files are sequenced first; the run reads them from the sequenced log."""
    workspace, log = new_work_dir(spark, "daily"), storage.log_by_day(spark, tables_dir)
    export = storage.scan_export(spark, tables_dir)
    start_workspace(workspace, consolidate(export, log.where(storage.before_day(day)), "update_only"))
    sequenced = _folder(workspace, "sequenced")
    storage.write_sequenced(storage.sequenced(log.where(storage.log_day() == day).drop(*DATE_PARTS)), sequenced)
    lines = storage.read_sequenced(spark, sequenced)
    run_files(spark, workspace, day, lines.select("source_file"), lines)
    return published_state(spark, workspace)
