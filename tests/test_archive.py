"""A shortened log gives the same accounts as the whole one, and the archive holds the rest."""

import os

import pytest
from tidemark.plans import archive, publishing
from tidemark.schema import CHANGE_SCHEMA


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("stopped", [False, True])
def test_late_lines_and_stopped_runs(spark, tmp_path, stopped):
    line = lambda op, key, file, at: {**dict.fromkeys(CHANGE_SCHEMA.names), "op": op, "account_id": key, "source_file": file, "byte_offset": at}
    old, new = "cdc/2024/03/01/a.csv", "cdc/2024/03/09/b.csv"
    rows = [line("I", "K", old, 0), line("U", "K", old, 1), line("U", "K", old, 2), line("D", "K", old, 3), line("x", "K", old, 4),
            line("I", None, old, 5), line("I", "N", "undated.csv", 0), line("x", "K", new, 0)]
    of = lambda rows: spark.createDataFrame([tuple(r.values()) for r in rows], CHANGE_SCHEMA)
    root, store = str(tmp_path / "log"), str(tmp_path / "archive")
    first = publishing.publish(of([*rows, rows[0]]), root)
    if stopped:  # after the archive was written, before readers changed over
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(publishing, "publish", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                archive.shorten_stored_log(spark, root, store, "2024-03-05 00:00:00")
        assert publishing.current_snapshot(root) == first
    assert archive.shorten_stored_log(spark, root, store, "2024-03-05 00:00:00") == (4, 4)
    assert {(r.op, r.byte_offset) for r in archive.archived(spark, store).collect()} == {("I", 0), ("U", 1), ("x", 4), ("I", 5)}
    # An old file that comes late is archived too, beside what is there.
    publishing.publish(publishing.read_published(spark, root).unionByName(of([line("U", "K", "cdc/2024/02/01/late.csv", 0)])), root)
    assert archive.shorten_stored_log(spark, root, store, "2024-03-05 00:00:00") == (4, 1)
    assert archive.archived(spark, store).count() == 5
