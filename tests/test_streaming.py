"""Stream runs restart from their checkpoint; re-deliveries and late files are safe."""

import datetime as dt
import os

from tidemark.schema import CHANGE_SCHEMA
from tidemark.streaming import state as S


def _lines(spark, rows):
    # Made-up change lines: (op, key, email, file, offset).
    full = [(op, key, email, None, None, None, None, None, None, None, None,
             dt.datetime(2024, 3, 1), f, off) for op, key, email, f, off in rows]
    return spark.createDataFrame(full, CHANGE_SCHEMA)


def test_restart_redelivery_and_late_file(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    export = spark.createDataFrame(
        [("A", "a0", None, None, None, None, None, None, None, None, dt.datetime(2024, 2, 29))],
        "account_id string, email string, meter_id string, full_name string, phone string, "
        "opened_on string, tariff string, credit_limit string, fax string, attrs string, "
        "exported_at timestamp")
    day2 = [("U", "A", "a2", "cdc/2024/03/02/20240302-000000000-x.csv", 0),
            ("I", "B", "b1", "cdc/2024/03/02/20240302-000000000-x.csv", 10)]
    _lines(spark, day2).write.mode("append").parquet(landing)
    S.run_state(spark, landing, out, ckpt, "upsert")
    S.run_counts(spark, landing, out + "-n", ckpt + "-n")
    # Second run: the same file again, and an older file that arrives late.
    late = [("U", "A", "a1", "cdc/2024/03/01/20240301-000000000-y.csv", 0),
            ("D", "B", "b1", "cdc/2024/03/03/20240303-000000000-z.csv", 0)]
    _lines(spark, day2).write.mode("append").parquet(landing)
    _lines(spark, late).write.mode("append").parquet(landing)
    S.run_state(spark, landing, out, ckpt, "upsert")
    S.run_counts(spark, landing, out + "-n", ckpt + "-n")
    state = {r["account_id"]: r["email"] for r in S.read_state(spark, out, export, "upsert").collect()}
    assert state == {"A": "a2"}          # the late, older update does not win; B was deleted
    counts = {(str(r["day"]), r["op"]): r["n_lines"] for r in S.read_counts(spark, out + "-n").collect()}
    assert counts == {("2024-03-02", "U"): 1, ("2024-03-02", "I"): 1,
                      ("2024-03-01", "U"): 1, ("2024-03-03", "D"): 1}
    only = S.read_state(spark, out, export, "update_only").collect()
    assert [(r["account_id"], r["email"]) for r in only] == [("A", "a2")]


def test_a_file_with_an_old_modification_time_is_read(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _lines(spark, [("U", "A", "a2", "cdc/2024/03/02/x.csv", 0)]).write.mode("append").parquet(landing)
    S.run_counts(spark, landing, out, ckpt)
    before = set(os.listdir(landing))
    _lines(spark, [("U", "A", "a1", "cdc/2024/03/01/y.csv", 0)]).write.mode("append").parquet(landing)
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (1_600_000_000, 1_600_000_000))
    S.run_counts(spark, landing, out, ckpt)
    assert {str(r["day"]) for r in S.read_counts(spark, out).collect()} == {"2024-03-01", "2024-03-02"}
