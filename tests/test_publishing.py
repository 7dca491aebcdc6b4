"""Snapshots switch atomically and replays add nothing (small rows built here)."""

from pyspark.sql import functions as F

from tidemark.plans import publishing as P


def test_publish_keeps_previous_snapshot_readable(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    first = P.publish(spark.createDataFrame([(1, "a")], "id int, v string"), root)
    reader = spark.read.parquet(P.current_snapshot(root))
    second = P.publish(spark.createDataFrame([(1, "b"), (2, "c")], "id int, v string"), root)
    assert first != second and P.current_snapshot(root) == second
    assert [tuple(r) for r in reader.collect()] == [(1, "a")]
    assert sorted(tuple(r) for r in P.read_published(spark, root).collect()) == [(1, "b"), (2, "c")]


def test_append_new_lines_skips_stored_lines(spark, tmp_path):
    root = str(tmp_path / "versions")
    cols = ", ".join(f"{c} string" for c in ["account_id", "email", "meter_id", "full_name", "phone",
                                              "opened_on", "tariff", "credit_limit", "attrs"])
    schema = f"{cols}, new_id bigint, source_file string, byte_offset bigint, commit_ts timestamp"
    row = ["K1"] + [None] * 8
    batch = spark.createDataFrame([(*row, 0, "cdc/2024/03/01/a.csv", 0, None),
                                   (*row, 1, "cdc/2024/03/01/a.csv", 10, None)], schema)
    assert P.append_new_lines(root, batch, "r1") == 2
    assert P.append_new_lines(root, batch, "r2") == 0
    assert P.read_deliveries(spark, root).count() == 2
    # A run repeated with more lines adds those and keeps what is stored.
    more = batch.unionByName(spark.createDataFrame([(*row, 2, "cdc/2024/03/01/a.csv", 20, None)], schema))
    assert P.append_new_lines(root, more, "r1") == 1
    assert sorted(r.byte_offset for r in P.read_versions(spark, root).collect()) == [0, 10, 20]


def test_a_batch_reads_only_the_stored_versions_of_its_days(spark, tmp_path):
    root = tmp_path / "versions"
    row = {c.name: None for c in P.VERSION_SCHEMA if c.name != "run"}
    schema = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in P.VERSION_SCHEMA if c.name != "run")
    paths = ["cdc/2024/03/01/a.csv", "cdc/2024/03/02/b.csv", "undated.csv", None]
    of = lambda *names: spark.createDataFrame([tuple({**row, "source_file": n, "byte_offset": 7}.values()) for n in names], schema)
    assert P.append_new_lines(str(root), of(*paths), "all") == 4
    assert P.append_new_lines(str(root), of(*paths[:3]), "again") == 0
    # Unreadable files of another day go unnoticed.
    for file in (root / "delivered=2024-03-02").rglob("*.parquet"):
        file.write_bytes(b"not a table")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert P.append_new_lines(str(root), of(paths[0], paths[2], "cdc/2024/03/01/c.csv"), "later") == 1


def test_one_account_is_read_from_its_bucket(spark, tmp_path):
    root = str(tmp_path / "buckets")
    cols = ", ".join(f"{c} string" for c in P.BUCKET_LAYOUT[:-1])
    for batch in range(2):
        rows = [(f"K{i}", *[None] * (len(P.BUCKET_LAYOUT) - 3), "f", batch) for i in range(300)]
        P.append_to_buckets(spark.createDataFrame(rows, f"{cols}, byte_offset bigint"), root)
    found = P.versions_of(P.read_bucketed(spark, root), "K7")
    assert sorted(r.byte_offset for r in found.collect()) == [0, 1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert len(found.inputFiles()) > len({f for f in found.select("account_id", F.input_file_name().alias("f")).toPandas().f})
