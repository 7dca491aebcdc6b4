"""Raw change files and CSV round trips, on small files written by the test."""

import os
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from tidemark.plans import storage
from tidemark.schema import EXPORT_SCHEMA, RAW_CHANGE_SCHEMA
from tidemark.sources import files
from tidemark.sources.tables import table_path


def _line(i, name):
    # Made-up change rows: op, key, eight payload fields, notes, commit time.
    return ",".join(["U", f"BAN{i:010d}", f"m{i}@x.example", "MTR0000001", name, "", "1/2/03 4:05",
                     "home", "1500.00", '"{""k"": 1}"', "", f"2024-03-01T00:00:{i % 60:02d}.000007Z"])


def test_change_files_offsets_across_splits(spark, tmp_path):
    root = tmp_path / "log"
    expected = {}
    for day, n in (("2024/03/01", 300), ("2024/03/02", 5)):
        folder = root / "cdc" / day
        folder.mkdir(parents=True)
        rel = f"cdc/{day}/20240301-000000000-a.csv"
        data, pos = b"", 0
        for i in range(n):
            text = _line(i, "Grüße 東京" if i % 7 == 0 else "Plain Name")
            raw = (text + ("\r" if i == 3 else "") + "\n").encode()
            expected[(rel, pos)] = (f"BAN{i:010d}", i == 3)
            data += raw
            pos += len(raw)
        (folder / os.path.basename(rel)).write_bytes(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = files.read_change_files(spark, str(root))
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [f.name for f in df.schema.fields] == [*RAW_CHANGE_SCHEMA.fieldNames(),
                                                 "source_file", "byte_offset"]
    got = {(r["source_file"], r["byte_offset"]): r for r in rows}
    assert set(got) == set(expected)
    for k, (key, _) in expected.items():
        assert got[k]["account_id"] == key
    sample = got[("cdc/2024/03/01/20240301-000000000-a.csv", 0)]
    assert sample["attrs"] == '{"k": 1}' and sample["phone"] is None
    assert sample["commit_ts"].microsecond == 7


def test_csv_round_trip_keeps_nulls_empties_and_spaces(spark, tmp_path):
    df = spark.sql("select '' a, cast(null as string) b, timestamp'2024-03-01 00:00:00.123456' t "
                   "union all select ' x ', 'q\"uote', null "
                   "union all select cast(null as string), '', timestamp'1999-12-31 23:59:59.000001'")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_keeps_line_breaks_and_control_characters(spark, tmp_path):
    values = ["a\nb", "a\r\nb", "\n", "\r", "\u0000", "\u001a", "\u001an", "\u001as\n", "a\\nb", "\\", '"\n"', "", None]
    df = spark.createDataFrame(list(enumerate(values)), "n int, v string")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    assert {r["n"]: r["v"] for r in files.read_csv(spark, path, df.schema).collect()} == dict(enumerate(values))


def test_dates_of_folders_with_an_hour(spark):
    from tidemark.functions.paths import folder_date_parts, folder_day
    rows = spark.createDataFrame([("cdc/2024/03/05/13/x.csv",), ("cdc/2024/03/05/x.csv",), ("cdc/03/05/x.csv",)], "p string")
    got = [(str(r[0]), *r[1:]) for r in rows.select(folder_day("p"), *folder_date_parts("p")).collect()]
    assert got == [("2024-03-05", "2024", "03", "05")] * 2 + [("None", None, None, None)]


def test_change_files_keep_every_line_and_value(spark, tmp_path):
    names = [f.name for f in RAW_CHANGE_SCHEMA.fields]
    texts = ["", None, " x ", "a\nb", "\r", 'q"uo,te', "\u001an", "é"]
    rows = [("cdc/2024/03/0%d/f.csv" % (1 + i % 2), 900 - i, text) for i, text in enumerate(texts * 40)]
    rows += rows[:3]
    lines = spark.createDataFrame(rows, "source_file string, byte_offset long, notes string")
    lines = lines.select("source_file", "byte_offset", *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "notes" else "notes" for f in RAW_CHANGE_SCHEMA.fields])
    assert files.write_change_files(lines, str(tmp_path)) == len(rows)
    back = files.read_change_files(spark, str(tmp_path)).collect()
    assert all(r[n] is None for r in back for n in names if n != "notes")
    for file in {r[0] for r in rows}:
        got = [r.notes for r in sorted((r for r in back if r.source_file == file), key=lambda r: r.byte_offset)]
        assert got == [text for _, _, text in sorted((r for r in rows if r[0] == file), key=lambda r: r[1])]
    in_place = files.read_change_files(spark, str(tmp_path), position=None)
    assert "Exchange" not in in_place._jdf.queryExecution().executedPlan().toString()
    assert sorted(in_place.collect(), key=repr) == sorted((Row(**{n: v for n, v in r.asDict().items() if n != "byte_offset"}) for r in back), key=repr)


def test_key_folders_keep_every_key_and_value(spark, tmp_path):
    keys = ["a", "", " a ", "a/b=c%", "é", "\n", "__x", "5%"] + [f"k{i}" for i in range(30)]
    rows = [(i, k, None if i % 3 else "") for i, k in enumerate(keys * 2 + ["a"] * 5)]
    df = spark.createDataFrame(rows, "n int, k string, v string").withColumn("t", F.timestamp_micros(F.col("n") + 7)).withColumn("d", F.col("n").cast("decimal(12,2)"))
    files.write_key_folders(df, str(tmp_path), "k", 3)
    back = files.read_key_folders(spark, str(tmp_path), df.schema)
    assert back.schema == df.schema and sorted(back.collect()) == sorted(df.collect())
    assert sorted(os.listdir(tmp_path / "k=a")) == ["part-00000.parquet", "part-00001.parquet", "part-00002.parquet"]
    # The folders are also a partitioned table, in which an empty key is null.
    as_table = spark.read.schema(df.schema).parquet(str(tmp_path))
    assert sorted((r.n, r.k or "") for r in as_table.collect()) == sorted((n, k) for n, k, _ in rows)


def test_a_loaded_snapshot_keeps_each_key_and_typed_value(spark, tmp_path):
    """The accounts are made up for the test."""
    rows = [(k, k, "1.50" if k else "n/a") for k in ("K1", "", " k/2 ")]
    known = spark.createDataFrame(rows, "account_id string, full_name string, credit_limit string")
    export = known.select(*[f.name if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EXPORT_SCHEMA])
    export.write.parquet(table_path(str(tmp_path), "account_export"))
    mapped = [(i, "account_export", c, c, "decimal(12,2)" if c == "credit_limit" else "string") for i, c in enumerate(["account_id", "full_name", "fax", "credit_limit"])]
    spark.createDataFrame(mapped, "position int, table_name string, src_name string, dst_name string, dst_type string").write.parquet(
        table_path(str(tmp_path), "column_mappings"))
    got = storage.load_snapshot(spark, str(tmp_path))
    assert got.columns == ["account_id", "full_name", "credit_limit"]
    assert sorted(map(tuple, got.collect())) == sorted((k, k, Decimal("1.50") if k else None) for k, _, _ in rows)


def test_key_folders_are_written_by_several_tasks(spark, tmp_path):
    """However few bytes the rows have, as many small files take long."""
    df = spark.range(200).select(F.col("id").cast("string").alias("k"))
    files.write_key_folders(df, str(tmp_path), "k", 10)
    parts = spark.read.parquet(str(tmp_path / files.FILE_LIST)).select(F.input_file_name()).distinct().count()
    assert parts == max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
