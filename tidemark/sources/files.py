"""File formats the jobs read and write: raw change files, CSV and Parquet tiers.

* Raw change files are headerless CSV, one change per line, under dated
  folders ``cdc/YYYY/MM/DD/``.  :func:`read_change_files` reads them
  recursively with an explicit schema and recovers each line's file and
  exact byte position from the file source's metadata.
* The sequenced tier is header CSV partitioned by year, month and day; the
  options below keep nulls, empty strings, edge spaces and microseconds.
* Columnar tiers are compressed Parquet.
* Tables with one folder per key are Parquet too, but tasks write and read their many
  small files themselves, so that the Spark driver neither moves nor lists them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordering import exclusive_prefix_sum
from tidemark.schema import RAW_CHANGE_SCHEMA

# Microsecond timestamps with an explicit zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV that reads back exactly what was written: null is an empty field, an
# empty string is a quoted empty field, spaces at the edges are kept and a
# quote inside a value is doubled.
CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST",
}

COMPRESSION = "zstd"

# A line of a CSV file is one row, so that a large file can be read in parts.
# Characters that would break a line, or be taken for a mark, are written as the
# substitute character and a letter.
_SUBSTITUTES = {"\u001a": "\u001as", "\n": "\u001an", "\r": "\u001ar", "\u0000": "\u001a0"}


def _on_one_line(value: Column) -> Column:
    for character, written in _SUBSTITUTES.items():
        value = F.replace(value, F.lit(character), F.lit(written))
    return value


def _with_line_breaks(value: Column) -> Column:
    for character, written in reversed(_SUBSTITUTES.items()):
        value = F.replace(value, F.lit(written), F.lit(character))
    return value


def _single_lines(schema: T.StructType) -> list[Column]:
    return [_on_one_line(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields]


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              header: bool = True, mode: str = "overwrite") -> None:
    """Write header CSV; with ``partition_by`` an overwrite replaces only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    kept = df.select(*_single_lines(df.schema))
    writer = kept.write.options(**CSV_OPTIONS).option("header", str(header).lower()).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


# Read-side stand-in for a quoted empty field, so it is not taken for null.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True
             ) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema (no inference).

    An unquoted empty field is null and a quoted one (``""``) an empty string.
    """
    df = (spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
          .option("emptyValue", _EMPTY_MARK).schema(schema).csv(path))
    return df.select(*_as_written(schema))


def _as_written(schema: T.StructType, within: str = "") -> list[Column]:
    """Parsed CSV fields with their empty strings and line breaks back."""
    return [F.when(F.col(within + f.name) == _EMPTY_MARK, F.lit("")).otherwise(_with_line_breaks(F.col(within + f.name))).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(within + f.name).alias(f.name) for f in schema.fields]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    writer = df.write.option("compression", COMPRESSION).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None
                 ) -> DataFrame:
    """Read Parquet; an explicit schema keeps partition columns as written (strings)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Characters that may not stand in a partition folder's name as they are.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\{\[\]^\x7f]""")
#: Where a table with one folder per key names its files; readers of its folders pass over it.
FILE_LIST = "_files"


def _store(root: str):
    import pyarrow.fs as pafs
    fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
    return fs, base.rstrip("/")


def write_key_folders(df: DataFrame, root: str, key: str, max_rows_per_file: int) -> None:
    """Write Parquet files of at most ``max_rows_per_file`` rows, in one folder per value of ``key``.

    A task writes its keys one after another and never holds one whole.  Files keep the key
    as a column, for values that no folder name can tell apart, such as an empty text.

    Time goes into the number of files, not into bytes.  The number of tasks is therefore
    given: chosen by size, all files would fall to a few tasks.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    place = df.columns.index(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        fs, base = _store(root)
        now, out, size, part, names = (), None, 0, 0, []
        for batch in batches:
            keys, start = batch.column(place).to_pylist(), 0
            while start < len(keys):
                value = keys[start]
                if (value,) != now or size == max_rows_per_file:
                    if out:
                        out.close()
                    part = part + 1 if (value,) == now else 0
                    now, size = (value,), 0
                    folder = f"{key}=" + ("__HIVE_DEFAULT_PARTITION__" if value in (None, "") else _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(value)))
                    # An empty text and null share a folder.
                    names.append(f"{folder}/{'empty' if value == '' else 'part'}-{part:05d}.parquet")
                    fs.create_dir(f"{base}/{folder}", recursive=True)
                    out = pq.ParquetWriter(f"{base}/{names[-1]}", batch.schema, filesystem=fs, compression=COMPRESSION, use_dictionary=False)
                end = start + 1
                while end < len(keys) and keys[end] == value and size + end - start < max_rows_per_file:
                    end += 1
                out.write_batch(batch.slice(start, end - start))
                start, size = end, size + end - start
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])
            names = []
        if out:
            out.close()

    df.repartition(tasks, key).sortWithinPartitions(key).mapInArrow(run, "file string").write.mode("overwrite").parquet(f"{root}/{FILE_LIST}")


def read_key_folders(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every row that :func:`write_key_folders` wrote below ``root``."""
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        fs, base = _store(root)
        held, size = [], 0
        for batch in batches:
            for file in batch["file"].to_pylist():
                with fs.open_input_file(f"{base}/{file}") as source:
                    for rows in pq.ParquetFile(source).iter_batches(columns=names, use_threads=False):
                        held.append(rows.select(names))
                        size += len(rows)
                        if size >= 10_000:
                            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                            held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return spark.read.schema("file string").parquet(f"{root}/{FILE_LIST}").mapInArrow(run, schema)


def write_change_files(lines: DataFrame, root: str, schema: T.StructType = RAW_CHANGE_SCHEMA) -> int:
    """Write one headerless change file per ``source_file`` below ``root``; returns the number of lines.

    Lines hold the fields of ``schema`` and stand in ``byte_offset`` order.  A task writes
    its files one after another, line by line, and never holds one whole.
    """
    text = F.to_csv(F.struct(*_single_lines(schema)), CSV_OPTIONS).alias("line")
    rows = (lines.select("source_file", "byte_offset", text).repartition("source_file")
            .sortWithinPartitions("source_file", "byte_offset"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _store(root)
        name, out = None, None
        for batch in batches:
            for file, text in batch.groupby("source_file", sort=False)["line"]:
                if file != name:
                    if out:
                        out.close()
                    name, path = file, f"{base}/{file}"
                    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(path)
                out.write(("\n".join(text) + "\n").encode())
            yield pd.DataFrame({"n": [len(batch)]})
        if out:
            out.close()

    return rows.select("source_file", "line").mapInPandas(run, "n long").agg(F.sum("n")).first()[0] or 0


def read_change_files(spark: SparkSession, root: str, schema: T.StructType = RAW_CHANGE_SCHEMA,
                      position: str | None = "byte_offset") -> DataFrame:
    """Every line of every change file below ``root``, parsed with ``schema``.

    Folders are read recursively and the first line of a file is data.
    ``source_file`` is the path relative to ``root``; ``position`` names the column of
    the line's byte position, from the file split each line was read in
    (``_metadata.file_block_start``) plus the bytes of earlier lines of that
    split, so files split across tasks are numbered without a per-file task.
    That shuffles all lines; without a name they are read in place, and have no position.
    Lines are split on ``\\n`` only; a ``\\r`` stays part of its line.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
           .text(root)
           .select("value", F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_blk"),
                   F.monotonically_increasing_id().alias("_pos")))
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("_path"), r"^.*?" + _escape_root(prefix), "").alias("source_file")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col("value"), ddl, {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "mode": "PERMISSIVE"}).alias("_r")
    if position is None:
        return raw.where(F.col("value") != "").select(parsed, rel).select(*_as_written(schema, "_r."), "source_file")
    raw = raw.withColumn("_len", F.octet_length("value") + 1)
    in_block = Window.partitionBy("_path", "_blk").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    raw = raw.withColumn("_in", F.coalesce(F.sum("_len").over(in_block), F.lit(0)))
    blocks = raw.groupBy("_path", "_blk").agg(F.sum("_len").alias("_bytes"))
    # A split's lines start at the first line boundary at or after the split
    # start; the bytes before it belong to the previous split's last line.
    blocks = exclusive_prefix_sum(blocks, "_bytes", ["_blk"], ["_path"], "_start")
    lines = raw.join(blocks.select("_path", "_blk", "_start"), ["_path", "_blk"])
    out = (lines.where(F.col("value") != "")
           .select(parsed, rel,
                   (F.col("_start") + F.col("_in")).cast("bigint").alias("_at")))
    return out.select(*_as_written(schema, "_r."), "source_file", F.col("_at").alias(position))


def _escape_root(prefix: str) -> str:
    import re
    bare = prefix.split("://", 1)[-1]
    if bare.startswith("file:"):
        bare = bare[len("file:"):]
    return re.escape(bare.lstrip("/"))
