"""Tables stored as Parquet: inputs under one folder, ``<root>/<name>.parquet``, and intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame) -> DataFrame:
    """The rows, written once and read back, so that later jobs don't compute them again.

    The table lies in the folder that ``spark.checkpoint.dir`` names, where it also
    survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
