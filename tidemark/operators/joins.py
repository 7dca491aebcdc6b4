"""Joins of the change log with a table of keys.

One key may hold a large share of the log.  Adaptive execution broadcasts the
keys where they turn out small and otherwise splits skewed partitions
(``spark.sql.adaptive.skewJoin.enabled``), so no size is fixed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_only(big: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows of ``big`` whose ``on`` appears among ``keys.on``."""
    return big.join(keys.select(on), [on], "left_semi")


def flag_known(big: DataFrame, keys: DataFrame, on: str, flag: str = "_known") -> DataFrame:
    """Add boolean ``flag``: whether ``big.on`` appears among ``keys.on``.

    With the hint ``shuffle_hash`` on many ``keys``, no task sorts the rows of a frequent key."""
    marks = keys.select(on).distinct().withColumn(flag, F.lit(True))
    return (big.join(marks, [on], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
