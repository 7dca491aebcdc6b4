"""Runnable jobs: the public functions of the plan modules that take (spark, tables_dir)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (archive, catalog, changes, corrections, customers, history, monitoring, publishing, runs,
                            staff, state, storage, store, streams)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (archive, catalog, changes, corrections, customers, history, monitoring, publishing, runs, staff, state,
                   storage, store, streams)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]
}
