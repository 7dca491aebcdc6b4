"""Reference SQL kept beside the jobs it describes.

Some jobs have a plain-SQL statement of their result, stored as
``<job>.sql`` next to the job's module.  It is written for DuckDB over the
input tables registered as views under their own names and serves as an
independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["tidemark.plans"]


def reference_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when it has none."""
    for package in _PACKAGES:
        res = resources.files(package).joinpath(f"{name}.sql")
        if res.is_file():
            return res.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    out = {}
    for package in _PACKAGES:
        for res in resources.files(package).iterdir():
            if res.name.endswith(".sql"):
                out[res.name[:-4]] = res.read_text()
    return dict(sorted(out.items()))
