"""Raw staff change lines: splitting, validation and typing by the column mappings.

Each line is ``Op`` then eleven row fields, tab-separated.  Parsing is plain
column expressions (split, size, try_cast), so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lines import first_failure
from tidemark.operators.versions import VALID_OPS
from tidemark.schema import STAFF_FIELDS

N_FIELDS = len(STAFF_FIELDS)
HEADER_FIRST = "Op"

# Staff typing when no mapping table is given (same as the shipped mappings).
STAFF_TYPES = {
    "Op": ("op", "string"), "EMPLOYEE_ID": ("employee_id", "bigint"),
    "FIRST_NAME": ("first_name", "string"), "LAST_NAME": ("last_name", "string"),
    "EMAIL": ("email", "string"), "PHONE_NUMBER": ("phone_number", "string"),
    "HIRE_DATE": ("hire_date", "string"), "JOB_ID": ("job_id", "string"),
    "SALARY": ("salary", "decimal(10,2)"), "COMMISSION_PCT": ("commission_pct", "decimal(4,2)"),
    "MANAGER_ID": ("manager_id", "bigint"), "DEPARTMENT_ID": ("department_id", "int"),
}


def strip_one_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(F.endswith(c, F.lit("\r")),
                  F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_f`` (the tab-separated fields, trailing empties kept) and ``_skip``.

    ``_skip`` marks header lines (first field ``Op``) and blank lines.
    """
    text = strip_one_cr(line)
    fields = F.split(text, "\t", -1)
    skip = (text == "") | (F.get(fields, 0) == HEADER_FIRST)
    return lines.withColumn("_f", fields).withColumn("_skip", skip)


def field(i: int) -> Column:
    """Field ``i`` (0-based) of ``_f``; an empty field is null."""
    v = F.get(F.col("_f"), i)
    return F.when(v != "", v)


def typed(value: Column, spark_type: str) -> Column:
    """Cast text to ``spark_type``; text that does not convert becomes null."""
    if spark_type == "string":
        return value
    return value.try_cast(spark_type)


def mapped_fields(mapping: Sequence[tuple[str, str, str]],
                  source_fields: Sequence[str] = STAFF_FIELDS) -> list[Column]:
    """Typed output columns for ``(src_name, dst_name, dst_type)`` in output order.

    A mapping naming a source field the lines do not carry is an error.
    """
    out = []
    for src, dst, dst_type in mapping:
        if src not in source_fields:
            raise ValueError(f"column mapping names a missing source column: {src}")
        out.append(typed(field(source_fields.index(src)), dst_type).alias(dst))
    return out


def default_mapping() -> list[tuple[str, str, str]]:
    return [(src, *STAFF_TYPES[src]) for src in STAFF_FIELDS]


def parse_error() -> Column:
    """Why a split, non-skipped line cannot be used; null when it can."""
    return first_failure([
        ("field_count", F.size("_f") != N_FIELDS),
        ("bad_op", ~F.coalesce(field(0).isin(list(VALID_OPS)), F.lit(False))),
        ("bad_id", typed(field(1), "bigint").isNull()),
    ])


def valid_staff_lines(lines: DataFrame, mapping: Sequence[tuple[str, str, str]] | None = None
                      ) -> DataFrame:
    """Usable staff lines, typed: source_file, byte_offset and the mapped columns."""
    mapping = list(mapping or default_mapping())
    split = split_lines(lines).where(~F.col("_skip"))
    ok = split.where(parse_error().isNull())
    return ok.select("source_file", "byte_offset", *mapped_fields(mapping))
