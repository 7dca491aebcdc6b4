"""Expressions over object paths: dated folders, file-name times, key folders.

Change files land as ``.../YYYY/MM/DD/<name>`` where ``<name>`` usually starts
with its write time ``yyyyMMdd-HHmmssSSS``.  All times are UTC and computed with
explicit time-zone arguments, so results do not depend on the session zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dated folder holding a file: the last three folders before its name, or before an hour folder.
_FOLDER_DATE = r"(?:^|/)\d{4}/\d{2}/\d{2}/(?:\d{2}/)?[^/]*\z"
_FOLDER_HOUR = r"(?:^|/)\d{4}/\d{2}/\d{2}/\d{2}/[^/]*\z"
# The write time that starts a change file's name.
_NAME_TIME = r"^(\d{8})-(\d{9})"
_UTC = "UTC"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(p: Column) -> Column:
    """The file name: the text after the last '/'."""
    return F.substring_index(p, "/", -1)


def _has_folder_date(p: Column) -> Column:
    return F.regexp_like(p, F.lit(_FOLDER_DATE))


def _date_part(p: Column, place: int) -> Column:
    """A folder counted from the end, one further up where an hour folder follows the date."""
    hour = F.regexp_like(p, F.lit(_FOLDER_HOUR)).cast("int")
    return F.element_at(F.split(p, "/"), F.lit(place) - hour)


def folder_date_parts(path: str | Column) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` strings of the file's dated folder.

    One regular-expression test per row; the parts are then taken by
    position from the split path, which is far cheaper than extracting
    each group with its own match.
    """
    p = _col(path)
    ok = _has_folder_date(p)
    return [F.when(ok, _date_part(p, i)).alias(n)
            for i, n in ((-4, "year"), (-3, "month"), (-2, "day"))]


def folder_day(path: str | Column) -> Column:
    """The DATE of the file's dated folder (null when the path has none)."""
    p = _col(path)
    text = F.concat_ws("-", *(_date_part(p, i) for i in (-4, -3, -2)))
    return F.when(_has_folder_date(p), F.try_to_date(text, "yyyy-MM-dd"))


def folder_hour(path: str | Column) -> Column:
    """The hour folder that follows the dated folder; '00' where there is none."""
    p = _col(path)
    return F.when(F.regexp_like(p, F.lit(_FOLDER_HOUR)), F.element_at(F.split(p, "/"), -2)).otherwise(F.lit("00"))


_DAY_US = 86_400_000_000


def _midnight(day: Column) -> Column:
    """00:00 UTC of a DATE, computed from its day number (no time-zone lookup)."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(_DAY_US))


def folder_midnight(path: str | Column) -> Column:
    """00:00 UTC of the file's dated folder."""
    return _midnight(folder_day(path))


def name_time(path: str | Column) -> Column:
    """The ``yyyyMMdd-HHmmssSSS`` time that starts the file name, as UTC timestamp.

    Built from integer fields (day number, then microseconds of the day), so
    it is exact, cheap per row and independent of the session time zone; an
    impossible date or clock gives null.
    """
    name = _name(_col(path))

    def part(pos: int, length: int) -> Column:
        return F.substring(name, pos, length).cast("int")

    hh, mi, ss, ms = part(10, 2), part(12, 2), part(14, 2), part(16, 3)
    day = F.try_to_date(F.substring(name, 1, 8), "yyyyMMdd")
    clock_us = ((hh * 3600 + mi * 60 + ss).cast("bigint") * 1_000_000
                + ms.cast("bigint") * 1000)
    valid = F.regexp_like(name, F.lit(_NAME_TIME)) & (hh < 24) & (mi < 60) & (ss < 60)
    ts = F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(_DAY_US) + clock_us)
    return F.when(valid & day.isNotNull(), ts)


def file_time(path: str | Column) -> Column:
    """When a change file was written: its name's time, else its folder's midnight."""
    return F.coalesce(name_time(path), folder_midnight(path))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, rounded down (also before 1970)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """A timestamp's UTC date."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY_US))) / F.lit(_DAY_US)).cast("int"))


def utc_date_parts(ts: str | Column) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` of a timestamp's UTC date."""
    d = utc_date(ts)
    return [F.lpad(F.year(d).cast("string"), 4, "0").alias("year"),
            F.lpad(F.month(d).cast("string"), 2, "0").alias("month"),
            F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("day")]


def percent_decode(value: Column) -> Column:
    """Undo the %XX escaping Spark and object stores apply to folder names.

    A literal ``+`` stays a plus sign (it is not form encoding).
    """
    return F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def partition_text(path: str | Column, name: str) -> Column:
    """The text after ``name=`` in a path, as the folder is named.

    It ends at the next ``/`` or at a ``_$folder$`` marker suffix; the result is
    null when no path segment starts with ``name=``.
    """
    pattern = r"(?:^|/)" + re.escape(name) + r"=([^/]*?)(?:_\$folder\$)?(?:/|\z)"
    p = _col(path)
    return F.when(F.regexp_like(p, F.lit(pattern)), F.regexp_extract(p, pattern, 1))


def partition_value(path: str | Column, name: str) -> Column:
    """The value that a ``name=<value>`` folder stands for: its text, percent-decoded.

    Text that does not decode, such as a stray percent sign, is the value itself.
    """
    text = partition_text(path, name)
    return F.coalesce(percent_decode(text), text)


def path_matches(path: str | Column, prefix: str = "", suffix: str = "",
                 exclude: str = "") -> Column:
    """Prefix and suffix match, minus paths containing ``exclude`` (empty = none)."""
    p = _col(path)
    cond = F.startswith(p, F.lit(prefix)) & F.endswith(p, F.lit(suffix))
    if exclude:
        cond = cond & ~F.contains(p, F.lit(exclude))
    return cond
