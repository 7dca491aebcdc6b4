"""Column layouts of the inputs and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "account_id"

# Row image columns carried by both the export and the change log.
PAYLOAD = ["email", "meter_id", "full_name", "phone", "opened_on", "tariff",
           "credit_limit", "attrs"]

# Identity of a delivered change line; copies of a line share both.
LINE_ID = ["source_file", "byte_offset"]

EXPORT_COLUMNS = [KEY, *PAYLOAD[:-1], "fax", "attrs", "exported_at"]

CHANGE_COLUMNS = ["op", KEY, *PAYLOAD, "notes", "commit_ts", "source_file",
                  "byte_offset"]

# Current-state tables: one row per key, identifying the winning change.
STATE_COLUMNS = [KEY, *PAYLOAD, "source_file", "byte_offset"]

DATE_PARTS = ["year", "month", "day"]

_S = T.StringType()

EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in EXPORT_COLUMNS[:-1]]
    + [T.StructField("exported_at", T.TimestampType())])

# Fields of a raw change line as delivered (op code, then the row image).
RAW_CHANGE_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in ["op", KEY, *PAYLOAD, "notes"]]
    + [T.StructField("commit_ts", T.TimestampType())])

CHANGE_SCHEMA = T.StructType(
    list(RAW_CHANGE_SCHEMA.fields)
    + [T.StructField("source_file", _S), T.StructField("byte_offset", T.LongType())])

# Staff change lines: tab-separated fields in this order (source header names).
STAFF_FIELDS = ["Op", "EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME", "EMAIL",
                "PHONE_NUMBER", "HIRE_DATE", "JOB_ID", "SALARY",
                "COMMISSION_PCT", "MANAGER_ID", "DEPARTMENT_ID"]
