"""Jobs over the staff change lines: parsing, current table, history, hierarchy.

Staff lines are raw tab-separated text.  Lines are split and typed with
column expressions; the current table is the last valid line per employee in
change order (one aggregation, like the accounts); the management hierarchy
is walked by pointer jumping, one join per doubling of the depth reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.paths import file_time
from tidemark.operators import staff as ST
from tidemark.operators.history import sequence_versions
from tidemark.operators.ordering import dedupe_lines
from tidemark.operators.versions import latest_per_key
from tidemark.session import checkpoint_root, new_work_dir
from tidemark.sources.tables import read_table

EMPLOYEE = "employee_id"
ORDER = ["file_time", "source_file", "byte_offset"]


def staff_mapping(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, str]]:
    """(src_name, dst_name, dst_type) of the staff table in output order.

    The mapping table describes a schema (a few rows per table, not data),
    so it is read to the driver to build the select list.
    """
    rows = (read_table(spark, tables_dir, "column_mappings")
            .where(F.col("table_name") == "staff_changes")
            .select("position", "src_name", "dst_name", "dst_type").distinct()
            .orderBy("position").collect())
    return [(r["src_name"], r["dst_name"], r["dst_type"]) for r in rows]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_changes")


def parse(lines: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Every distinct non-header, non-blank line, typed, with its parse error if any.

    Lines with an error keep only their identity and the error.
    """
    split = ST.split_lines(dedupe_lines(lines)).where(~F.col("_skip")).withColumn("error", ST.parse_error())
    typed = [F.when(F.col("error").isNull(), c).alias(dst)
             for c, (_, dst, _) in zip(ST.mapped_fields(mapping), mapping)]
    return split.select("source_file", "byte_offset", *typed, "error")


def store_by_route(parsed: DataFrame, path: str) -> DataFrame:
    """Store parsed lines in the folders ``route=valid`` and ``route=quarantine``; return them as stored."""
    route = F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    parsed.withColumn("route", route).write.partitionBy("route").parquet(path)
    return parsed.sparkSession.read.parquet(path)


def parse_staff_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed staff lines, those with an error stored apart as the quarantine."""
    parsed = parse(_lines(spark, tables_dir), ST.default_mapping())
    return store_by_route(parsed, f"{new_work_dir(spark, 'staff')}/lines").select(*parsed.columns)


def apply_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct 12-field lines renamed and cast as the column mappings say."""
    mapping = staff_mapping(spark, tables_dir)
    split = ST.split_lines(dedupe_lines(_lines(spark, tables_dir)))
    split = split.where(~F.col("_skip") & (F.size("_f") == ST.N_FIELDS))
    return split.select(*ST.mapped_fields(mapping))


def staff_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staff lines typed by the mappings, with their file time."""
    mapping = staff_mapping(spark, tables_dir)
    valid = ST.valid_staff_lines(_lines(spark, tables_dir), mapping)
    return valid.withColumn("file_time", file_time("source_file"))


def consolidate_staff(versions: DataFrame) -> DataFrame:
    """Last version per employee, unless it is a delete, in the columns of the mapping.

    Copies of a line are identical rows, so the maximum needs no
    de-duplication first.
    """
    columns = [c for c in versions.columns if c not in ("op", *ORDER)]
    state = latest_per_key(versions, EMPLOYEE, ORDER, ["op", *[c for c in columns if c != EMPLOYEE]])
    return state.where(F.col("op") != "D").select(*columns)


def current_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert consolidation of the valid staff lines."""
    return consolidate_staff(staff_versions(spark, tables_dir))


def staff_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current staff table; lines that cannot be parsed are stored as the quarantine."""
    parsed = parse(_lines(spark, tables_dir), staff_mapping(spark, tables_dir))
    valid = store_by_route(parsed, f"{new_work_dir(spark, 'staff')}/lines").where("route = 'valid'")
    return consolidate_staff(valid.drop("error", "route").withColumn("file_time", file_time("source_file")))


def staff_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's versions in change order with the interval each was current."""
    versions = dedupe_lines(staff_versions(spark, tables_dir)).withColumn("_src", F.lit(1))
    seq = sequence_versions(versions, EMPLOYEE, rank=True, lead_cols=["file_time"])
    return seq.select(
        EMPLOYEE, F.col("_version").alias("version"), "op", "job_id", "salary",
        "department_id", "manager_id", F.col("file_time").alias("valid_from"),
        F.when(F.col("_has_next"), F.col("_next.file_time")).alias("valid_to"))


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current staff count and salary total per department (null is a department)."""
    staff = current_staff(spark, tables_dir)
    return staff.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_staff"),
        F.sum("salary").cast("decimal(20,2)").alias("total_salary"))


def chain_depths(edges: DataFrame, node: str = EMPLOYEE, parent: str = "manager_id") -> DataFrame:
    """Depth and top of every node of a forest given by parent links.

    A node whose parent is null or not a node is a top (depth 0).  Nodes on a
    cycle, or below one, get null depth and top.  Pointer jumping: each round
    joins the unresolved nodes with the node their pointer names and either
    resolves them (that node is resolved) or doubles the pointer, so a chain
    of length L needs about log2(L) rounds.  Each round's table is
    checkpointed to cut the lineage.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col(node).alias("id"), F.col(parent).alias("p"))
    known = nodes.select(F.col("id").alias("p"), F.lit(True).alias("_pk"))
    start = nodes.join(known, ["p"], "left").select(
        "id", F.when(F.col("_pk"), F.col("p")).alias("ptr"))
    state = start.select(
        "id", "ptr",
        F.when(F.col("ptr").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("ptr").isNull(), F.col("id")).alias("top"),
        F.col("ptr").isNull().alias("done")).checkpoint()
    n_done = state.where("done").count()
    while True:
        target = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("top").alias("t_top"),
                              F.col("done").alias("t_done"))
        open_ = state.where(~F.col("done")).join(target, ["ptr"], "left")
        stepped = open_.select(
            "id",
            F.when(F.col("t_done"), F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_done"), F.col("t_top")).alias("top"),
            F.coalesce(F.col("t_done"), F.lit(False)).alias("done"))
        state = state.where("done").unionByName(stepped).checkpoint()
        now_done = state.where("done").count()
        if now_done == n_done:
            break
        n_done = now_done
    return state.select(
        F.col("id").alias(node),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("top")).alias("top_id"))


def reporting_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth and top manager of every current employee (null on manager cycles)."""
    staff = current_staff(spark, tables_dir).select(EMPLOYEE, "manager_id")
    depths = chain_depths(staff)
    return staff.join(depths, [EMPLOYEE]).select(EMPLOYEE, "manager_id", "depth", "top_id")
