"""Staff parsing and hierarchy walking on small rows built here (made-up staff)."""

from tidemark.operators import staff as ST
from tidemark.plans.staff import chain_depths, consolidate_staff, parse, store_by_route


def test_chain_depths_with_cycles_and_unknown_managers(spark):
    edges = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99),   # 99 is not an employee: 5 is a top
         (10, 11), (11, 10), (12, 10),                 # a cycle and one reporting into it
         (20, 20),                                     # manages itself
         *[(100 + i, 100 + i - 1 if i else None) for i in range(40)]],  # a long chain
        "employee_id bigint, manager_id bigint")
    got = {r["employee_id"]: (r["depth"], r["top_id"]) for r in chain_depths(edges).collect()}
    assert got[1] == (0, 1) and got[4] == (3, 1) and got[5] == (0, 5)
    assert got[10] == got[11] == got[12] == got[20] == (None, None)
    assert got[139] == (39, 100)
    assert len(got) == edges.count()


def test_split_and_errors(spark):
    # Made-up raw lines: header, CR ending, blank, short line, lower-case op, text id.
    f = "\t".join
    rows = [(0, f(["Op", "EMPLOYEE_ID"] + ["x"] * 10)),
            (1, f(["I", "7", "A", "B", "E", "P", "1/2/03 4:05", "J", "8.3k", "0.2", "", "10"]) + "\r"),
            (2, ""), (3, "\r"), (4, f(["U", "7"] + [""] * 9)), (5, f(["u", "7"] + [""] * 10)),
            (6, f(["U", "x7"] + [""] * 10))]
    lines = spark.createDataFrame([("f.tsv", o, l) for o, l in rows],
                                  "source_file string, byte_offset bigint, line string")
    split = ST.split_lines(lines).where(~lines["line"].isNull())
    kept = split.where("not _skip").withColumn("error", ST.parse_error())
    errors = {r["byte_offset"]: r["error"] for r in kept.collect()}
    assert errors == {1: None, 4: "field_count", 5: "bad_op", 6: "bad_id"}
    valid = ST.valid_staff_lines(lines).collect()
    assert len(valid) == 1
    v = valid[0]
    assert v["salary"] is None and str(v["commission_pct"]) == "0.20"
    assert v["manager_id"] is None and v["department_id"] == 10 and v["first_name"] == "A"


def test_bad_lines_are_stored_apart_and_columns_follow_the_mapping(spark, tmp_path):
    # Made-up raw lines: two versions of one employee, a deleted one and a line of two fields.
    lines = spark.createDataFrame(
        [("f.tsv", n, "\t".join(x)) for n, x in enumerate([
            ["I", "7", "Old"] + [""] * 9, ["U", "7", "New"] + [""] * 9, ["D", "8"] + [""] * 10, ["U", "9"]])],
        "source_file string, byte_offset bigint, line string")
    mapping = [("Op", "op", "string"), ("EMPLOYEE_ID", "employee_id", "bigint"), ("FIRST_NAME", "called", "string")]
    path = str(tmp_path / "lines")
    stored = store_by_route(parse(lines, mapping), path)
    bad = spark.read.parquet(f"{path}/route=quarantine").collect()
    assert [(r["byte_offset"], r["error"], r["called"]) for r in bad] == [(3, "field_count", None)]
    valid = stored.where("route = 'valid'").drop("error", "route").selectExpr("*", "timestamp'2024-01-01' file_time")
    assert [r.asDict() for r in consolidate_staff(valid).collect()] == [{"employee_id": 7, "called": "New"}]
