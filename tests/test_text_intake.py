"""Text deliveries of any table, on small invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulwise import jobs
from haulwise.plans import integrity
from haulwise.schema import SCHEMAS, TABLE_ORDER
from haulwise.sources.tables import Tables, read_text_table
from haulwise.sources.typed_load import typed_text

ANNA, BRUNO, CARLA = "ABCDEF80A01B123C", "BBCDEF80A01B123C", "CBCDEF80A01B123C"


def as_text(rows):
    return rows.select(*[F.col(c).cast("string") for c in rows.columns])


def test_every_table_reads_back_from_text(spark, small, tmp_path):
    tables = Tables(spark, small)
    for name in TABLE_ORDER:
        rows = tables[name].filter(" and ".join(f"coalesce(cast({c} as string), 'x') != ''" for c in tables[name].columns))
        as_text(rows).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/{name}")
        text = read_text_table(spark, f"{tmp_path}/{name}", name).cache()
        assert text.filter("broken_line is not null").isEmpty()
        assert text.select(*rows.columns).exceptAll(as_text(rows)).isEmpty()
        same = [f.name for f in SCHEMAS[name].fields if f.name not in ("clock_in", "clock_out", "weight")]
        found = typed_text(name, text)
        assert found.filter("status like 'unreadable%'").isEmpty()
        assert found.select(*same).exceptAll(rows.select(*same)).isEmpty() and found.count() == rows.count()


def test_unreadable_text_names_the_first_bad_column(spark):
    rows = [("2022-01-01 8:00", "d", "s", " 12 ", "1", "2"), ("2022-13-01 8:00", "d", "s", "x", "1", "2"),
            ("2022-01-01 8:00", "d", "s", "12.5", "1", "2"), ("2022-01-01 8:00", "d", "s", "12345", "1", "2"),
            ("2022-01-01 8:00", "d", "s", "12.0", "", None), ("2022-01-01 8:00", "d", "s", "1", "99999999999999999999", "2")]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SCHEMAS["trip"].fieldNames()))
    assert [(r.status, r.km) for r in typed_text("trip", text).collect()] == [
        ("ok", 12), ("unreadable:departs_at", None), ("unreadable:km", None), ("unreadable:km", None), ("ok", 12),
        ("unreadable:stops", 1)]


def test_deliveries_are_judged_beside_the_loaded_company(spark, tmp_path):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLE_ORDER}
    tables["office"] = spark.createDataFrame([("1A", 1, 5)], SCHEMAS["office"])
    tables["employee"] = spark.sql(f"select '{ANNA}' employee_id, 'Anna' first_name, 'A' last_name, date'1980-01-01' birth_date")
    tables["clerk"] = spark.createDataFrame([(ANNA, "1A", "B0001", "analyst")], SCHEMAS["clerk"])
    company = jobs.job_store(spark, "text-intake-test", str(tmp_path))
    jobs.load_company(company, tables)
    (tmp_path / "employee.csv").write_text(
        "employee_id,first_name,last_name,birth_date\n"
        f"{BRUNO},Bruno,B,1981-02-03\n{CARLA},Carla,C,1981-02-30\n{ANNA},Anna,Again,1980-01-01\n{CARLA},Carla\n")
    (tmp_path / "clerk.csv").write_text(
        "employee_id,office_id,badge,role\n"
        f"{BRUNO},1A,B0002,analyst\n{CARLA},1A,B0003,analyst\n{ANNA},1A,B0004,analyst\n")
    (tmp_path / "more.csv").write_text(
        f"employee_id,first_name,last_name,birth_date\n{CARLA},Carla,C,1981-02-28\n")
    (tmp_path / "seats.csv").write_text(f"employee_id,office_id,badge,role\n{CARLA},1A,B0002,analyst\n")

    def deliver(employees: str, clerks: str, label: str) -> dict:
        texts = {"employee": read_text_table(spark, f"{tmp_path}/{employees}", "employee"),
                 "clerk": read_text_table(spark, f"{tmp_path}/{clerks}", "clerk")}
        found = jobs.admit_intake(company, texts, label).collect()
        return {(r.tbl, r.line[16:32] if r.line[0] == "{" else "broken"): (r.stored, r.reason) for r in found}

    first = {("employee", BRUNO): (True, None), ("employee", CARLA): (False, "unreadable:birth_date"),
             ("employee", ANNA): (False, "duplicate_key"), ("employee", "broken"): (False, "broken_line"),
             ("clerk", BRUNO): (True, None), ("clerk", CARLA): (False, "orphan"), ("clerk", ANNA): (False, "duplicate_key")}
    assert deliver("employee.csv", "clerk.csv", "one") == first == deliver("employee.csv", "clerk.csv", "one")
    assert deliver("more.csv", "seats.csv", "two") == {("employee", CARLA): (True, None), ("clerk", CARLA): (False, "not_unique")}
    stored = {n: company.read(n).unionByName(company.read_parts(f"{n}_added")) for n in ("employee", "clerk")}
    assert {n: rows.count() for n, rows in stored.items()} == {"employee": 3, "clerk": 2}
    assert integrity.check_primary_key(tables | stored).isEmpty()
