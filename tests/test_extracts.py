"""Record rebuilding and landing of CSV deliveries held as lines, checked against Python's csv module."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cleanmart.sources import extracts
from cleanmart.sources.tables import CSV_COLUMNS
from tests.conftest import data_root


def brute_force(lines: pd.DataFrame):
    """Parse each file with the csv module: (file, start line) -> fields, and the failed files."""
    records, failed, counts = {}, set(), {}
    for name, grp in lines.groupby("file_name"):
        grp = grp.sort_values("line_no")
        text = [ln[:-1] if ln.endswith("\r") else ln for ln in grp["line"]]
        header = text[0]
        first = CSV_COLUMNS[os.path.basename(name).split("_")[0]][0]
        delim = header[len(first)]
        reader = csv.reader((t + "\n" for t in text), delimiter=delim, quotechar='"', doublequote=True)
        prev = 0
        n_header = None
        counts[name] = 0
        for row in reader:
            start = prev + 1
            prev = reader.line_num
            if n_header is None:
                n_header = len(row)
                continue
            counts[name] += 1
            if len(row) != n_header:
                failed.add(name)
            records[(name, start)] = [v if v != "" else None for v in row]
    return records, failed, counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_csv_module(spark, folder):
    path = os.path.join(data_root(), folder, "extract_lines.parquet")
    lines = spark.read.parquet(path)
    want, failed, counts = brute_force(pd.read_parquet(path))
    recs = extracts.parse_records(lines)
    got = {(r.file_name, r.line_no): list(r.fields) for r in recs.collect()}
    assert got.keys() == want.keys()
    for key, fields in want.items():
        assert got[key] == fields, key
    status = {r.file_name: (r.status, r.records) for r in extracts.file_status(recs, lines).collect()}
    assert {f for f, (s, _) in status.items() if s == "failed"} == failed
    assert {f: n for f, (_, n) in status.items()} == counts


def test_quoted_line_breaks_and_semicolons(spark):
    # Made-up deliveries for the test: a semicolon file with a quoted line break and doubled
    # quotes, a CRLF comma file, and a file whose second record has an extra field.
    rows = [
        ("in/1/projects_1.csv", 1, "project_id;project_name;budget"),
        ("in/1/projects_1.csv", 2, 'P1;"Atlas ""North"";'),
        ("in/1/projects_1.csv", 3, 'phase 2";100'),
        ("in/1/projects_1.csv", 4, 'P2;"a;b";""'),
        ("in/1/employees_2.csv", 1, "employee_id,name,role\r"),
        ("in/1/employees_2.csv", 2, "E1, Ann ,Data Engineer\r"),
        ("in/1/timesheets_3.csv", 1, "employee_id,project_id,date,hours"),
        ("in/1/timesheets_3.csv", 2, "E1,P1,05/03/2023,8"),
        ("in/1/timesheets_3.csv", 3, "E1,P1,06/03/2023,8,extra"),
        ("in/1/projects_4.csv", 1, "project_id,project_name,budget"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    recs = extracts.parse_records(lines)
    got = {(r.file_name, r.line_no): list(r.fields) for r in recs.collect()}
    assert got[("in/1/projects_1.csv", 2)] == ["P1", 'Atlas "North";\nphase 2', "100"]
    assert got[("in/1/projects_1.csv", 4)] == ["P2", "a;b", None]
    assert got[("in/1/employees_2.csv", 2)] == ["E1", " Ann ", "Data Engineer"]
    status = {r.file_name: (r.kind, r.records, r.status) for r in extracts.file_status(recs, lines).collect()}
    assert status["in/1/timesheets_3.csv"] == ("timesheets", 2, "failed")
    assert status["in/1/projects_4.csv"] == ("projects", 0, "landed")
    assert status["in/1/projects_1.csv"] == ("projects", 2, "landed")


def test_landing_replaces_a_relanded_file(spark, scratch_dir):
    rows = [
        ("in/1/employees_1.csv", 1, "employee_id,name,role"),
        ("in/1/employees_1.csv", 2, "E1,Ann,Data Engineer"),
        ("in/1/employees_1.csv", 3, "E2,Bo,Data Analyst"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    report = extracts.land_extracts(lines, scratch_dir)
    assert [(r.records, r.rows_landed, r.status) for r in report.collect()] == [(2, 2, "landed")]
    extracts.land_extracts(lines, scratch_dir)
    landed = extracts.read_landed(spark, scratch_dir, "employees")
    assert landed.count() == 2
    assert landed.select("source_file").distinct().collect()[0][0] == "in/1/employees_1.csv"
    assert landed.where(F.col("employee_id") == "E1").select("name").first()[0] == "Ann"
    broken = spark.createDataFrame([*rows[:2], ("in/1/employees_1.csv", 3, "E2,Bo,Data Analyst,extra")], lines.schema)
    assert extracts.land_extracts(broken, scratch_dir).first()["rows_landed"] == 0
    assert extracts.read_landed(spark, scratch_dir, "employees").count() == 0
