"""What builds write and move: compact tables, no copies that nobody asked for, facts that stay where they are."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq

from cleanmart import jobs
from cleanmart.operators.checks import check_unique_natural_key
from cleanmart.operators.contracts import contract_status, placed_by_hash
from cleanmart.plans import refresh, staging
from cleanmart.plans.build import CONTRACTS, Models
from cleanmart.session import warehouse_dir
from cleanmart.sources.store import table_exists
from tests.test_approx_and_plans import _plan
from tests.test_edge_fixture import make_inputs


def _codecs(folder: str) -> set[str]:
    files = glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files if pq.ParquetFile(f).metadata.num_row_groups]
    return {g.column(i).compression for g in groups for i in range(g.num_columns)}


def test_stored_tables_are_compressed_well(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    jobs.build_fact_timesheets(spark, folder)
    assert _codecs(warehouse_dir(spark, folder)) == {"ZSTD"}


def test_staging_moves_only_what_it_keeps(spark, tmp_path):
    plan = _plan(staging.stage_timesheets(Models.from_dir(spark, make_inputs(spark, str(tmp_path))).raw["timesheets"]))
    assert "partial_min" in plan and "loaded_at" not in plan and "source_file" not in plan


def test_timesheets_move_once_and_are_grouped_after_that(spark, tmp_path):
    raw = Models.from_dir(spark, make_inputs(spark, str(tmp_path))).raw["timesheets"]
    for grouped in (staging.stage_timesheets(raw), check_unique_natural_key(raw, staging.GROUPING_KEY)):
        # The outline lists steps from the result down to the scan.
        outline = _plan(grouped).split("\n\n")[0]
        assert outline.count("Exchange") == 1
        assert "Aggregate" in outline and "Aggregate" not in outline.partition("Exchange")[2]


def test_one_table_is_built_without_storing_rows_on_the_way(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    target = warehouse_dir(spark, folder)
    assert jobs.build_fact_timesheets(spark, folder).count() == 5
    assert not table_exists(spark, target, "staging", "stg_timesheets")
    assert not table_exists(spark, target, "intermediate", "int_timesheets_validated")
    assert jobs.accept_timesheets(spark, folder).count() == 5
    assert table_exists(spark, target, "intermediate", "int_timesheets_validated")


def test_a_check_builds_only_what_it_reads(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    assert jobs.check_fact_project_known(spark, folder).count() == 0
    assert not table_exists(spark, warehouse_dir(spark, folder), "marts", "agg_hours_per_project_monthly")


def test_facts_stay_in_place_when_dimensions_are_small(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(Models.from_dir(spark, folder).fct_timesheets)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_keys_are_not_held_in_memory_to_find_repeated_ones(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 1), (None, 1), (None, 1)], "k string, n int")
    placed = placed_by_hash(rows, ["k", "n"])
    assert sorted(r["_place"] for r in placed.where("_hash IS NOT NULL").collect()) == [1, 1, 2]
    assert placed.where("_hash IS NULL").count() == 2
    outline = _plan(placed).split("\n\n")[0]
    assert "Aggregate" not in outline and outline.count("Exchange") == 1


def test_keys_are_compared_exactly(spark):
    contract = CONTRACTS["agg_hours_per_project_monthly"]
    columns = "project_id string, month date"

    def key_ok(*rows) -> bool:
        return contract_status(spark.createDataFrame(rows, columns), contract).key_ok

    may, june = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    assert key_ok(("P1", may), ("P1", june), ("P2", may))
    assert not key_ok(("P1", may), ("P1", june), ("P1", may))
    assert not key_ok(("P1", may), (None, may))
    assert key_ok()


def test_two_runs_are_compared_in_one_grouping(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "n int, t string")
    b = spark.createDataFrame([(1, None), (2, "x"), (4, "z"), (4, "z")], "n int, t string")
    assert refresh.unmatched_rows(a, b) == (2, 2)
    assert refresh.unmatched_rows(a, a) == refresh.unmatched_rows(a.limit(0), a.limit(0)) == (0, 0)
