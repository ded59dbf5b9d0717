"""The history of source checks equals the checks run on what had been loaded by then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cleanmart import jobs
from cleanmart.plans import audit
from cleanmart.plans.check_history import source_check_history
from cleanmart.plans.reference_sql import SOURCE_CHECK_HISTORY_SQL
from cleanmart.sources.tables import read_raw_tables
from tests.conftest import assert_same_rows


def test_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.source_check_history(spark, odd_dir), odd_dir, SOURCE_CHECK_HISTORY_SQL)


def test_days_equal_checks_run_then(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    history: dict[dt.date, set] = {}
    for r in source_check_history(raw).collect():
        history.setdefault(r.load_date, set()).add((r.check_name, r.severity, r.failures, r.status))
    days = sorted(history)
    assert all(len(rows) == 16 for rows in history.values())
    for day in (days[0], days[len(days) // 2], days[-1]):
        end = F.lit(int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp() * 1_000_000) + 86_400_000_000)
        loaded = {name: df.where(F.unix_micros("loaded_at") < end) for name, df in raw.items()}
        results, _ = audit.run_source_checks(spark, loaded, scratch_dir)
        assert {tuple(r) for r in results.collect()} == history[day]


def test_nothing_loaded(spark, sf0001):
    raw = {name: df.limit(0) for name, df in read_raw_tables(spark, sf0001).items()}
    assert source_check_history(raw).count() == 0
