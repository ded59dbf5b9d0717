"""A natural key holding a third of all rows is combined on the map side and keeps the right survivor."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout
from decimal import Decimal

from pyspark.sql import functions as F

from cleanmart.plans import staging


def test_hot_key_dedup(spark):
    # Made-up rows for the test: 3,000 copies of one key with varied hours, and 6,000 distinct keys.
    hot = [("E1", "P1", "05/03/2023", str(1 + (i % 20)), f"f{i % 7}.csv") for i in range(3000)]
    cold = [(f"E{i}", "P2", "06/03/2023", "8", "g.csv") for i in range(2, 6002)]
    df = spark.createDataFrame(hot + cold, "employee_id string, project_id string, date string, hours string, "
                                           "source_file string").withColumn("loaded_at", F.lit(dt.datetime(2023, 4, 1)))
    raw = df.repartition(12)
    staged = staging.stage_timesheets(raw)
    rows = staged.where(F.col("employee_id") == "E1").collect()
    # Hours text '1' is the first by code point among '1'..'20'.
    assert [(r.date, r.hours) for r in rows] == [(dt.date(2023, 3, 5), Decimal("1.00"))]
    assert staged.count() == 6001

    buf = io.StringIO()
    with redirect_stdout(buf):
        staging.timesheet_survivors(raw, None).explain(mode="formatted")
    details = buf.getvalue().split("\n\n", 1)[1]
    # Plan nodes are listed from the scan upwards: the partial aggregate precedes the key exchange.
    assert details.index("partial_min") < details.index("hashpartitioning(date")
