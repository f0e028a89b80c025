"""Plan properties: relational queries stay in the JVM; hash splits are disjoint and complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caselab.operators.features import train_test_split
from caselab.plans import funding, loans, rides, tickets, trips

RELATIONAL = [
    tickets.time_bin_top_codes,
    tickets.top_ticketed_plates,
    trips.trip_quality_audit,
    trips.trip_speed_comparison,
    rides.demand_gap_by_slot,
    funding.sector_investment_summary,
    loans.default_rate_by_dimension,
    loans.income_density_curve,
]


@pytest.mark.parametrize("fn", RELATIONAL, ids=[f.__name__ for f in RELATIONAL])
def test_no_python_in_plan(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pushdown_and_pruning(spark, sf001):
    plan = trips.trip_fare_by_vendor(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    assert "store_and_fwd_flag" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hash_split_is_disjoint_complete_and_repeatable(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = train_test_split(df, "key", 0.7, 42)
    b = train_test_split(df, "key", 0.7, 42)
    assert a.join(b, "key").where(a.split != b.split).count() == 0
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(counts.values()) == 5000 and 0.65 < counts["train"] / 5000 < 0.75
