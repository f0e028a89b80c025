"""Trip audit, clean load and metrics against their DuckDB statements."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from caselab.operators.profile import rule_violations, violations_by_group
from caselab.plans import trips as T
from tests.oracle import assert_same, duck_rows

CASES = [
    (T.trip_rule_failures, T.TRIP_RULE_FAILURES_SQL, ["rule"]),
    (T.trip_quality_audit, T.TRIP_QUALITY_AUDIT_SQL, ["vendorid"]),
    (T.trip_retention_report, T.TRIP_RETENTION_REPORT_SQL, None),
    (T.trip_period_counts, T.TRIP_PERIOD_COUNTS_SQL, ["pickup_year", "pickup_month"]),
    (T.trip_fare_by_vendor, T.TRIP_FARE_BY_VENDOR_SQL, ["vendorid"]),
    (T.trip_party_tips, T.TRIP_PARTY_TIPS_SQL, None),
    (T.trip_amount_quantiles, T.TRIP_AMOUNT_QUANTILES_SQL, ["measure"]),
    (T.trip_extra_charge_share, T.TRIP_EXTRA_CHARGE_SHARE_SQL, None),
    (T.trip_tip_buckets, T.TRIP_TIP_BUCKETS_SQL, ["tip_bucket"]),
    (T.trip_speed_comparison, T.TRIP_SPEED_COMPARISON_SQL, ["segment"]),
    (T.trip_hot_zone_summary, T.TRIP_HOT_ZONE_SUMMARY_SQL, ["pulocationid"]),
    (T.trip_daily_running_total, T.TRIP_DAILY_RUNNING_TOTAL_SQL, ["pickup_date"]),
    (T.trip_distance_fare_grid, T.TRIP_DISTANCE_FARE_GRID_SQL, ["dist_bin", "fare_bin"]),
    (T.trip_clean_load, T.TRIP_CLEAN_LOAD_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, fn, sql, key, folder):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), sql, base, key, rel=1e-9)


def test_approx_deciles_within_rank_error(spark, sf001):
    got = T.approx_trip_amount_quantiles(spark, sf001).collect()
    assert len(got) == 27
    for measure in ["fare_amount", "tip_amount", "trip_distance"]:
        _, vals = duck_rows(f"SELECT {measure} FROM {T.VALID_TRIPS_SQL} WHERE {measure} IS NOT NULL", sf001)
        values = sorted(v[0] for v in vals)
        n = len(values)
        for r in [g for g in got if g.measure == measure]:
            target = math.ceil(r.q * n)
            lo, hi = values[max(0, int(target - 0.01 * n) - 1)], values[min(n - 1, int(target + 0.01 * n))]
            assert lo <= r.value <= hi


def test_clean_load_partitions_survive_and_rerun_is_idempotent(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{out}/clean"
    raw = T.trips(spark, sf001)
    T.clean_load(raw, path)
    first = T.read_clean(spark, path).count()
    # Reload only December: November partitions must survive, December must not double.
    T.clean_load(raw.where(F.month("tpep_pickup_datetime") == 12), path)
    assert T.read_clean(spark, path).count() == first
    pruned = T.read_clean(spark, path).where(F.col("month") == 11)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_rules_treat_nulls_as_unknown(spark):
    rows = [(1, None, None, 1, 1.0, 1, "N", 1, 1, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8)]
    df = spark.createDataFrame(rows, T.TRIP_SCHEMA)
    r = {x.rule: (x.n_failed, x.n_unknown) for x in rule_violations(df, T.trip_rules()).collect()}
    assert r["pickup_in_period"] == (0, 1) and r["fare_amount_nonneg"] == (0, 0)
    audit = violations_by_group(df, T.trip_rules(), "vendorid").first()
    assert (audit.n_invalid, audit.n_unknown, audit.n_valid) == (0, 1, 0)
