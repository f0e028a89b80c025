"""Ride and funding analyses against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caselab.functions.time import to_timestamp_dayfirst
from caselab.plans import funding as FU
from caselab.plans import rides as R
from tests.oracle import assert_same

CASES = [
    (R.ride_request_parse, R.RIDE_REQUEST_PARSE_SQL, ["request_id"]),
    (R.request_status_mix, R.REQUEST_STATUS_MIX_SQL, ["pickup_point", "status"]),
    (R.top_cancelling_drivers, R.TOP_CANCELLING_DRIVERS_SQL, ["driver_id"]),
    (R.demand_gap_by_hour, R.DEMAND_GAP_BY_HOUR_SQL, ["pickup_point", "request_hour"]),
    (R.demand_gap_by_slot, R.DEMAND_GAP_BY_SLOT_SQL, ["time_slot", "pickup_point", "measure"]),
    (R.ride_outcomes_by_day, R.RIDE_OUTCOMES_BY_DAY_SQL, ["request_date", "pickup_point"]),
    (FU.company_key_audit, FU.COMPANY_KEY_AUDIT_SQL, ["column_name"]),
    (FU.orphan_rounds, FU.ORPHAN_ROUNDS_SQL, ["funding_round_permalink"]),
    (FU.funding_master_frame, FU.FUNDING_MASTER_FRAME_SQL, ["funding_round_permalink"]),
    (FU.funding_type_averages, FU.FUNDING_TYPE_AVERAGES_SQL, ["funding_round_type"]),
    (FU.top_countries_by_funding, FU.TOP_COUNTRIES_BY_FUNDING_SQL, ["country_code"]),
    (FU.company_sector_lookup, FU.COMPANY_SECTOR_LOOKUP_SQL, ["permalink"]),
    (FU.unmapped_categories, FU.UNMAPPED_CATEGORIES_SQL, ["primary_category"]),
    (FU.sector_investment_summary, FU.SECTOR_INVESTMENT_SUMMARY_SQL, ["country_code", "main_sector"]),
    (FU.top_company_per_sector, FU.TOP_COMPANY_PER_SECTOR_SQL, ["country_code", "main_sector"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, fn, sql, key, folder):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), sql, base, key, rel=1e-9)


def test_dayfirst_layouts(spark):
    rows = [("11/7/2016 9:05",), ("13-07-2016 08:33:16",), ("32/7/2016 9:05",), ("2016-07-11 09:05",), (None,)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(to_timestamp_dayfirst("s").alias("t")).collect()]
    assert [g.isoformat() if g else None for g in got] == ["2016-07-11T09:05:00", "2016-07-13T08:33:16", None, None, None]


def test_zero_repair_only_touches_zeros_next_to_letters(spark):
    df = spark.createDataFrame([("Fi0nce",), ("Web 2.0",), ("A0lytics",), ("Ca00da",)], "c string")
    got = [r[0] for r in df.select(F.regexp_replace("c", FU.ZERO_FOR_NA, "na")).collect()]
    assert got == ["Finance", "Web 2.0", "Analytics", "Cananada"]
