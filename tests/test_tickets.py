"""Ticket analyses against their DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caselab.functions.time import clock_hour
from caselab.plans import tickets as T
from tests.oracle import assert_same

CASES = [
    (T.time_bin_top_codes, T.TIME_BIN_TOP_CODES_SQL, ["hour_bin", "violation_code"]),
    (T.top_violation_codes, T.TOP_VIOLATION_CODES_SQL, ["violation_code"]),
    (T.top_vehicle_attributes, T.TOP_VEHICLE_ATTRIBUTES_SQL, ["attribute", "value"]),
    (T.top_precincts, T.TOP_PRECINCTS_SQL, ["role", "precinct"]),
    (T.busiest_precinct_codes, T.BUSIEST_PRECINCT_CODES_SQL, ["issuer_precinct", "violation_code"]),
    (T.top_code_busiest_bins, T.TOP_CODE_BUSIEST_BINS_SQL, ["violation_code", "hour_bin"]),
    (T.season_top_codes, T.SEASON_TOP_CODES_SQL, ["season", "violation_code"]),
    (T.ticket_fine_revenue, T.TICKET_FINE_REVENUE_SQL, ["violation_code"]),
    (T.top_ticketed_plates, T.TOP_TICKETED_PLATES_SQL, ["plate_id"]),
    (T.ticket_counts_by_year, T.TICKET_COUNTS_BY_YEAR_SQL, ["issue_year"]),
    (T.ticket_distinct_profile, T.TICKET_DISTINCT_PROFILE_SQL, ["column_name"]),
    (T.ticket_clean, T.TICKET_CLEAN_SQL, ["Summons_Number"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, fn, sql, key, folder):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), sql, base, key)


def test_clock_hour_examples(spark):
    rows = [("0143A",), ("1210A",), ("1210P",), ("1159P",), ("1310P",), (".240A",), ("0143",), ("",), (None,),
            ("0000A",), ("0000P",), ("0143a",), ("1200P",), ("0930P",)]
    df = spark.createDataFrame(rows, "t string").select(clock_hour("t").alias("h"))
    got = [r.h for r in df.collect()]
    assert got == [1, 0, 12, 23, None, None, None, None, None, 0, 12, None, 12, 21]


def test_approx_plates_within_bounds(spark, sf001):
    approx = {r.registration_state: r for r in T.approx_plates_per_state(spark, sf001).collect()}
    exact = (
        T.tickets(spark, sf001)
        .groupBy("Registration_State")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Plate_ID").alias("d"))
        .collect()
    )
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r.Registration_State]
        assert a.n_tickets == r.n
        assert abs(a.approx_plates - r.d) <= max(0.05 * r.d, 10 if r.d < 1000 else 0)


def test_fine_revenue_keeps_codes_without_tickets(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(
        [(1, "A", "NY", None, 21, None, None, 1, 1, None)],
        T.TICKET_SCHEMA,
    ).write.parquet(f"{folder}/tickets.parquet")
    rows = {r.violation_code: (r.n_tickets, r.fine, r.revenue) for r in T.ticket_fine_revenue(spark, folder).collect()}
    assert rows == {21: (1, 55, 55), 36: (0, 50, 0), 38: (0, 50, 0)}
