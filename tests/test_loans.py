"""Loan cleaning, profiles and default analyses against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caselab.functions.time import month_year_to_date
from caselab.plans import loans as L
from tests.oracle import assert_same

CASES = [
    (L.loan_clean, L.LOAN_CLEAN_SQL, ["id"]),
    (L.default_rate_by_dimension, L.DEFAULT_RATE_BY_DIMENSION_SQL, ["dimension", "level"]),
    (L.interest_rate_risk_bands, L.INTEREST_RATE_RISK_BANDS_SQL, ["band"]),
    (L.loan_status_share_by_grade, L.LOAN_STATUS_SHARE_BY_GRADE_SQL, ["grade", "loan_status"]),
    (L.loan_income_bands, L.LOAN_INCOME_BANDS_SQL, ["income_band"]),
    (L.loan_income_trim, L.LOAN_INCOME_TRIM_SQL, ["id"]),
    (L.loan_numeric_correlations, L.LOAN_NUMERIC_CORRELATIONS_SQL, ["col_a", "col_b"]),
    (L.loan_numeric_profile, L.LOAN_NUMERIC_PROFILE_SQL, ["column_name"]),
    (L.loan_row_null_profile, L.LOAN_ROW_NULL_PROFILE_SQL, ["n_nulls"]),
    (L.loan_table_info, L.LOAN_TABLE_INFO_SQL, ["column_name"]),
    (L.loan_amount_histogram, L.LOAN_AMOUNT_HISTOGRAM_SQL, ["bin"]),
    (L.income_density_curve, L.INCOME_DENSITY_CURVE_SQL, ["loan_status", "grid_index"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, fn, sql, key, folder):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), sql, base, key, rel=1e-7)


def test_month_year_century_pivot(spark):
    rows = [("Dec-11",), ("jan-69",), ("Feb-68",), ("DEC-99",), ("Dex-11",), ("12-11",), (None,)]
    got = [r.d for r in spark.createDataFrame(rows, "s string").select(month_year_to_date("s").alias("d")).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2011-12-01", "1969-01-01", "2068-02-01", "1999-12-01", None, None, None]


def test_emp_years(spark):
    rows = [("< 1 year",), ("10+ years",), ("n/a",), ("3 years",), (None,)]
    got = [r.e for r in spark.createDataFrame(rows, "s string").select(L.emp_years("s").alias("e")).collect()]
    assert got == [0, 10, None, 3, None]


def test_clean_table_drops_uninformative_columns(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dropped = L.write_clean_loans(L.loans(spark, sf001), f"{out}/t")
    assert {"annual_inc_joint", "dti_joint", "mths_since_last_record"} <= set(dropped)
    assert {"acc_now_delinq", "delinq_amnt", "tax_liens"} <= set(dropped)
    cols = spark.read.parquet(f"{out}/t").columns
    assert all(c in cols for c, _ in L.CLEAN_COLUMNS)


def test_shares_sum_to_100_per_grade(spark, sf001):
    s = L.loan_status_share_by_grade(spark, sf001).groupBy("grade").agg(F.sum("pct_of_grade").alias("t")).collect()
    assert all(abs(r.t - 100) < 1e-9 for r in s)
