"""Cases at the edge: malformed clocks, collinear features, tables without valid rows, and named output folders."""

from __future__ import annotations

import numpy as np
import pytest

from caselab.functions.time import clock_hour, to_timestamp_dayfirst
from caselab.operators.features import vif_from_correlation
from caselab.plans import cars, leads, trips


def test_clocks_end_with_their_last_character(spark):
    texts = spark.createDataFrame([("0143A", "11/7/2016 9:05"), ("0143A\n", "11/7/2016 9:05\n"), ("0143P", "13-07-2016 08:33:16\n")], "a string, b string")
    found = texts.select(clock_hour("a").alias("h"), to_timestamp_dayfirst("b").isNotNull().alias("t")).collect()
    assert [(r.h, r.t) for r in found] == [(1, True), (None, False), (13, False)]


def test_only_collinear_features_lack_an_inflation_factor():
    x = np.random.default_rng(2).normal(size=(500, 4))
    x[:, 2] += x[:, 3]
    with_copy = np.column_stack([x, 2 * x[:, 0]])
    found = vif_from_correlation(np.corrcoef(with_copy, rowvar=False))
    assert found[0] is found[4] is None
    expected = np.diag(np.linalg.inv(np.corrcoef(x, rowvar=False)))
    assert found[1:4] == pytest.approx(expected[1:].tolist(), rel=1e-6)


def test_loads_without_valid_rows_are_empty(spark, data_root, tmp_path):
    trips.trips(spark, f"{data_root}/odd").limit(0).write.parquet(f"{tmp_path}/trips.parquet")
    found = trips.trip_clean_load(spark, str(tmp_path))
    assert found.count() == 0 and found.columns[-2:] == ["month", "day"]


def test_every_column_of_an_empty_table_is_screened(spark, data_root):
    empty = leads.leads(spark, f"{data_root}/odd").limit(0)
    assert sorted(r.column_name for r in leads.column_screen(empty).collect()) == sorted(empty.columns)


def test_models_are_saved_in_each_named_folder(spark, data_root, tmp_path):
    for name in ("one", "two"):
        path = cars.fit_price_model(spark, f"{data_root}/sf0.01", f"{tmp_path}/{name}")
        assert path.startswith(f"{tmp_path}/{name}") and cars.price_cars(cars.cars(spark, f"{data_root}/sf0.01"), path).count()
