"""Car brand, price box stats, VIF, backward elimination and the price model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselab.plans import cars as C
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(C.car_brand_cleanup(spark, base), C.CAR_BRAND_CLEANUP_SQL, base, ["car_ID"])
    assert_same(C.car_price_box_stats(spark, base), C.CAR_PRICE_BOX_STATS_SQL, base, ["carbody"], rel=1e-9)


def test_brand_laws(spark):
    df = spark.createDataFrame([("VW golf",), ("vw Golf",), ("Maxda",), ("Alfa Romero giulia",)], "CarName string")
    got = [r[0] for r in df.select(C.brand("CarName")).collect()]
    assert got == ["volkswagen", "volkswagen", "mazda", "alfa"]
    assert [r[0] for r in df.select(C.brand("CarName", {})).collect()] == ["vw", "vw", "maxda", "alfa"]


def _design(spark, base):
    pdf = C.cars(spark, base).select(*C.NUMERIC_FEATURES, C.TARGET).toPandas().astype(float)
    return pdf


def test_vif_matches_regressions(spark, sf001):
    got = {r.feature: r.vif for r in C.car_feature_vif(spark, sf001).collect()}
    pdf = _design(spark, sf001)
    for f in C.NUMERIC_FEATURES:
        others = [o for o in C.NUMERIC_FEATURES if o != f]
        X = np.column_stack([np.ones(len(pdf)), pdf[others].to_numpy()])
        y = pdf[f].to_numpy()
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        r2 = 1 - ((y - X @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[f] == pytest.approx(1 / (1 - r2), rel=1e-6)
        assert got[f] >= 1


def test_backward_elimination_follows_smallest_t(spark, sf001):
    steps = C.car_backward_elimination(spark, sf001).orderBy("step").collect()
    pdf = _design(spark, sf001)
    feats = list(C.NUMERIC_FEATURES)
    y = pdf[C.TARGET].to_numpy()
    for s in steps:
        X = np.column_stack([np.ones(len(pdf)), pdf[feats].to_numpy()])
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        n, p = X.shape
        sigma2 = resid @ resid / (n - p)
        se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
        t = np.abs(beta / se)[1:]
        assert feats[int(np.argmin(t))] == s.dropped_feature
        r2 = 1 - resid @ resid / ((y - y.mean()) ** 2).sum()
        assert s.adj_r2 == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p), rel=1e-6)
        assert s.n_features == len(feats) and s.p_value > 0.05
        feats.remove(s.dropped_feature)


def test_price_model_split_and_quality(spark, sf001):
    rows = {r.split: r for r in C.car_price_model(spark, sf001).collect()}
    total = C.cars(spark, sf001).count()
    assert rows["train"].n_rows + rows["test"].n_rows == total
    assert 0.25 <= rows["test"].n_rows / total <= 0.35
    assert rows["test"].r2 > 0.5
