"""Encoding, splits, saved models and fitted state."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.sql import functions as F

from caselab.operators.features import stratified_split
from caselab.operators.models import fit_selected
from caselab.plans import cars, leads, loans
from caselab.session import fitted
from tests.oracle import assert_same


def test_levels_that_differ_in_case_and_many_levels(spark):
    rows = [(float(i % 7), "Ads" if i % 2 else "ads", f"level {i % 1200}", i % 2) for i in range(3600)]
    df = spark.createDataFrame([*rows, (1.0, None, None, 0)], "x double, source string, many string, y int")
    estimator = LogisticRegression(featuresCol="features", labelCol="y", maxIter=20)
    model = fit_selected(df, ["x"], ["source", "many"], "y", 2, StandardScaler(), estimator)
    new = spark.createDataFrame([(0.0, "Ads", "level 1"), (0.0, "ads", "unseen"), (0.0, None, None)], "x double, source string, many string")
    predicted = [r.prediction for r in model.transform(new).collect()]
    assert predicted[:2] == [1.0, 0.0]


def test_each_class_trains_on_its_share(spark):
    df = spark.range(1000).withColumn("label", F.when(F.col("id") < 3, 0).when(F.col("id") < 100, 1).otherwise(2))
    split = stratified_split(df, "id", "label", 0.2)
    shares = {r.label: r.n for r in split.where("split = 'train'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    sizes = {0: 3, 1: 97, 2: 900}
    assert shares == {k: math.ceil(0.2 * n) for k, n in sizes.items()}


def test_fitted_state_follows_the_files(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    for n in (3, 3, 5):
        spark.range(n).write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
        assert fitted(table, "test", table.count) == n


def test_saved_price_model_prices_unseen_cars(spark, sf001):
    path = cars.fit_price_model(spark, sf001)
    new = cars.cars(spark, sf001).limit(3).withColumn("CarName", F.lit("unheard of")).withColumn("fuelsystem", F.lit("none"))
    assert all(math.isfinite(r.predicted_price) for r in cars.price_cars(new, path).collect())


def test_regression_summary_matches_numpy(spark, sf001):
    rows = cars.car_price_regression_summary(spark, sf001).collect()
    data = cars.cars(spark, sf001).toPandas()
    x = np.column_stack([np.ones(len(data)), *[data[r.term].astype(float) for r in rows[1:]]])
    y = data["price"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    rest, (n, k) = ((y - x @ beta) ** 2).sum(), x.shape
    assert [r.coefficient for r in rows] == pytest.approx(beta.tolist(), rel=1e-5)
    likelihood = -(n / 2) * (math.log(2 * math.pi * rest / n) + 1)
    whole = ((y - y.mean()) ** 2).sum()
    assert rows[0].aic == pytest.approx(2 * k - 2 * likelihood, rel=1e-7)
    assert rows[0].bic == pytest.approx(k * math.log(n) - 2 * likelihood, rel=1e-7)
    assert rows[0].f_value == pytest.approx((whole - rest) / (k - 1) / (rest / (n - k)), rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_groupings_against_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(leads.lead_source_conversion(spark, base), leads.LEAD_SOURCE_CONVERSION_SQL, base, ["lead_source"], rel=1e-9)
    assert_same(loans.loan_purpose_grade_default(spark, base), loans.LOAN_PURPOSE_GRADE_DEFAULT_SQL, base, ["grade", "purpose"], rel=1e-9)


def test_default_rates_do_not_read_free_text(spark, sf001, capsys):
    loans.default_rate_by_dimension(spark, sf001).explain("formatted")
    schema = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert schema and not any("desc:" in line or "url:" in line for line in schema)


def test_lead_model_quality(spark, data_root):
    test = leads.lead_conversion_model(spark, f"{data_root}/sf0.1").where("split = 'test'").first()
    assert test.auc >= 0.75
    assert test.accuracy >= 0.70


def test_price_model_quality(spark, data_root):
    assert cars.car_price_model(spark, f"{data_root}/sf0.1").where("split = 'test'").first().r2 >= 0.75
