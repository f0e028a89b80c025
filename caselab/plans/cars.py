"""Car price modelling: brand clean-up, price distributions, collinearity, feature elimination and a price model.

Least-squares fits run on Spark ML's normal-equation solver, which builds
the feature Gram matrix in one distributed pass; variance inflation
factors come from the inverse of the correlation matrix, also one pass.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselab.functions.text import first_token
from caselab.operators.evaluate import regression_metrics
from caselab.operators.features import train_test_split, vif
from caselab.operators.models import fit_selected, ols, save_model
from caselab.operators.stats import box_stats, histogram
from caselab.session import fitted, output_path
from caselab.sources.tables import read_table

# Default corrections of misspelt brand names: misspelling -> brand.
BRAND_CORRECTIONS = {
    "maxda": "mazda",
    "porcshce": "porsche",
    "toyouta": "toyota",
    "vokswagen": "volkswagen",
    "vw": "volkswagen",
}

NUMERIC_FEATURES = [
    "wheelbase",
    "carlength",
    "carwidth",
    "carheight",
    "curbweight",
    "enginesize",
    "boreratio",
    "stroke",
    "compressionratio",
    "horsepower",
    "peakrpm",
    "citympg",
    "highwaympg",
]
CATEGORICAL_FEATURES = [
    "symboling",
    "fueltype",
    "aspiration",
    "doornumber",
    "carbody",
    "drivewheel",
    "enginelocation",
    "enginetype",
    "cylindernumber",
    "fuelsystem",
    "brand",
]
TARGET = "price"
MAX_P = 0.05
N_SELECTED = 10
SEED = 42


def cars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cars")


def brand(col: str = "CarName", corrections: dict | None = None):
    """Lower-cased first word of the name, corrected through ``corrections`` (unlisted names pass)."""
    corrections = BRAND_CORRECTIONS if corrections is None else corrections
    b = F.lower(first_token(col))
    if not corrections:
        return b
    m = F.create_map(*[z for k, v in corrections.items() for z in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, b), b)


def car_brand_cleanup(spark: SparkSession, base_dir: str, corrections: dict | None = None) -> DataFrame:
    """Brand of every car."""
    return cars(spark, base_dir).select("car_ID", brand("CarName", corrections).alias("brand"))


def car_price_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of price per body type."""
    return box_stats(cars(spark, base_dir), TARGET, "carbody").select(
        "carbody", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def car_feature_vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation factor of each numeric attribute against the others."""
    values = vif(cars(spark, base_dir), NUMERIC_FEATURES)
    return spark.createDataFrame(list(zip(NUMERIC_FEATURES, values)), "feature string, vif double")


def backward_elimination(df: DataFrame, features, label: str, max_p: float = MAX_P) -> list:
    """Drop the feature with the largest p-value above ``max_p`` (ties: name order) one at a time.

    Returns one ``(step, dropped_feature, p_value, adj_r2_before, n_features_before)``
    per round; stops when all p-values are at most ``max_p`` or one feature remains.
    """
    feats = list(features)
    steps = []
    data = df.select(*feats, label).cache()
    while len(feats) > 1:
        fit = ols(data, feats, label)
        pv = dict(zip(fit.names[1:], fit.p_values[1:]))
        worst = sorted(feats, key=lambda f: (-pv[f], f))[0]
        if not pv[worst] > max_p:
            break
        steps.append((len(steps) + 1, worst, float(pv[worst]), fit.r2_adj, len(feats)))
        feats = [f for f in feats if f != worst]
    data.unpersist()
    return steps


def car_backward_elimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step log of p-value backward elimination over the numeric attributes."""
    c = cars(spark, base_dir).select(*[F.col(f).cast("double") for f in NUMERIC_FEATURES], F.col(TARGET).cast("double"))
    steps = backward_elimination(c, NUMERIC_FEATURES, TARGET)
    return spark.createDataFrame(steps, "step int, dropped_feature string, p_value double, adj_r2 double, n_features int")


def car_price_regression_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression table of price on the features that backward elimination leaves, with the fit statistics."""
    data = cars(spark, base_dir).select(*[F.col(f).cast("double") for f in NUMERIC_FEATURES], F.col(TARGET).cast("double"))
    dropped = {step[1] for step in backward_elimination(data, NUMERIC_FEATURES, TARGET)}
    fit = ols(data, [f for f in NUMERIC_FEATURES if f not in dropped], TARGET)
    shared = (fit.r2, fit.r2_adj, fit.f_value, fit.aic, fit.bic)
    rows = [(*term, round(p, 3), *shared) for *term, p in zip(fit.names, fit.coefficients, fit.std_errors, fit.t_values, fit.p_values)]
    numbers = ("coefficient", "std_error", "t_value", "p_value", "r2", "adj_r2", "f_value", "aic", "bic")
    return spark.createDataFrame(rows, "term string, " + ", ".join(f"{n} double" for n in numbers))


def car_features(raw: DataFrame) -> DataFrame:
    """Model inputs of any cars."""
    named = raw.withColumn("brand", brand()).withColumn("symboling", F.col("symboling").cast("string"))
    return named.select("car_ID", F.col(TARGET).cast("double").alias(TARGET), *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def fit_price_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    """Encode, scale, select ten features and fit least squares on 70% of the cars; returns where the pipeline is saved."""

    def build():
        split = train_test_split(car_features(cars(spark, base_dir)), "car_ID", 0.7, SEED)
        train = split.where(F.col("split") == "train")
        estimator = LinearRegression(featuresCol="features", labelCol=TARGET)
        model = fit_selected(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, TARGET, N_SELECTED, MinMaxScaler(), estimator)
        path = f"{output_path(spark, 'car_price_model')}/model"
        save_model(model, path)
        return path

    path = fitted(cars(spark, base_dir), "car price model", build)
    if out_dir:
        model, path = PipelineModel.load(path), f"{output_path(spark, 'car_price_model', out_dir)}/model"
        save_model(model, path)
    return path


def price_cars(raw: DataFrame, model_path: str) -> DataFrame:
    """Price any cars with a saved model; ``split`` tells which of them it was trained on."""
    scored = PipelineModel.load(model_path).transform(train_test_split(car_features(raw), "car_ID", 0.7, SEED))
    return scored.select("car_ID", "split", TARGET, F.col("prediction").alias("predicted_price"))


def car_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, R^2 and RMSE of the price model on the training and test parts."""
    scored = price_cars(cars(spark, base_dir), fit_price_model(spark, base_dir))
    rows = []
    for part in ["train", "test"]:
        m = regression_metrics(scored.where(F.col("split") == part), TARGET, "predicted_price").first()
        rows.append((part, m["n_rows"], m["r2"], m["rmse"]))
    return spark.createDataFrame(rows, "split string, n_rows bigint, r2 double, rmse double")


def car_price_predictions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price and residual of every car by the saved model; the histogram of training residuals is written."""
    scored = price_cars(cars(spark, base_dir), fit_price_model(spark, base_dir))
    scored = scored.withColumn("residual", F.col(TARGET) - F.col("predicted_price"))
    bins = histogram(scored.where(F.col("split") == "train"), "residual", 20)
    bins.write.mode("overwrite").parquet(f"{output_path(spark, 'car_price_predictions', out_dir)}/residual_histogram")
    return scored


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``cars``.

CAR_BRAND_CLEANUP_SQL = """
SELECT car_ID, CASE lower(regexp_extract(CarName, '\\S+', 0))
  WHEN 'maxda' THEN 'mazda' WHEN 'porcshce' THEN 'porsche' WHEN 'toyouta' THEN 'toyota'
  WHEN 'vokswagen' THEN 'volkswagen' WHEN 'vw' THEN 'volkswagen'
  ELSE lower(regexp_extract(CarName, '\\S+', 0)) END AS brand
FROM cars"""

CAR_PRICE_BOX_STATS_SQL = """
WITH q AS (SELECT carbody, count(price) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
                  quantile_cont(price, 0.75) AS q3 FROM cars GROUP BY carbody)
SELECT q.carbody, q.n, q.q1, q.median, q.q3,
       min(c.price) FILTER (WHERE c.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(c.price) FILTER (WHERE c.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE c.price < q.q1 - 1.5 * (q.q3 - q.q1) OR c.price > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM cars c JOIN q USING (carbody) GROUP BY q.carbody, q.n, q.q1, q.median, q.q3"""
