"""Model fitting on Spark ML: assembly, linear and logistic models, trees, forests and tuning.

Every fit is a Spark ML estimator over the executors' rows; only model
parameters (one value per feature, class or tree node) reach the driver.
Cross-validation folds come from a hash of the row key, so they are
repeatable and need no shuffle to assign.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselab.operators.features import hash_fraction, strongest_features


def assemble(df: DataFrame, cols, out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column (NULLs must be handled first)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def with_folds(df: DataFrame, key: str, k: int = 5, seed: int = 7, col: str = "fold") -> DataFrame:
    """Assign each row a fold 0..k-1 from a hash of its key."""
    return df.withColumn(col, F.least(F.floor(hash_fraction(key, seed) * k), F.lit(k - 1)).cast("int"))


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a Spark ML probability vector."""
    return vector_to_array(F.col(col))[1]


@dataclass
class LinearFit:
    """Least-squares fit statistics (intercept first in ``names``)."""

    names: list
    coefficients: list
    std_errors: list
    t_values: list
    p_values: list
    r2: float
    r2_adj: float
    n: int
    f_value: float
    aic: float
    bic: float


def ols(df: DataFrame, features, label: str, weight: str | None = None) -> LinearFit:
    """Least squares with intercept via the normal equations, with t-test p-values."""
    data = assemble(df, features)
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0, fitIntercept=True)
    if weight:
        lr.setWeightCol(weight)
    model = lr.fit(data)
    s = model.summary
    # Spark lists the intercept last in its coefficient statistics.
    n, k = int(s.numInstances), len(features) + 1
    squares = float(s.meanSquaredError) * n
    likelihood = -(n / 2) * (math.log(2 * math.pi * squares / n) + 1) if squares else math.inf
    se, tv, pv = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    return LinearFit(
        ["intercept"] + list(features),
        [float(model.intercept)] + [float(c) for c in model.coefficients],
        [se[-1]] + se[:-1],
        [tv[-1]] + tv[:-1],
        [pv[-1]] + pv[:-1],
        float(s.r2),
        float(s.r2adj),
        n,
        float(s.r2) / (k - 1) / ((1 - float(s.r2)) / (n - k)) if k > 1 and s.r2 < 1 else float("nan"),
        2 * k - 2 * likelihood,
        k * math.log(n) - 2 * likelihood,
    )


@dataclass
class LogitFit:
    """Maximum-likelihood logit: a (coefficient, standard error, z, p) per term, intercept first."""

    terms: dict
    n: int
    deviance: float


def logit(df: DataFrame, names, label: str, features: str = "features") -> LogitFit:
    """Unpenalised logit with intercept by iteratively reweighted least squares; ``names`` label the vector's entries."""
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol=features, labelCol=label, regParam=0.0, maxIter=100, tol=1e-10
    )
    model = glm.fit(df)
    s = model.summary
    # Spark lists the intercept last in its coefficient statistics.
    rows = zip([*model.coefficients, model.intercept], s.coefficientStandardErrors, s.tValues, s.pValues, strict=True)
    terms = dict(zip([*names, "intercept"], (tuple(map(float, r)) for r in rows), strict=True))
    return LogitFit({"intercept": terms.pop("intercept"), **terms}, int(s.numInstances), float(s.deviance))


def logistic(
    features_df: DataFrame,
    label: str,
    weight: str | None = None,
    reg: float = 0.0,
    max_iter: int = 100,
    features: str = "features",
):
    """Binary logistic regression (L2 penalty ``reg``; 0 for an unpenalised fit)."""
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=0.0, maxIter=max_iter, standardization=False
    )
    if weight:
        lr.setWeightCol(weight)
    return lr.fit(features_df)


def tuned(
    estimator, grid, train: DataFrame, metric: str, fold_col: str = "fold", parallelism: int = 4, metric_label=None, folds: int = 5
):
    """k-fold cross-validation over a parameter grid on an existing fold column (values 0..folds-1); refits the best."""
    ev = MulticlassClassificationEvaluator(labelCol=estimator.getLabelCol(), metricName=metric)
    if metric_label is not None:
        ev.setMetricLabel(float(metric_label))
    cv = CrossValidator(
        estimator=estimator, estimatorParamMaps=grid, evaluator=ev, foldCol=fold_col, numFolds=folds, parallelism=parallelism
    )
    return cv.fit(train)


#: Trees keep the node that each row has reached, so that no level walks down from the root again.
KEEP_NODES = {"cacheNodeIds": True, "checkpointInterval": -1}


def decision_tree_grid(label: str, weight: str | None, depths=(4, 8), min_leaf=(1, 20)):
    dt = DecisionTreeClassifier(featuresCol="features", labelCol=label, seed=11, **KEEP_NODES)
    if weight:
        dt.setWeightCol(weight)
    grid = ParamGridBuilder().addGrid(dt.maxDepth, list(depths)).addGrid(dt.minInstancesPerNode, list(min_leaf)).build()
    return dt, grid


def random_forest_grid(label: str, weight: str | None, trees=(60,), depths=(6, 10), subset=("sqrt",)):
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, seed=13, **KEEP_NODES)
    if weight:
        rf.setWeightCol(weight)
    grid = (
        ParamGridBuilder()
        .addGrid(rf.numTrees, list(trees))
        .addGrid(rf.maxDepth, list(depths))
        .addGrid(rf.featureSubsetStrategy, list(subset))
        .build()
    )
    return rf, grid


def linear_svm_ovr(label: str, features: str = "features", reg: float = 0.01, max_iter: int = 50, parallelism: int = 4):
    """Multiclass linear SVM as one-vs-rest binary hinge-loss classifiers."""
    svc = LinearSVC(featuresCol=features, regParam=reg, maxIter=max_iter)
    return OneVsRest(classifier=svc, featuresCol=features, labelCol=label, parallelism=parallelism)


def feature_importance(model, names) -> list:
    """(name, importance) pairs sorted by importance descending, ties by name."""
    imp = model.featureImportances.toArray()
    pairs = [(n, float(v)) for n, v in zip(names, imp)]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


def fit_selected(train: DataFrame, numeric, categories, label: str, n: int, scaler, estimator) -> PipelineModel:
    """Encode, scale, choose ``n`` features and fit: one pipeline that also scores new rows.

    ``scaler`` is an unfitted Spark ML scaler.  Each category level is one
    position of a sparse vector, however many there are; NULL and levels not
    seen in training have none.
    """
    indexed, levels = [f"{c}_index" for c in categories], [f"{c}_levels" for c in categories]
    encode = Pipeline(
        stages=[
            StringIndexer(inputCols=list(categories), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=levels),
            VectorAssembler(inputCols=list(numeric), outputCol="numbers"),
            scaler.setInputCol("numbers").setOutputCol("scaled"),
            VectorAssembler(inputCols=["scaled", *levels], outputCol="encoded"),
        ]
    ).fit(train)
    encoded = encode.transform(train).select("encoded", F.col(label).cast("double").alias(label)).cache()
    slicer = VectorSlicer(inputCol="encoded", outputCol="features", indices=strongest_features(encoded, "encoded", label, n))
    model = estimator.fit(slicer.transform(encoded))
    encoded.unpersist()
    return PipelineModel([*encode.stages, slicer, model])


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


__all__ = [
    "Pipeline",
    "PipelineModel",
    "assemble",
    "with_folds",
    "positive_probability",
    "LinearFit",
    "LogitFit",
    "logit",
    "ols",
    "logistic",
    "tuned",
    "decision_tree_grid",
    "random_forest_grid",
    "linear_svm_ovr",
    "feature_importance",
    "save_model",
    "accuracy_of",
]


def accuracy_of(pred_df: DataFrame, label: str, prediction: str) -> float | None:
    row = pred_df.agg(F.avg((F.col(prediction) == F.col(label).cast("double")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else None
