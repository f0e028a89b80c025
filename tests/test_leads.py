"""Lead profiles and screen against DuckDB; model outputs against their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselab.plans import churn as C
from caselab.plans import leads as L
from tests.oracle import assert_same

CASES = [
    (L.lead_categorical_profile, L.LEAD_CATEGORICAL_PROFILE_SQL, ["column_name"]),
    (L.lead_column_screen, L.LEAD_COLUMN_SCREEN_SQL, ["column_name"]),
    (L.lead_outlier_trim, L.LEAD_OUTLIER_TRIM_SQL, ["prospect_id"]),
    (C.subscriber_null_profile, C.SUBSCRIBER_NULL_PROFILE_SQL, ["column_name"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, fn, sql, key, folder):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), sql, base, key, rel=1e-9)


def test_model_outputs_obey_their_laws(spark, sf001):
    quality = {r.split: r for r in L.lead_conversion_model(spark, sf001).collect()}
    assert set(quality) == {"train", "test"}
    assert 0 <= quality["test"].auc <= 1

    sweep = L.lead_cutoff_sweep(spark, sf001).orderBy("cutoff").collect()
    n_train = quality["train"].n_rows
    assert all(r.tp + r.fp + r.tn + r.fn == n_train for r in sweep)
    sens = [r.sensitivity for r in sweep]
    assert all(a >= b - 1e-12 for a, b in zip(sens, sens[1:]))

    roc = L.lead_roc_curve(spark, sf001).collect()
    pts = sorted((r for r in roc if r.threshold is not None), key=lambda r: -r.threshold)
    assert [(r.tpr, r.fpr) for r in roc if r.threshold is None] == [(0.0, 0.0)]
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(pts, pts[1:]))
    assert (pts[-1].tpr, pts[-1].fpr) == (1.0, 1.0)
    assert sum(r.is_best for r in roc) == 1
    assert abs(roc[0].auc - quality["train"].auc) < 1e-12

    scores = L.lead_scores(spark, sf001)
    assert scores.where((F.col("predicted") == 1) != (F.col("lead_score") > 52)).count() == 0
    assert scores.where((F.col("lead_score") < 0) | (F.col("lead_score") > 100)).count() == 0
    assert scores.count() == scores.select("prospect_id").distinct().count() == quality["train"].n_rows + quality["test"].n_rows


def test_exact_auc_counts_ties_half(spark):
    from caselab.operators.evaluate import roc_auc

    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (1, 0.1), (0, 0.05)]
    df = spark.createDataFrame(rows, "y int, s double")
    # Brute force over all positive/negative pairs.
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    expected = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(roc_auc(df, "y", "s") - expected) < 1e-12


def test_conversion_factors_match_newton_steps(spark, data_root):
    base = f"{data_root}/sf0.1"
    got = {r.term: r for r in L.lead_conversion_factors(spark, base).collect()}
    used = L._factor_inputs(L.leads(spark, base)).toPandas()
    columns = {"intercept": np.ones(len(used))}
    for c in L.NUMERIC_TRIM:
        columns[c] = ((used[c] - used[c].mean()) / used[c].std(ddof=0)).to_numpy()
    for c in L.FACTORS:
        counts = used.groupby(c)[L.LABEL].agg(["size", "mean"]).reset_index().sort_values(["size", c], ascending=[False, True])
        for level, mean in zip(counts[c][1:], counts["mean"][1:], strict=True):
            if 0 < mean < 1:
                columns[f"{c}={level}"] = (used[c] == level).to_numpy(dtype=float)
    assert set(got) == set(columns)

    x, y = np.column_stack(list(columns.values())), used[L.LABEL].to_numpy(dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        spread = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        beta += spread @ (x.T @ (y - p))
    deviance = -2 * (y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
    for term, b, se in zip(columns, beta, np.sqrt(np.diag(spread)), strict=True):
        r = got[term]
        assert r.coefficient == pytest.approx(b, rel=1e-5, abs=1e-7) and r.std_error == pytest.approx(se, rel=1e-5)
        assert r.p_value == pytest.approx(math.erfc(abs(b / se) / math.sqrt(2)), abs=6e-4)
        assert r.n_leads == len(used) and r.deviance == pytest.approx(deviance, rel=1e-7)
