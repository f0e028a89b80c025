"""Churn labels, correlations and PCA; territory PCA and clustering laws."""

from __future__ import annotations

from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest

from caselab.operators.evaluate import roc_auc
from caselab.plans import churn as C
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_labels_against_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(C.high_value_churn_labels(spark, base), C.HIGH_VALUE_CHURN_LABELS_SQL, base, ["mobile_number"])
    assert_same(C.churn_by_tenure_band(spark, base), C.CHURN_BY_TENURE_BAND_SQL, base, ["tenure_band"])


def test_churn_correlations_match_numpy(spark, sf001):
    got = C.churn_top_correlations(spark, sf001).collect()
    filled, attrs = C._high_value_usage(spark, sf001)
    pdf = filled.select(*attrs).toPandas()
    corr = np.corrcoef(pdf.to_numpy(dtype=float), rowvar=False)
    pairs = sorted(
        ((a, b, corr[i, j]) for i, a in enumerate(attrs) for j, b in enumerate(attrs) if a < b),
        key=lambda p: (-abs(p[2]), p[0], p[1]),
    )[:10]
    assert [(r.col_a, r.col_b) for r in got] == [(a, b) for a, b, _ in pairs]
    assert all(abs(r.corr - c) < 1e-9 for r, (_, _, c) in zip(got, pairs))


def test_churn_pca_ratios(spark, sf001):
    rows = C.churn_pca_variance(spark, sf001).collect()
    assert abs(sum(r.explained_ratio for r in rows) - 1) < 1e-9
    assert sum(r.reaches_90 for r in rows) == 1
    first = next(r for r in rows if r.reaches_90)
    assert first.cumulative_ratio >= 0.9 and all(r.cumulative_ratio < 0.9 for r in rows if r.component < first.component)


def test_nearest_neighbours_match_brute_force(spark):
    from caselab.operators.neighbors import nearest_neighbors

    rng = np.random.default_rng(0)
    pts = rng.integers(0, 4, size=(60, 3)).astype(float)  # small grid: many ties
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id long, vec array<double>")
    got = nearest_neighbors(df, df, 3, exclude_self=True, rows_per_block=7).orderBy("qid", "rank").collect()
    for i in range(60):
        d = ((pts - pts[i]) ** 2).sum(1)
        order = sorted((d[j], j) for j in range(60) if j != i)[:3]
        mine = [(r.rid, r.distance) for r in got if r.qid == i]
        assert [m[0] for m in mine] == [j for _, j in order]


def test_distance_join_copies_no_row_for_each_block(spark, capsys):
    from caselab.operators.neighbors import nearest_neighbors

    df = spark.createDataFrame([(i, [float(i)]) for i in range(8)], "id long, vec array<double>")
    nearest_neighbors(df, df, 1, rows_per_block=4).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Generate" not in plan


def _brute_linkage(points, k, furthest):
    """Groups left after merging the two nearest clusters until ``k`` remain."""
    groups = [[i] for i in range(len(points))]
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    while len(groups) > k:
        pairs = [(furthest(d[i, j] for i in a for j in b), x, y) for x, a in enumerate(groups) for y, b in enumerate(groups[:x])]
        _, x, y = min(pairs)
        groups[y] += groups.pop(x)
    return {frozenset(g) for g in groups}


def test_churn_scores_cover_high_value_subscribers(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = C.churn_scores(spark, base).cache()
    labels = C.high_value_churn_labels(spark, base).select("mobile_number", "churn")
    assert scores.select("mobile_number", "churn").exceptAll(labels).count() == 0
    assert scores.count() == labels.count()
    assert scores.where("churn_probability NOT BETWEEN 0 AND 1 OR (churn_probability > 0.5) <> (predicted_churn = 1)").count() == 0
    assert roc_auc(scores.where("split = 'test'"), "churn", "churn_probability") >= 0.75


def test_churn_trees_are_tuned_side_by_side_on_narrow_rows(spark, sf001, monkeypatch):
    both = Barrier(2, timeout=60)

    def tuned(estimator, grid, train, *args, **kwargs):
        both.wait()
        assert estimator.getCacheNodeIds()
        return SimpleNamespace(bestModel=train.columns)

    monkeypatch.setattr(C, "tuned", tuned)
    monkeypatch.setattr(C, "fitted", lambda inputs, analysis, build: build())
    models = C.fit_churn_models(spark, sf001)["models"]
    assert list(models) == ["logistic", "tree", "forest"]
    assert models["tree"] == models["forest"] == ["mobile_number", "split", "churn", "features", "weight", "fold"]


@pytest.fixture
def many_tasks(spark):
    """Keeps small shuffles spread over several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_distance_joins_match_brute_force_over_many_tasks(spark, many_tasks):
    from caselab.operators.neighbors import distance_sums_by_cluster, nearest_neighbors

    points = np.random.default_rng(2).normal(size=(60, 2))
    df = spark.createDataFrame([(i, p.tolist(), i % 3) for i, p in enumerate(points)], "id long, vec array<double>, third int")
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    got = {(r.id, r.cluster): (r.dist_sum, r.n) for r in distance_sums_by_cluster(df, df, ["third"], rows_per_block=15).collect()}
    assert got == {(i, c): (pytest.approx(d[i, c::3].sum()), 20 - (i % 3 == c)) for i in range(60) for c in range(3)}
    near = nearest_neighbors(df, df, 1, exclude_self=True, rows_per_block=15).collect()
    assert {r.qid: r.rid for r in near} == dict(enumerate((d + np.diag([np.inf] * 60)).argmin(axis=1)))
