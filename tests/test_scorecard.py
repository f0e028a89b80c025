"""The loan scorecard: laws of its scores, its points, and how well it ranks held-out loans."""

from __future__ import annotations

import numpy as np
import pytest

from caselab.operators.evaluate import roc_auc
from caselab.plans import loans as L
from caselab.plans import scorecard as S


def test_scores_every_loan_by_its_points(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.1"
    scored = S.loan_application_scorecard(spark, base, str(tmp_path)).cache()
    rows = scored.toPandas()
    assert len(rows) == L.clean_loans(L.loans(spark, base)).count()
    assert rows.default_probability.between(0, 1).all() and rows.score.notna().all()
    assert (rows.charged_off.isna() == (rows.split == "open")).all()
    ranked = rows.sort_values("score")
    assert (np.diff(ranked.default_probability) <= 0).all()
    assert roc_auc(scored.filter("split = 'test'"), "charged_off", "default_probability") >= 0.62
    card = spark.read.parquet(f"{tmp_path}/loan_application_scorecard").toPandas()
    assert set(card.attribute) == {"base", *S.NUMBERS, *S.CATEGORIES}
    best, worst = (sum(f(g.points) for _, g in card.groupby("attribute")) for f in (max, min))
    assert worst - 1e-9 <= rows.score.min() <= rows.score.max() <= best + 1e-9


@pytest.mark.parametrize("rows", [0, 1])
def test_scorecard_without_both_outcomes(spark, data_root, rows):
    held = S.split_loans(L.clean_loans(L.loans(spark, f"{data_root}/odd")).filter("loan_status = 'FULLY PAID'").limit(rows))
    card, edges = S.fit_scorecard(held)
    found = S.score_loans(held, card, edges).collect()
    assert len(found) == rows
    assert all(0 <= r.default_probability < 0.5 or not card.first().n_loans for r in found)


def test_approval_cutoffs_against_counting(spark):
    rows = [(0.05, 0, 100), (0.05, 1, 50), (0.0500001, 1, 10), (0.5, 0, 7), (1.0, 1, 3)]
    scored = spark.createDataFrame(rows, "default_probability double, charged_off int, loan_amnt int")
    found = S.approval_cutoffs(scored).orderBy("cutoff_pct").collect()
    assert [r.cutoff_pct for r in found] == list(S.CUTOFFS)
    for r in found:
        approved = [x for x in rows if 100 * x[0] <= r.cutoff_pct]
        lost = [x for x in approved if x[1]]
        assert (r.n_approved, r.n_charged_off) == (len(approved), len(lost))
        assert (r.approved_amount, r.charged_off_amount) == (sum(x[2] for x in approved), sum(x[2] for x in lost))
        assert r.approval_rate == len(approved) / len(rows) and r.default_rate == len(lost) / len(approved)
    empty = S.approval_cutoffs(scored.limit(0)).collect()
    assert len(empty) == len(S.CUTOFFS) and all(r.n_approved == 0 and r.default_rate is None for r in empty)
