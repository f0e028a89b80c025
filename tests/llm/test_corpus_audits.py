"""Vocabulary audit, phrase mining and toxicity scores, against brute force and held-out accuracy."""

from __future__ import annotations

import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselab.llm import collocations, source_audit, toxicity
from caselab.session import output_path

PARTS = 10**9


def _folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts of few words, with NULLs everywhere, repeated rows, very long and empty texts, and a source without terms."""
    draw = random.Random(4)
    words = ["the", "of", "Über", "new", "york", "City", "a-b", "x1y", "señor", "42", "日本", *[f"w{chr(97 + k)}" for k in range(12)]]
    rows = []
    for i in range(160):
        size = draw.choice([0, 3, 30, 30, 400])
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n", "; "]) for _ in range(size))
        rows.append((i, text, draw.choice(["en", "en", "fr", None]), draw.choice(["a", "a", "b", "ç", None]), "extra"))
    rows += [rows[1], rows[1], (None, None, None, None, None), (900, "1 2 3", "en", "empty", None), (901, "alone here", "xx", "a", None)]
    rows.append((902, "New York " * 20_000, "en", "long", None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string").repartition(5)


@pytest.fixture()
def work(spark):
    return output_path(spark, f"test_{uuid.uuid4().hex}")


def _expected_audit(rows, top: int) -> set:
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _folded(r.text))
        seen[r.lang or ""].update(set(terms))
        counts[r.lang or "", r.source or ""].update(terms)
    out = set()
    for lang, found in seen.items():
        kept = [t for t, n in found.items() if n >= 3]
        groups = {g: c for g, c in counts.items() if g[0] == lang}
        rates = {g: {t: 1 + PARTS * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for g, c in groups.items()}
        total = Counter({t: sum(c[t] for c in groups.values()) for t in kept})
        usual = {t: 1 + PARTS * (n + 1) // (total.total() + len(kept)) for t, n in total.items()}
        for g, p in rates.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), h[1].encode()) for h, q in rates.items() if h != g]
            typical = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if groups[g][t] and p[t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                out |= {(lang, g[1], part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("block", [4, source_audit.BLOCK_TERMS])
def test_source_audit_equals_brute_force(docs, work, monkeypatch, block):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block)
    found = [tuple(r) for r in source_audit.audit(docs, work, top=7).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected_audit(docs.collect(), top=7)


def test_rates_are_exact_beyond_64_bits():
    counts = np.array([0, 5, 9_007_199_254_740, 4_000_000_000_000_000 - 1])
    total = 4_000_000_000_000_000
    assert source_audit.rate(counts, total).tolist() == [1 + PARTS * (int(n) + 1) // total for n in counts]


def _expected_phrases(rows, least: int, most: int, top: int) -> set:
    counts = defaultdict(Counter)
    for r in rows:
        found = counts["und" if r.lang is None else r.lang]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _folded(r.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, most + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in held.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i : i + size]] = max(within[p[i : i + size]], a)
        ranked = []
        for p, a in held.items():
            if not within[p] or 100 * within[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out |= {(lang, rank, p.decode(), -a, x, y, n, -s) for rank, (s, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize(("least", "most", "top"), [(10, 3, 2000), (3, 4, 25), (40, 2, 5)])
def test_collocations_equal_brute_force(docs, work, least, most, top):
    found = [tuple(r) for r in collocations.collocations(docs, work, least, most, top).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected_phrases(docs.collect(), least, most, top)


def test_phrases_that_the_sample_misses_are_found(docs, work, monkeypatch):
    monkeypatch.setattr(collocations, "SAMPLE_EVERY", 1 << 40)
    found = {tuple(r) for r in collocations.collocations(docs, work, 3, 4, 100).collect()}
    assert found == _expected_phrases(docs.collect(), 3, 4, 100)


def test_toxic_phrases_separate_held_out_documents(spark):
    draw = random.Random(3)
    insults = ["grumblefoot", "snotbucket", "wormbrain"]  # made up for the test

    def text(toxic: bool) -> str:
        words = ["".join(draw.choices(["ta", "re", "on", "er", "the", "is", "lo"], k=draw.randint(1, 4))) for _ in range(draw.randint(40, 120))]
        for _ in range(3 * toxic):
            words[draw.randrange(len(words))] = draw.choice(insults)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    odd = [(1000, None), (1001, ""), (1002, " \n "), (1003, text(False) * 300), (None, "grumblefoot")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") < 400)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(scores) == len(rows) + len(odd)
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows[400:]]) > 0.97
    assert max(scores[i] for i in (1000, 1001, 1002)) < 0.5


def test_empty_tables_give_no_rows(spark, work):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert source_audit.audit(docs, f"{work}/audit").count() == 0
    assert collocations.collocations(docs, f"{work}/phrases").count() == 0
    assert toxicity.score(docs, toxicity.fit(docs, labels)).count() == 0
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert toxicity.score(one, toxicity.fit(docs, labels)).first().score == 0
