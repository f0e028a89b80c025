"""Score texts for toxicity by how much better a dictionary of toxic text compresses them.

Two zstandard dictionaries are trained on labelled documents: one on ordinary
text, and one that holds the same and, before it, what toxic text says again
and again.  A window of text without such phrases is compressed equally well
by both.  One with them gets shorter under the second, and the bytes saved in
all windows of a text decide its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled documents of either label, and bytes of their texts, that a model is fitted on at most.
SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 6 << 20

#: Bytes of a window; it ends with the word that reaches them.
WINDOW = 64

#: Sizes of the two dictionaries' own parts.
ORDINARY_BYTES, TOXIC_BYTES = 32 << 10, 8 << 10

#: Bytes that a phrase must have in common with toxic text to count as typical of it.
GRAM = 6

_LEVEL, _GAINS = 12, 8
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class Model(NamedTuple):
    """Both dictionaries and the weights of the calibrated score.  Without dictionaries every text scores ``share``."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = np.zeros(0)
    share: float = 0.0


def normalised(text: str | None) -> bytes:
    """UTF-8 with A-Z folded and one space around and between words."""
    return b" ".join([b"", *(text or "").encode().translate(_LOWER).split(), b""])


def windows(text: bytes) -> Iterator[bytes]:
    """Cut a normalised text before the first space after every ``WINDOW`` bytes; both sides keep that space."""
    begin = 0
    while begin < len(text) - 1:
        end = text.find(b" ", begin + WINDOW)
        end = end if end >= 0 else len(text) - 1
        yield text[begin : end + 1]
        begin = end


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Train on a sample of labelled documents, drawn by a hash of the key.

    ``learn_from`` restricts the labels by a condition on the key column.  The
    sample holds at most SAMPLE_DOCUMENTS documents and SAMPLE_BYTES bytes of
    either label, whole texts only.  NULL labels or keys are left out; of
    contradictory labels of one document the larger counts.  If only one label
    occurs, every text will score that label, and 0 without any.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    known = known.filter(learn_from) if learn_from is not None else known
    known = known.groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label"))
    order = F.xxhash64("key")
    ordinary, toxic = (known.filter(F.col("label") == y).orderBy(order, "key").limit(SAMPLE_DOCUMENTS) for y in (0, 1))
    chosen = F.broadcast(ordinary.union(toxic))  # twice SAMPLE_DOCUMENTS keys at most
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(chosen, "key")
    # Sizes and keys of the sample alone, so that no text is read before the bound on their sum holds.
    before = Window.partitionBy("label").orderBy(order, "key")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    small = rows.groupBy("key", "label").agg(F.sum(size).alias("size")).withColumn("total", F.sum("size").over(before))
    small = F.broadcast(small.filter(F.col("total") <= SAMPLE_BYTES).select("key"))
    sample = rows.join(small, "key").select("label", "text").collect()
    texts = sorted((r.label, normalised(r.text)) for r in sample)
    toxic, ordinary = ([t for label, t in texts if label == wanted] for wanted in (1, 0))
    if not toxic or not ordinary:
        return Model(b"", b"", share=float(bool(toxic)))
    draw = np.random.default_rng(7)
    return train(*([texts[i] for i in draw.permutation(len(texts))] for texts in (toxic, ordinary)))


def train(toxic: list[bytes], ordinary: list[bytes]) -> Model:
    """Dictionaries from every other normalised text, and a calibrated score from the rest."""
    phrases, size = [], 0
    for phrase, _ in typical_phrases(toxic[::2], ordinary[::2]).most_common():
        size += len(phrase)
        if size <= TOXIC_BYTES:
            phrases.append(phrase)
    typical = b"".join(reversed(phrases))  # the most useful part goes last
    base = _ordinary_dictionary(ordinary[::2])
    # Ordinary windows that toxic phrases still shorten by chance belong to the ordinary text.
    chance = [w for text in ordinary[::2] for w, saved in _savings(Model(base, typical + base), text) if saved > 0]
    base = b"".join(chance)[:TOXIC_BYTES] + base
    model = Model(base, typical + base)
    label = np.repeat([1.0, 0.0], [len(toxic[1::2]), len(ordinary[1::2])])
    return model._replace(weights=_logistic(measure(model, toxic[1::2] + ordinary[1::2]), label))


def _ordinary_dictionary(texts: list[bytes]) -> bytes:
    samples = [w for t in texts for w in windows(t)]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=32, d=6, level=_LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: keep all of it
        return b"".join(samples)[:ORDINARY_BYTES]


def typical_phrases(toxic: Iterable[bytes], ordinary: Iterable[bytes]) -> Counter:
    """Stretches of words that toxic texts hold significantly more often, and in how many places.

    Copies of a text say nothing new: a word counts once for each pair of
    neighbours that it occurs between, and once in a text.
    """
    places = [_distinct_places(texts) for texts in (toxic, ordinary)]
    grams = [Counter(), Counter()]
    for found, counts in zip(places, grams, strict=True):
        for word, n in found.items():
            for gram in {word[i : i + GRAM] for i in range(max(1, len(word) - GRAM + 1))}:
                counts[gram] += n
    totals = [max(1, found.total()) for found in places]
    share = totals[0] / sum(totals)
    # A likelihood ratio this large is not to be expected among so many phrases by chance.
    limit = 2 * np.log(len(grams[0]) + 1)
    typical = {g for g, n in grams[0].items() if _surprise(n, grams[1][g], share) > limit}
    found = Counter()
    for word, n in places[0].items():
        begin = None
        for i in range(max(1, len(word) - GRAM + 1) + 1):
            if word[i : i + GRAM] in typical and i <= max(0, len(word) - GRAM):
                begin = i if begin is None else begin
            elif begin is not None:
                found[word[begin : i - 1 + GRAM]] += n
                begin = None
    return found


def _distinct_places(texts: Iterable[bytes]) -> Counter:
    seen, known = set(), {}
    for text in texts:
        words = [known.setdefault(word, word) for word in text.split()]
        first = {}
        for before, word, after in zip([b"", *words], words, [*words[1:], b""], strict=False):
            first.setdefault(word, (before, word, after))
        seen.update(first.values())
    return Counter(b" " + word + b" " for _, word, _ in seen)


def _surprise(a: int, b: int, share: float) -> float:
    """The likelihood ratio of ``a`` of ``a + b`` places being toxic where ``share`` was expected; 0 if there are fewer."""
    n = a + b
    if a <= n * share:
        return 0.0
    return 2 * (a * np.log(a / (n * share)) + (b * np.log(b / (n * (1 - share))) if b else 0.0))


def _savings(model: Model, text: bytes) -> Iterator[tuple[bytes, int]]:
    """Each window of a normalised text, and the bytes that toxic phrases save in it."""
    ordinary, toxic = _compressor(model.ordinary), _compressor(model.toxic)
    for window in windows(text):
        yield window, len(ordinary.compress(window)) - len(toxic.compress(window))


def measure(model: Model, texts: list[bytes]) -> np.ndarray:
    """A row for each text: windows that save at least 1, 2, ... bytes, as they are and against the text's length."""
    counts = np.zeros((len(texts), _GAINS + 1))
    for i, text in enumerate(texts):
        for _, saved in _savings(model, text):
            counts[i, min(max(saved, 0), _GAINS)] += 1
    total = np.maximum(counts.sum(axis=1), 1)
    at_least = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
    return np.column_stack([np.log1p(at_least), at_least / np.sqrt(total)[:, None], np.log(total), np.ones(len(texts))])


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 40) -> np.ndarray:
    """Newton's method on the log loss; the ridge keeps separable labels from running away."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _probability(x, w)
        curve = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
        w = w - step / max(1.0, np.abs(step).max() / 2)
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: toxic likelier) of every row; NULL counts as an empty text."""
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    held = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of some 50 KB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            if len(model.weights):
                found = _probability(measure(model, [normalised(t.as_py()) for t in batch.column("_text")]), model.weights)
            else:
                found = np.full(batch.num_rows, model.share)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], [key, "score"])

    return rows.mapInArrow(run, T.StructType([docs.schema[key], T.StructField("score", T.DoubleType())]))
