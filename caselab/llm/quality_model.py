"""Score documents with attention over their passages (multiple-instance learning).

Only whole documents are labelled, but quality shows in places.  Every passage
is encoded, a gated attention learns from the document labels how much each
passage counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselab.llm.words import slices, split_words, word_hashes

#: Words of a passage.
PASSAGE = 64

#: Labelled documents, and passages of them, that a model is fitted on at most.
SAMPLE_DOCUMENTS = 4000
SAMPLE_PASSAGES = 100_000

_HIDDEN, _HASHED = 16, 32
_SETS = (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"()[]{}=_/\\@")


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a batch, and the bounds of each text's passages.

    A text without words is one passage of zeros.  Features are means over a
    passage's words: characters of several sets, length, repeats of one of the
    four words before, and the share of words in each of some hashed classes.
    """
    words = split_words(texts)
    held = words.vocabulary
    offsets = np.frombuffer(held.buffers()[1], np.int32)[: len(held) + 1] if len(held) else np.zeros(1, np.int32)
    data = np.frombuffer(held.buffers()[2], np.uint8)[: offsets[-1]] if len(held) else np.zeros(0, np.uint8)
    lengths = np.diff(offsets).astype(np.float32)
    known = np.zeros((len(held), len(_SETS) + 2), np.float32)
    for k, members in enumerate(_SETS):
        counted = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(members, np.uint8)))])
        known[:, k] = np.minimum(np.diff(counted[offsets]), 8)
    known[:, -2] = np.log1p(lengths)
    known[:, -1] = lengths <= 3
    classes = (word_hashes(held) % np.uint64(_HASHED)).astype(np.int64)

    counts = np.diff(words.bounds)
    per_text = np.maximum(-(-counts // PASSAGE), 1)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    text_of = np.repeat(np.arange(len(counts)), counts)
    of = bounds[text_of] + (np.arange(len(text_of)) - words.bounds[text_of]) // PASSAGE
    total = int(bounds[-1])
    size = np.maximum(np.bincount(of, minlength=total), 1).astype(np.float32)
    again = np.zeros(len(of), bool)
    for back in range(1, 5):
        again[back:] |= (words.codes[back:] == words.codes[:-back]) & (of[back:] == of[:-back])
    columns = [np.bincount(of, weights=known[words.codes, k], minlength=total) / size for k in range(known.shape[1])]
    columns.append(np.bincount(of, weights=again, minlength=total) / size)
    hashed = np.bincount(of * _HASHED + classes[words.codes], minlength=total * _HASHED).reshape(total, _HASHED) / size[:, None]
    return np.column_stack([*columns, hashed]).astype(np.float32), bounds


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, key: str = "doc_id", text: str = "text", label: str = "quality") -> dict[str, np.ndarray]:
    """Weights fitted on a sample of labelled documents, drawn by a hash of the key.

    ``learn_from`` restricts the labels by a condition on the key column.  The
    sample holds at most SAMPLE_DOCUMENTS documents and SAMPLE_PASSAGES
    passages, whole documents only.  NULL labels or keys are left out; of
    contradictory labels of one document the larger counts.  If only one label
    occurs, every text will score that label, and 0 without any.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    known = known.filter(learn_from) if learn_from is not None else known
    known = known.groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label"))
    # The sample's keys and labels are at most SAMPLE_DOCUMENTS rows.
    chosen = F.broadcast(known.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_DOCUMENTS))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(chosen, "key").select("label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            x, bounds = passages(part.column("text"))
            found = [x[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found, pa.binary())], ["label", "passages"])

    bags, y, held = [], [], 0
    for found, passage_bytes in rows.mapInArrow(features, "label int, passages binary").collect():  # the sample's rows
        bag = np.frombuffer(passage_bytes, np.float32).reshape(-1, len(_SETS) + 3 + _HASHED)
        if held + len(bag) <= SAMPLE_PASSAGES:
            bags.append(bag)
            y.append(found)
            held += len(bag)
    if len(set(y)) < 2:
        return {"always": np.array(float(max(y, default=0)))}
    return train(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(b) for b in bags])]), np.array(y, np.float32))


def train(x: np.ndarray, bounds: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.02, seed: int = 7) -> dict[str, np.ndarray]:
    """Gradient descent (Adam) on the log loss of all documents at once."""
    draw = np.random.default_rng(seed)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    shapes = {"w": (x.shape[1], _HIDDEN), "b": (_HIDDEN,), "v": (_HIDDEN, 8), "u": (_HIDDEN, 8), "a": (8,), "c": (_HIDDEN,), "d": ()}
    model = {k: (draw.normal(0, 0.2, s) if s else np.zeros(())).astype(np.float32) for k, s in shapes.items()} | {"mean": mean, "scale": scale}
    first, second = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    x, start, of = (x - mean) / scale, bounds[:-1], np.repeat(np.arange(len(y)), np.diff(bounds))
    for step in range(1, steps + 1):
        h, t, g, weight, z, p = _forward(model, x, start, of)
        error = (p - y) / len(y)
        dz = error[:, None] * model["c"]
        dweight = (h * dz[of]).sum(axis=1)
        logit = weight * (dweight - np.add.reduceat(weight * dweight, start)[of])
        dt, dg = (logit[:, None] * model["a"] * g * (1 - t * t), logit[:, None] * model["a"] * t * g * (1 - g))
        dh = (weight[:, None] * dz[of] + dt @ model["v"].T + dg @ model["u"].T) * (1 - h * h)
        slopes = {"w": x.T @ dh, "b": dh.sum(axis=0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ logit, "c": z.T @ error, "d": error.sum()}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * model[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope * slope
            model[k] = model[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def _forward(model: dict[str, np.ndarray], x: np.ndarray, start: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, ...]:
    h = np.tanh(x @ model["w"] + model["b"])
    t, g = np.tanh(h @ model["v"]), 1 / (1 + np.exp(-(h @ model["u"])))
    weight = np.exp((t * g) @ model["a"])  # bounded, since t and g are
    weight = weight / np.add.reduceat(weight, start)[of]
    z = np.add.reduceat(weight[:, None] * h, start, axis=0)
    return h, t, g, weight, z, 1 / (1 + np.exp(-np.clip(z @ model["c"] + model["d"], -30, 30)))


def score(docs: DataFrame, model: dict[str, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 likelier) of every row; NULL counts as an empty text."""
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    held = docs.sparkSession.sparkContext.broadcast(model)  # some thousand numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for part in slices(batches, "_text"):
            if "always" in model:
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.full(part.num_rows, float(model["always"])))], [key, "score"])
                continue
            x, bounds = passages(part.column("_text"))
            of = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            p = _forward(model, (x - model["mean"]) / model["scale"], bounds[:-1], of)[-1]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(p.astype(np.float64))], [key, "score"])

    return rows.mapInArrow(run, T.StructType([docs.schema[key], T.StructField("score", T.DoubleType())]))
