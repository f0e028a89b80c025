"""Mine phrases whose words belong together, counting exactly with few passes over the texts.

A sample of the documents proposes frequent phrases.  One pass over all texts
then counts the proposed phrases and their negative border: phrases that were
not proposed although all their parts were.  Where a phrase of the border turns
out frequent, longer ones around it may have been left out, so another pass
counts those, until no pass finds such a phrase.  The sample thus decides how
many passes are needed, and never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselab.llm.words import NOT_WHITE, mixed, slices, split_words, text_bytes

#: One document in so many is in the sample.
SAMPLE_EVERY = 8

#: Bits that mark the phrases around which longer ones are counted: 8 MB at any size of the corpus.
#: Two phrases may share a bit, which costs needless counts and changes no result.
BITS = 1 << 26

#: Text bytes whose counts are added up before they leave a task.
COUNTED_BYTES = 16 << 20

#: Characters that part a text into pieces; no phrase reaches across them.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True

_WORD = NOT_WHITE & ~PIECE_ENDS
_COUNTS = "lang string, size int, key binary, n long"


def count_phrases(docs: DataFrame, work: str, min_count: int, max_words: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``size``, ``key`` and ``n`` of all phrases of up to ``max_words`` words that occur ``min_count`` times.

    The key of a phrase is the row of its words' 64-bit hashes; that of a
    single word (``size`` 1) also holds the word itself.  ``size`` 0 gives the
    number of words of the language.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_EVERY)) == 0)
    least = max(2, min_count // SAMPLE_EVERY)
    proposed = _counted(sample, max_words - 1, [None]).filter((F.col("n") >= least) & (F.col("size") > 1))
    passes, found = [_marks(proposed)], None
    while True:
        number = len(passes)
        counts = _counted(rows, max_words, passes).filter((F.col("n") >= min_count) | (F.col("size") == 0))
        counts.write.parquet(f"{work}/pass={number}")
        found = spark.read.schema(_COUNTS).parquet(*[f"{work}/pass={k + 1}" for k in range(number)])
        frequent = _marks(found.filter(F.col("size").between(2, max_words - 1)))
        if not (frequent & ~passes[-1]).any():
            return found
        passes.append(frequent)


def _counted(rows: DataFrame, max_words: int, passes: list[np.ndarray | None]) -> DataFrame:
    held = rows.sparkSession.sparkContext.broadcast(passes)  # BITS for each pass, of which there are max_words at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [None if p is None else np.unpackbits(p).view(bool) for p in held.value]
        for part in slices(batches, "text", COUNTED_BYTES):
            langs = part.column("lang")
            for lang in langs.unique().to_pylist():
                texts = part.column("text").filter(pc.equal(langs, lang))
                for size, keys, n in _count_part(lang, texts, max_words, marks):
                    names = [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32))]
                    yield pa.RecordBatch.from_arrays([*names, keys, pa.array(n, pa.int64())], ["lang", "size", "key", "n"])

    # Counts leave each task added up, so they are shuffled once and added up there.
    return rows.mapInArrow(run, _COUNTS).repartition("key").groupBy("lang", "size", "key").agg(F.sum("n").alias("n"))


def _count_part(lang: str, texts: pa.Array, max_words: int, marks: list[np.ndarray | None]) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Counts of one language's texts: in the first pass of everything, later only of what no pass before has counted."""
    words = split_words(texts, _WORD, lower=True)
    codes, known = words.codes.astype(np.int64), words.vocabulary.to_pylist()
    name = lang.encode() + b"\0"
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(name + w) for w in known), np.uint64, len(known))
    if len(marks) == 1:
        yield 0, pa.array([b""], pa.binary()), np.array([len(codes)])
        yield 1, pa.array([h.tobytes() + w for h, w in zip(hashes, known, strict=True)], pa.binary()), np.bincount(codes, minlength=len(known))
    # reached[p]: places at which pass p counts longer phrases.  Every word leads to longer ones.
    ids, follows = codes, _follows(texts, len(codes))
    reached = [np.ones(len(codes), bool) for _ in marks]
    for size in range(2, max_words + 1):
        follows = follows[: len(codes) - size + 1] & follows[1 : len(codes) - size + 2] if size > 2 else follows
        reached = [r[:-1] & r[1:] & follows for r in reached]
        places = np.flatnonzero(np.logical_or.reduce(reached))
        if not len(places):
            return
        keys = ids[places] * len(known) + codes[places + size - 1]
        _, first, of, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        parts = hashes[codes[places[first][:, None] + np.arange(size)]]
        new = np.ones(len(n), bool)
        for before in reached[:-1]:
            new &= ~before[places[first]]
        if new.any():
            yield size, _binary(parts[new]), n[new]
        ids = np.full(len(reached[0]), -1)
        ids[places] = of
        if size < max_words:
            bits = _bits(parts)
            for r, mark in zip(reached, marks, strict=True):
                if mark is not None:
                    r[places] &= mark[bits][of]


def _follows(texts: pa.Array, count: int) -> np.ndarray:
    """For each word but the last, whether the next one stands in the same piece of the same text."""
    data, offsets = text_bytes(texts)
    inside = _WORD[data]
    ends = PIECE_ENDS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] |= inside[first]
    piece = np.cumsum(ends)
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, side="right")
    return (np.diff(piece[starts]) == 0) & (np.diff(text) == 0) if count else np.zeros(0, bool)


def _binary(parts: np.ndarray) -> pa.Array:
    """Rows of 64-bit numbers as one binary value each."""
    offsets = np.arange(len(parts) + 1, dtype=np.int32) * (8 * parts.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(parts))])


def _bits(parts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(parts), np.uint64)
    for k in range(parts.shape[1]):
        total = mixed(total + parts[:, k])
    return (total % np.uint64(BITS)).astype(np.int64)


def _marks(phrases: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            found = [_bits(np.frombuffer(k, np.uint64).reshape(1, -1)) for k in keys]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) + 1 if found else [], pa.int64())], ["bit"])

    # Bitmap functions count from 1 and give one row for every 32,768 bits.
    held = phrases.select("key").mapInArrow(run, "bit long").groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket"))
    bits = np.zeros(BITS // 8, np.uint8)
    for bucket, found in held.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))")).collect():
        found = np.packbits(np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little"))
        bits[(bucket - 1) * len(found) : bucket * len(found)] = found
    return bits


def collocations(
    docs: DataFrame, work: str, min_count: int = 10, max_words: int = 3, top: int = 2000, percent: int = 50, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The phrases of 2 to ``max_words`` words whose parts occur together most, ranked per language.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of the two parts at its weakest cut), ``n`` (words of the
    language) and ``score`` (``floor(10^6 * a^2 / (l * r))`` at that cut).  A
    phrase is left out if a longer one of at least ``percent`` per cent of its
    occurrences holds it.  A NULL language counts as ``und``; NULL and empty
    texts hold no words, and repeated rows count each time.
    """
    counts = count_phrases(docs, f"{work}/counts", min_count, max_words, lang, text)
    phrases = counts.filter("size > 1").select("lang", "size", "key", F.col("n").alias("a"))
    whole = F.when(F.col("size") == 1, F.substring("key", 1, 8)).otherwise(F.col("key"))
    parts = counts.filter("size > 0").select(whole.alias("part"), "n")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring(key, 1, 8 * k)"), "rest": F.expr("substring(key, 8 * k + 1)")})
    cuts = cuts.join(parts.toDF("first", "l"), "first").join(parts.toDF("rest", "r"), "rest")
    wide = [F.col(c).cast("decimal(19, 0)") for c in ("a", "a", "l", "r")]
    score = _floor_div(F.lit(1_000_000) * (wide[0] * wide[1]), wide[2] * wide[3])
    scored = cuts.groupBy("lang", "size", "key", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.filter("size > 2").withColumn("inner", F.explode(_inner_keys(max_words)))
    longer = longer.filter(F.length("inner") >= 16).groupBy(F.col("inner").alias("key")).agg(F.max("a").alias("longer"))
    kept = scored.join(longer, "key", "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))

    # Words are only put in for phrases that can be among the first, equal ones included.
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    kept = kept.withColumn("place", F.rank().over(order)).filter(F.col("place") <= top)
    words = counts.filter("size = 1").select(F.substring("key", 1, 8).alias("hash"), F.expr("cast(substring(key, 9) as string)").alias("word"))
    spelt = kept.select("key", F.posexplode(F.expr("transform(sequence(1, size), k -> substring(key, 8 * k - 7, 8))")).alias("at", "hash")).join(words, "hash")
    spelt = spelt.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = kept.join(spelt, "key").withColumn("phrase", F.array_join("words.word", " "))
    sizes = counts.filter("size = 0").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _floor_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _inner_keys(max_words: int) -> Column:
    """Keys of all shorter phrases of at least two words within a phrase; shorter ones than asked for where it ends early."""
    spans = [F.expr(f"if({at} + {size} <= size and {size} < size, substring(key, {8 * at + 1}, {8 * size}), null)") for size in range(2, max_words) for at in range(max_words - size + 1)]
    return F.array(*spans)
