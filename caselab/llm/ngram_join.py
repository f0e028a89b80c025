"""Groups of texts whose word n-gram sets are similar, by a size-aware heavy-light join.

Equal sets become one node first.  Two small sets can only be similar if one
is the other and a single n-gram more, so small sets are matched through their
subsets of one fixed size.  Large sets are matched through inverted lists of
their rarest n-grams.  The size that parts small from large is the one for
which subsets and lists cost least on the data at hand.

An inverted list is not expanded into all its pairs.  Its members are first
compared with one of them; what this connects needs no comparison within, so
that only pairs between different components are left to check.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselab.llm.components import connected_components
from caselab.llm.words import gram_hashes, slices, split_words, word_hashes

#: Cells of the n-gram frequency table that every task gets: 4 MB at any size of the corpus.
CELLS = 1 << 22
_BLOCKS = 64

#: Bits that mark the rows whose sets are compared.
_BITS = 1 << 25

#: Bins of the histogram that tells most unlike sets apart.
_BINS = 256


def similar_groups(docs: DataFrame, work: str, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, row: str | None = None) -> DataFrame:
    """``row``, ``key``, ``n_grams``, ``component`` and ``group`` of every row.

    Words are runs of anything but ASCII white space, with A-Z folded.  A text
    with fewer than ``size`` words has its whole word sequence as its only
    n-gram; without words (or NULL) it has none and is linked with nothing.
    Two rows link when ``100 * common >= percent * (n-grams of either)``, and
    ``component`` is the smallest key that a row reaches by links (its own if
    it reaches none; a NULL key is never the smallest of several).  ``group`` is equal for
    exactly the rows of one component, and NULL without n-grams.  ``row`` tells
    repeated rows apart: it is the column that the argument of this name gives,
    with a number of its own for each row of a stored table.  Without one, rows
    are numbered and stored here.  ``work`` is a new folder that all executors see.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie above 50 and not above 100")
    spark = docs.sparkSession
    number = F.col(row) if row else F.monotonically_increasing_id()
    rows = docs.select(number.alias("row"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    if not row:
        # Texts are read again later, and numbers given anew could then differ.
        rows.write.parquet(f"{work}/rows")
        rows = spark.read.parquet(f"{work}/rows")
    most = _most_subset_size(percent)
    common = spark.sparkContext.broadcast(_frequencies(rows, size))
    rows.mapInArrow(_sets(size, percent, most, common), _set_schema(rows)).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    # Equal sets have equal lists, so one row stands for them all.
    nodes = sets.filter("n_grams > 0").groupBy("digest").agg(F.min("row").alias("node"))
    chosen = sets.join(nodes.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")

    border = _border(chosen, percent, most)
    links = _subset_links(chosen, percent, border)
    lists = chosen.filter(F.col("n_grams") > border).select("node", "n_grams", F.posexplode("rarest").alias("at", "gram"))
    members = Window.partitionBy("gram")
    lists = lists.withColumn("head", F.min(F.struct("at", "n_grams", "node")).over(members)).withColumn("members", F.count("*").over(members))
    lists.filter("members > 1").write.parquet(f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")

    first = lists.filter("node <> head.node").filter(_may_link("n_grams", "at", "head.n_grams", "head.at", percent))
    first = first.select(F.col("head.node").alias("a"), F.col("node").alias("b")).distinct()
    links.union(_verified(first, sets, rows, size, percent, f"{work}/first")).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    parts = connected_components(links, f"{work}/parts")
    more = _verified(_apart(lists, parts, percent), sets, rows, size, percent, f"{work}/apart")
    parts = connected_components(links.union(more), f"{work}/all_parts")

    placed = sets.select("row", "key", "n_grams", "digest").join(nodes, "digest", "left").join(parts, "node", "left")
    placed = placed.withColumn("group", F.coalesce("component", "node"))
    least = placed.filter("n_grams > 0").groupBy("group").agg(F.min("key").alias("least"))
    component = F.when(F.col("n_grams") == 0, F.col("key")).otherwise(F.col("least")).alias("component")
    return placed.join(least, "group", "left").select("row", F.col("key").alias(key), "n_grams", component, "group")


def _most_subset_size(percent: int) -> int:
    """The largest s for which a set of s n-grams can link with no set that differs in two."""
    s = 1
    while 100 * (s + 1) < percent * (s + 3):
        s += 1
    return s


def _shingles(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The n-gram hashes of each text, in order and with repeats."""
    words = split_words(part.column("text"), lower=True)
    hashes = word_hashes(words.vocabulary)[words.codes]
    grams = gram_hashes(hashes, size)
    for begin, end in zip(words.bounds.tolist(), words.bounds[1:].tolist(), strict=False):
        count = end - begin
        yield grams[begin : end - size + 1] if count >= size else gram_hashes(hashes[begin:end], count) if count else grams[:0]


def _frequencies(rows: DataFrame, size: int) -> np.ndarray:
    """How frequent the n-grams of each cell are, on a scale of logarithms.

    It only orders n-grams from rare to frequent.  Any order gives the same
    groups; this one keeps passages that many texts share out of the lists.
    """
    width = CELLS // _BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint32)
        for part in slices(batches, "text"):
            for grams in _shingles(part, size):
                np.add.at(cells, (grams % np.uint64(CELLS)).astype(np.int64), 1)
        found = [pa.compress(c.tobytes(), "zstd", asbytes=True) for c in cells.reshape(_BLOCKS, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(found, pa.binary())], ["block", "cells"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.frombuffer(pa.decompress(cells, width * 4, "zstd", asbytes=True), np.uint32)
                sums[block] = sums.get(block, np.zeros(width, np.uint64)) + found
        scaled = [np.minimum(8 * np.log2(s + 1), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(scaled, pa.binary())], ["block", "cells"])

    schema = "block int, cells binary"
    summed = rows.select("text").mapInArrow(count, schema).repartition(_BLOCKS, "block").mapInArrow(total, schema)
    levels = np.zeros((_BLOCKS, width), np.uint8)
    for block, cells in summed.collect():  # CELLS bytes in all
        levels[block] = np.frombuffer(cells, np.uint8)
    return levels.ravel()


def _set_schema(rows: DataFrame) -> T.StructType:
    added = T.StructType.fromDDL("n_grams long, digest binary, bins binary, rarest array<long>, subsets array<binary>")
    return T.StructType([rows.schema["row"], rows.schema["key"], *added])


def _sets(size: int, percent: int, most: int, common):
    """Each row's set: its digest, its histogram, the n-grams that its lists need, and for small sets the digests of all subsets one smaller.

    The histogram counts, modulo 256, the n-grams whose hashes fall into each bin.
    """

    def digest(grams: np.ndarray) -> bytes:
        return blake2b(grams.tobytes(), digest_size=16).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = common.value
        for part in slices(batches, "text"):
            counts, digests, bins, rarest, subsets = [], [], [], [], []
            for grams in _shingles(part, size):
                grams = np.unique(grams)
                n = len(grams)
                order = np.lexsort((grams, levels[(grams % np.uint64(CELLS)).astype(np.int64)]))
                # Two linked sets have one of the first n - percent/100*n + 1 n-grams of either in common.
                prefix = n - -(-percent * n // 100) + 1 if n else 0
                counts.append(n)
                digests.append(digest(grams))
                bins.append(np.bincount((grams >> np.uint64(32)).astype(np.int64) % _BINS, minlength=_BINS).astype(np.uint8).tobytes())
                rarest.append(grams[order[:prefix]].view(np.int64))
                subsets.append([digest(np.delete(grams, i)) for i in range(n)] if 1 < n <= most + 1 else None)
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bins, pa.binary())]
            columns += [pa.array(rarest, pa.list_(pa.int64())), pa.array(subsets, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("key"), *columns], ["row", "key", "n_grams", "digest", "bins", "rarest", "subsets"]
            )

    return run


def _border(nodes: DataFrame, percent: int, most: int) -> int:
    """The largest size whose sets go by subsets: the one with the least rows to write and list members to scan."""
    small = nodes.filter(F.col("n_grams") <= most)
    lists = small.select("n_grams", F.explode("rarest").alias("gram"))
    scanned = lists.join(lists.groupBy("gram").agg(F.count("*").alias("members")), "gram").groupBy("n_grams").agg(F.sum("members"))
    by_list = dict(map(tuple, scanned.collect()))  # a row for each of `most` sizes at most
    by_subset = {n: (n + 1) * count for n, count in small.groupBy("n_grams").count().collect()}
    cost = {b: sum(c for n, c in by_subset.items() if n <= b) + sum(c for n, c in by_list.items() if n > b) for b in range(most + 1)}
    return min(cost, key=cost.get)


def _subset_links(nodes: DataFrame, percent: int, border: int) -> DataFrame:
    """Links between sets of up to ``border`` n-grams and sets with one more."""
    whole = nodes.filter(F.col("n_grams").between(1, border)).filter(100 * F.col("n_grams") >= percent * (F.col("n_grams") + 1))
    larger = nodes.filter(F.col("n_grams").between(2, border + 1)).select(F.col("node").alias("b"), F.explode("subsets").alias("digest"))
    return whole.select("digest", F.col("node").alias("a")).join(larger, "digest").select("a", "b")


def _may_link(n: str, at: str, other_n: str, other_at: str, percent: int) -> Column:
    """Whether sizes, and places of the common n-gram as the rarest one, leave room for a link."""
    n, at, other_n, other_at = map(F.col, (n, at, other_n, other_at))
    sizes = 100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)
    return sizes & ((100 + percent) * F.least(n - at, other_n - other_at) >= percent * (n + other_n))


def _verified(pairs: DataFrame, sets: DataFrame, rows: DataFrame, size: int, percent: int, work: str) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    spark = rows.sparkSession
    pairs.write.parquet(f"{work}/met")
    _alike(spark.read.parquet(f"{work}/met"), sets, percent).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    _grams_of(rows, pairs, size).write.parquet(f"{work}/grams")
    grams = spark.read.parquet(f"{work}/grams")
    # Few rows stand on side a, each in many pairs; a set is only sent to the side it is needed on.
    both = pairs.join(grams.filter("in_b").select(F.col("row").alias("b"), F.col("grams").alias("y")), "b")
    both = both.join(grams.filter("in_a").select(F.col("row").alias("a"), F.col("grams").alias("x")), "a")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose histograms leave room for a link, which is most of those that link and few others.

    Sets differ in at least as many n-grams as their histograms do.  Counts are
    known modulo 256, so the shorter way round is what they differ by at least.
    """
    marks = _marks(pairs)

    @F.pandas_udf("boolean")
    def occurs(bits: pd.Series) -> pd.Series:
        in_a, in_b = marks.value
        return pd.Series(((in_a | in_b)[bits // 8] << (bits % 8) & 128) > 0)

    @F.pandas_udf("long")
    def apart(x: pd.Series, y: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, _BINS) for side in (x, y))
        return pd.Series(np.minimum(x - y, y - x).sum(1, dtype=np.int64))

    found = sets.select("row", "n_grams", "bins").filter(occurs(_bit("row")))
    both = pairs.join(found.toDF("b", "n_b", "y"), "b").join(found.toDF("a", "n_a", "x"), "a")
    total = F.col("n_a") + F.col("n_b")
    return both.filter((100 + percent) * (total - apart("x", "y")) >= 2 * percent * total).select("a", "b")


def _grams_of(rows: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The whole n-gram set of every row that occurs in ``pairs``, and of a few others.

    ``in_a`` and ``in_b`` tell on which side a row may occur.  Each task gets a
    bitmap for either side with a bit for the hash of every row, 4 MB at any
    size of the corpus, so that other texts are passed over where they are read.
    """
    marks = _marks(pairs)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_a, in_b = (np.unpackbits(bits).view(bool) for bits in marks.value)
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            for part in slices(iter([batch.filter(pa.array(in_a[bits] | in_b[bits]))]), "text"):
                found = [np.unique(g).view(np.int64) for g in _shingles(part, size)]
                bits = part.column("bit").to_numpy()
                columns = [part.column("row"), pa.array(in_a[bits]), pa.array(in_b[bits]), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "in_a", "in_b", "grams"])

    return rows.select("row", _bit("row").alias("bit"), "text").mapInArrow(sets, "row long, in_a boolean, in_b boolean, grams array<long>")


def _bit(row: str) -> Column:
    return F.pmod(F.xxhash64(row), F.lit(_BITS)) + 1  # bitmap functions count from 1


def _marks(pairs: DataFrame) -> Broadcast:
    """A bitmap for either side of the pairs, sent to every task."""
    return pairs.sparkSession.sparkContext.broadcast([np.packbits(_marked(pairs, side)) for side in ("a", "b")])


def _marked(pairs: DataFrame, side: str) -> np.ndarray:
    """Which bits belong to rows on one side of the pairs."""
    held = pairs.select(_bit(side).alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket"))
    bits = np.zeros(_BITS + 1, bool)
    for bucket, found in held.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))")).collect():
        first = (bucket - 1) * len(found) * 8 + 1
        bits[first : first + len(found) * 8] = np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")
    return bits


def _apart(lists: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs in one list but in different components so far.

    The members of the component that holds most of a list are compared with
    the others only, so a large group of copies costs no more than its size.
    """
    placed = lists.drop("head", "members").join(parts.withColumnRenamed("component", "part"), "node", "left")
    placed = placed.withColumn("part", F.coalesce("part", "node"))
    main = placed.groupBy("gram", "part").count().groupBy("gram").agg(F.max(F.struct("count", "part")).alias("main"), F.count("*").alias("n"))
    main = main.filter("n > 1").select("gram", F.col("main.part").alias("main"))
    placed = placed.join(main, "gram")
    x, y = placed.filter("part <> main").alias("x"), placed.alias("y")
    either = (F.col("x.part") != F.col("y.part")) & ((F.col("y.part") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & either & _may_link("x.n_grams", "x.at", "y.n_grams", "y.at", percent))
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
