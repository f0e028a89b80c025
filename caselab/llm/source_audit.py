"""How far the vocabulary of each source departs from that of the other sources of its language.

Each source's counts are one column over the language's vocabulary.  Most
counts are 0 or small, so the vocabulary is reordered until equal counts stand
together, cut into blocks, and each column of a block is stored as runs of
equal counts.  Two sources are compared run by run: where the boundaries of
both meet, one term speaks for all terms between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselab.llm.words import slices, split_words

#: Rates are whole numbers of this part.
PARTS = 1_000_000_000

#: Terms of a block; bounds what one task holds of every column.
BLOCK_TERMS = 1 << 15

#: Text bytes whose counts are added up before they leave a task.
COUNTED_BYTES = 16 << 20

#: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def vocabulary(docs: DataFrame, work: str, min_docs: int = 3, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``term`` and ``counts`` (source, n) of all terms in at least ``min_docs`` documents of a language.

    Terms are runs of ASCII letters, A-Z folded, and characters beyond ASCII.
    The empty term stands for the language itself and lists all its sources
    with 0.  NULL counts as the empty string in every column, and repeated
    rows are documents of their own.  The result is written to ``work``, a new
    folder that all executors see.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))])
    # Counts leave each task added up, so a single shuffle by term serves both steps below.
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long").repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
    terms = terms.filter((F.col("docs") >= min_docs) | (F.length("term") == 0))
    terms.select("lang", F.col("term").cast("string").alias("term"), "counts").write.parquet(work)
    return docs.sparkSession.read.parquet(work)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", COUNTED_BYTES):
        words = split_words(part.column("text"), LETTERS, lower=True)
        size = len(words.vocabulary)
        groups: dict[tuple[str, str], int] = {}
        names = zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)
        group = np.fromiter((groups.setdefault(g, len(groups)) for g in names), np.int64, part.num_rows)
        row = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
        found, n = np.unique(group[row] * size + words.codes, return_counts=True)
        once = np.sort(row * size + words.codes)  # row by row, so that a repeat follows its like
        once = once[np.diff(once, prepend=-1) > 0]
        _, docs = np.unique(group[once // max(size, 1)] * size + once % max(size, 1), return_counts=True)
        lang, source = (pa.array([g[k] for g in groups], pa.string()) for k in (0, 1))
        of, term = pa.array(found // max(size, 1)), pa.array(found % max(size, 1))
        columns = [lang.take(of), source.take(of), words.vocabulary.take(term), pa.array(n, pa.int64()), pa.array(docs, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        zeros = pa.array(np.zeros(len(groups), np.int64))
        yield pa.RecordBatch.from_arrays([lang, source, pa.array([b""] * len(groups), pa.binary()), zeros, zeros], ["lang", "source", "term", "n", "docs"])


def group_totals(terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``total`` (occurrences of kept terms) and ``terms`` (kept in the language) of every group."""
    # The language's own row names every source with 0, so no group is missing.
    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source")).agg(F.sum("c.n").alias("total"))
    sizes = terms.groupBy("lang").agg((F.count("*") - 1).alias("terms"))
    return totals.join(sizes, "lang")


def count_runs(terms: DataFrame) -> DataFrame:
    """Blocks of the reordered vocabulary: ``lang``, ``block``, ``size``, and per source ``ends`` and ``n`` of its runs.

    A source without any term of a block has no row for it.
    """
    ordered = terms.filter("term <> ''").repartitionByRange("lang", "counts", "term").sortWithinPartitions("lang", "counts", "term")
    return ordered.select("lang", F.spark_partition_id().alias("part"), "counts").mapInArrow(
        _encode_runs, "lang string, block long, size int, source string, ends array<int>, n array<long>"
    )


def _encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = None
    for lang, part, counts in _blocks(batches):
        block = (part << 32) if block is None else block + 1
        size = len(counts)
        offsets = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(counts).to_numpy(zero_copy_only=False))])
        flat = counts.flatten()
        at = np.repeat(np.arange(size), np.diff(offsets))
        source, n = flat.field("source").dictionary_encode(), flat.field("n").to_numpy()
        codes = source.indices.to_numpy()
        ends, values = [], []
        for code in range(len(source.dictionary)):
            column = np.zeros(size, np.int64)
            column[at[codes == code]] = n[codes == code]
            last = np.append(np.flatnonzero(np.diff(column)), size - 1)
            ends.append(last + 1)
            values.append(column[last])
        rows = len(ends)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * rows), pa.array([block] * rows, pa.int64()), pa.array([size] * rows, pa.int32()), source.dictionary]
            + [pa.array(ends, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.int64()))],
            ["lang", "block", "size", "source", "ends", "n"],
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """Consecutive terms of one language, BLOCK_TERMS at most."""
    held, size, of = [], 0, None
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        changes = np.flatnonzero(np.diff(langs.indices.to_numpy())) + 1
        for begin, end in zip([0, *changes.tolist()], [*changes.tolist(), batch.num_rows], strict=True):
            while begin < end:
                key = (batch.column("lang")[begin].as_py(), batch.column("part")[begin].as_py())
                if held and (key != of or size == BLOCK_TERMS):
                    yield *of, pa.concat_arrays(held)
                    held, size = [], 0
                of, stop = key, min(end, begin + BLOCK_TERMS - size)
                held.append(batch.column("counts").slice(begin, stop - begin))
                size, begin = size + stop - begin, stop
    if held:
        yield *of, pa.concat_arrays(held)


def rate(n: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(PARTS * (n + 1) / total)``, by long division, so that no product leaves 64 bits."""
    rest, found = n.astype(np.int64) + 1, np.zeros(len(n), np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest = rest % total
    return found + 1


def divergences(runs: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` for every ordered pair of a language's sources."""
    blocks = runs.select("lang", "block", "size").distinct()
    # Every source has a column in every block; without a row of its own it is a single run of zeros.
    columns = blocks.join(groups, "lang").join(runs.drop("size"), ["lang", "block", "source"], "left")
    compared = columns.groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    summed = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source"), groups.select("lang", F.col("source").alias("item"))
    pairs = one.join(other, "lang").filter("source <> item")
    return pairs.join(summed, ["lang", "source", "item"], "left").fillna(0, ["value"])


def _compare(table: pa.Table) -> pa.Table:
    size = table.column("size")[0].as_py()
    ends, rates = [], []
    for row in table.select(["ends", "n", "total", "terms"]).to_pylist():
        ends.append(np.array(row["ends"] or [size]))
        rates.append(rate(np.array(row["n"] or [0]), row["total"] + row["terms"]))
    source = table.column("source").to_pylist()
    out = []
    for a in range(len(source)):
        for b in range(a):
            bounds = np.union1d(ends[a], ends[b])
            lengths = np.diff(bounds, prepend=0)
            p, q = rates[a][np.searchsorted(ends[a], bounds)], rates[b][np.searchsorted(ends[b], bounds)]
            square = (p - q) ** 2
            out.append((source[a], source[b], int((square // q * lengths).sum())))
            out.append((source[b], source[a], int((square // p * lengths).sum())))
    columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)] if out else []
    columns = columns or [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64())]
    return pa.table([pa.array([table.column("lang")[0].as_py()] * len(out), pa.string()), *columns], ["lang", "source", "item", "value"])


def typical_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that a source uses more than its language does: ``lang``, ``source``, ``item``, ``value`` and ``rank``."""

    def share(n: str, total: str):
        exact = f"(cast({PARTS} as decimal(20, 0)) * ({n} + 1)) div ({total} + terms)"
        return F.expr(f"1 + if({n} < {2**63 // PARTS - 1}, ({PARTS} * ({n} + 1)) div ({total} + terms), {exact})")

    sums = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    used = terms.filter("term <> ''").withColumn("lang_n", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"]))
    used = used.select("lang", "term", "lang_n", F.inline("counts")).filter("n > 0")
    rated = used.join(groups.join(sums, "lang"), ["lang", "source"])
    rated = rated.select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q")).filter("p > q")
    rated = rated.select("lang", "source", "item", F.expr("((p - q) * (p - q)) div q").alias("value"))
    return _ranked(rated).filter(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit(docs: DataFrame, work: str, top: int = 200, min_docs: int = 3) -> DataFrame:
    """For every source of every language: its distance to each other source, and its ``top`` typical terms.

    ``part`` is ``pair`` (``item`` is the other source) or ``term``; ``value``
    is ``floor((p - q)^2 / q)``, summed over all terms for pairs, with p the
    source's rate of a term and q that of the other source or the language.
    Without documents there are no rows; without kept terms distances are 0.
    """
    terms = vocabulary(docs, f"{work}/vocabulary", min_docs)
    group_totals(terms).write.parquet(f"{work}/groups")
    groups = docs.sparkSession.read.parquet(f"{work}/groups")
    count_runs(terms).write.parquet(f"{work}/runs")
    runs = docs.sparkSession.read.parquet(f"{work}/runs")
    pairs = _ranked(divergences(runs, groups)).withColumn("part", F.lit("pair"))
    typical = typical_terms(terms, groups, top).withColumn("part", F.lit("term"))
    return pairs.unionByName(typical).select("lang", "source", "part", "item", "value", "rank")
