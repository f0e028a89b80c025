"""Exact duplicates through a minimal perfect hash over the digests of known texts.

The history of a corpus is a table of hash functions, one for each range of
digests.  A function gives every digest it was built over a slot of its own,
and the slot holds the full digest, the row that stays and the group's size.
Any other digest also gets some slot, so a look-up compares the digest found
there: equal means a known text, unequal means a text that the history lacks.
Those are grouped by themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselab.llm.words import mixed

#: Digests of one hash function; bounds the memory of the task that builds it or looks up in it.
DIGESTS_PER_RANGE = 100_000

_WHITE = bytes([9, 10, 11, 12, 13, 32])
_HISTORY = "range int, ranges int, levels array<binary>, digests binary, {winner}, sizes array<long>"


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """``row``, ``key``, ``chars`` and ``digest`` (SHA-256 of the text without ASCII white space) of every row.

    ``row`` tells repeated rows apart.  It is the column that the argument of
    this name gives, else a number that holds for this result alone: store the
    result before reading it twice.  NULL counts as the empty text.
    """
    rows = docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.col(key).alias("key"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    schema = T.StructType(
        [rows.schema["row"], rows.schema["key"], T.StructField("chars", T.LongType()), T.StructField("digest", T.BinaryType())]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [hashlib.sha256(t.as_buffer().to_pybytes().translate(None, _WHITE)).digest() for t in texts.cast(pa.binary())]
            chars = pa.compute.utf8_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("key"), chars, pa.array(found, pa.binary())], schema.names)

    return rows.mapInArrow(digest, schema)


def _groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: its size, and the row that stays (most characters, then smallest key, then first)."""
    first = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("key").isNull().alias("no_key"), "key", "row"))
    groups = digests.groupBy("digest").agg(first.alias("first"), F.count("*").alias("size"))
    return groups.select("digest", F.struct("first.key", "first.row").alias("winner"), "size")


def build_history(digests: DataFrame) -> DataFrame:
    """The hash functions over all distinct ``digests``: a text that occurs once may come again in a later batch."""
    groups = _groups(digests)
    ranges = max(1, -(-groups.count() // DIGESTS_PER_RANGE))
    schema = T.StructType.fromDDL(_HISTORY.format(winner="winners string"))
    schema["winners"].dataType = T.ArrayType(groups.schema["winner"].dataType)

    def build(table: pa.Table) -> pa.Table:
        digest = table.column("digest").to_pylist()
        levels = perfect_hash(np.frombuffer(b"".join(digest), ">u8").reshape(-1, 4))
        slots = slots_of(np.frombuffer(b"".join(digest), ">u8").reshape(-1, 4), levels)
        table = table.take(pa.array(np.argsort(slots)))
        return pa.Table.from_pylist(
            [
                {
                    "range": table.column("range")[0].as_py(),
                    "ranges": ranges,
                    "levels": [np.packbits(level).tobytes() + len(level).to_bytes(8, "little") for level in levels],
                    "digests": b"".join(table.column("digest").to_pylist()),
                    "winners": table.column("winner").to_pylist(),
                    "sizes": table.column("size").to_pylist(),
                }
            ],
            schema=pa.schema(
                [("range", pa.int32()), ("ranges", pa.int32()), ("levels", pa.list_(pa.binary())), ("digests", pa.binary())]
                + [("winners", pa.list_(table.schema.field("winner").type)), ("sizes", pa.list_(pa.int64()))]
            ),
        )

    return groups.withColumn("range", _range(ranges)).groupBy("range").applyInArrow(build, schema)


def _range(ranges) -> F.Column:
    return (F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % ranges).cast("int")


def find_repeats(digests: DataFrame, history: DataFrame, own: bool = False) -> DataFrame:
    """Every row of ``digests`` with its group's ``winner``, ``size`` and whether it is ``kept``.

    Groups that the history holds keep the winner stored there; the others get
    one of their own.  No row of a group in the history is kept, as its winner is
    in an earlier corpus, unless the history is the digests' ``own``.  Each distinct digest is looked up once, so a text that
    fills a third of the corpus costs no more than any other.
    """
    groups = _groups(digests).withColumn("known", F.lit(False))
    ranges = history.select("ranges").take(1)  # the same number in all rows
    if ranges:
        found = (
            groups.withColumn("range", _range(ranges[0][0]))
            .groupBy("range")
            .cogroup(history.groupBy("range"))
            .applyInArrow(_look_up, groups.schema)
        )
    else:
        found = groups
    # Row numbers of different corpora say nothing about each other.
    kept = (F.col("winner.row") == F.col("row")) & (F.lit(own) | ~F.col("known"))
    return digests.join(found, "digest").select(*digests.columns, "winner", "size", kept.alias("kept"))


def _look_up(batch: pa.Table, history: pa.Table) -> pa.Table:
    batch = batch.drop_columns("range")
    if not len(history) or not len(batch):
        return batch
    slot = history.to_pylist()[0] if len(history) == 1 else None
    if slot is None:
        raise ValueError("a range of digests has more than one hash function")
    sought = np.frombuffer(b"".join(batch.column("digest").to_pylist()), ">u8").reshape(-1, 4)
    levels = [np.unpackbits(np.frombuffer(x[:-8], np.uint8), count=int.from_bytes(x[-8:], "little")).astype(bool) for x in slot["levels"]]
    stored = np.frombuffer(slot["digests"], ">u8").reshape(-1, 4)
    at = slots_of(sought, levels)
    member = (at >= 0) & (stored[at] == sought).all(axis=1)
    known = pa.array(np.where(member, at, 0))
    columns = []
    for name, held in (("winner", slot["winners"]), ("size", slot["sizes"])):
        own = batch.column(name).combine_chunks()
        columns.append(pa.compute.if_else(pa.array(member), pa.array(held, own.type).take(known), own))
    return pa.table([batch.column("digest"), *columns, pa.array(member)], ["digest", "winner", "size", "known"])


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, level by level: a key is placed at the first level where it is alone at its position."""
    levels = []
    while len(keys):
        at = _positions(keys, len(levels), len(keys))
        alone = np.bincount(at, minlength=len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def slots_of(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each key: the number of bits set before its own.  -1 tells that no level holds the key."""
    slots, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for number, level in enumerate(levels):
        at = _positions(keys[open_], number, len(level))
        hit = level[at]
        slots[open_[hit]] = before + (np.cumsum(level) - 1)[at[hit]]
        open_, before = open_[~hit], before + int(level.sum())
    return slots


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    words = keys.astype(np.uint64)
    salt = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & (2**64 - 1))
    return (mixed(mixed(words[:, 1] + salt) + words[:, 2]) % np.uint64(size)).astype(np.int64)


def resolve(
    docs: DataFrame, work: str, key: str = "doc_id", text: str = "text", history: DataFrame | None = None, row: str | None = None
) -> DataFrame:
    """``find_repeats`` over the texts of ``docs``, by default against each other, else against an earlier corpus.

    Digests and history are written below ``work``, a new folder that all
    executors see.  ``row`` may name a column that numbers the rows.
    """
    spark = docs.sparkSession
    text_digests(docs, key, text, row).write.parquet(f"{work}/digests")
    digests = spark.read.parquet(f"{work}/digests")
    own = history is None
    if own:
        build_history(digests).write.parquet(f"{work}/history")
        history = spark.read.parquet(f"{work}/history")
    return find_repeats(digests, history, own)
