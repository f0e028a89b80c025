"""Pack tokenised documents into training sequences of several context sizes.

Every document goes to the tier of the smallest window that holds it; longer
documents first give off whole windows of the largest size.  A window's gap is
filled with documents of shorter tiers, the longest that fits first, and at
last with the beginning of one more document, so that every sequence is
exactly as long as its window.  Windows are dealt to step groups that hold
equally many tokens.  Each task packs the documents it reads, in small pools,
and nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from caselab.llm.tokenizers import byte_bpe

#: Context sizes, each twice the one before.
TIERS = (256, 512, 1024, 2048)

#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1 << 19


class Piece(NamedTuple):
    """Consecutive tokens of one document, from ``start`` on."""

    key: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    tiers: tuple[int, ...] = TIERS,
    end_id: int = 1,
    step_windows: int = 8,
) -> DataFrame:
    """Pieces of all documents with their places in the packed sequences.

    Columns: ``key``, ``start``, ``length`` and ``doc_tokens`` (in tokens,
    ``end_id`` included, which closes every document), ``sequence_id``,
    ``offset`` in the sequence, ``window`` (the sequence's length),
    ``step_id`` (sequences of one step hold ``step_windows`` times the largest
    window, but for a task's last step) and ``tokens`` (the ids as
    little-endian 32-bit numbers).  A NULL or empty text is a document of
    ``end_id`` alone; repeated rows are packed as often as they occur.
    """
    if any(b != 2 * a for a, b in zip(tiers, tiers[1:], strict=False)) or tiers[0] & (tiers[0] - 1):
        raise ValueError("tiers must be consecutive powers of two")
    # The partition's own number: a task may later be given several partitions.
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [T.StructField(key, rows.schema["key"].dataType)]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_id")]
        + [T.StructField("tokens", T.BinaryType())]
    )

    key_type = to_arrow_type(rows.schema["key"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        head = next(batches, None)
        if head is None:
            return
        batches = chain([head], batches)
        sequence = step = head.column("part")[0].as_py() << 33
        for windows in _steps(_pools(batches, byte_bpe(tokenizer_file), end_id), tiers, step_windows * tiers[-1]):
            out = []
            for window in windows:
                offset, size = 0, sum(len(p.ids) for p in window)
                for p in window:
                    out.append((p.key, p.start, len(p.ids), p.doc_tokens, sequence, offset, size, step, p.ids.tobytes()))
                    offset += len(p.ids)
                sequence += 1
            step += 1
            kinds = [key_type, *[pa.int64()] * 7, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], schema.names)

    return rows.mapInArrow(run, schema)


def _pools(batches: Iterator[pa.RecordBatch], encoding, end_id: int) -> Iterator[list[Piece]]:
    pool, held = [], 0
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
            ids = encoding.encode(text.as_py() or "", allowed_special="all")
            ids.append(end_id)
            pool.append(Piece(key, 0, len(ids), np.array(ids, "<u4")))
            held += len(ids)
            if held >= POOL_TOKENS:
                yield pool
                pool, held = [], 0
    yield pool


def _steps(pools: Iterator[list[Piece]], tiers: tuple[int, ...], step_tokens: int) -> Iterator[list[list[Piece]]]:
    """Lists of windows that together hold ``step_tokens``; the last one may hold fewer."""
    rest, waiting = [], []
    for pool in pools:
        windows, rest = fill_windows(rest + pool, tiers)
        # From the largest window down, powers of two add up to every full step exactly.
        waiting = sorted(waiting + windows, key=_size, reverse=True)
        begin = held = 0
        for end, window in enumerate(waiting, 1):
            held += _size(window)
            if held == step_tokens:
                yield waiting[begin:end]
                begin, held = end, 0
        waiting = waiting[begin:]
    waiting += _tail(rest, tiers[-1])
    if waiting:
        yield waiting


def _size(window: list[Piece]) -> int:
    return sum(len(p.ids) for p in window)


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces that are left when nothing is there to fill a gap."""
    longest, windows, held = tiers[-1], [], {}
    order: list[tuple[int, int]] = []  # lengths and numbers of the pieces not yet placed, ascending
    for piece in pieces:
        while len(piece.ids) >= longest:
            whole, piece = piece.cut(longest)
            windows.append([whole])
        if len(piece.ids):
            held[len(held)] = piece
            order.append((len(piece.ids), len(held) - 1))
    order.sort()
    while order:
        length, number = order.pop()
        tier = next(t for t in tiers if t >= length)
        window, gap = [held[number]], tier - length
        while gap and order:
            at = bisect_right(order, (gap, len(held)))
            size, number = order.pop(max(at - 1, 0))
            piece = held[number]
            if size > gap:  # even the shortest is too long
                piece, held[number] = piece.cut(gap)
                insort(order, (size - gap, number))
            window.append(piece)
            gap -= len(piece.ids)
        if gap:
            return windows, window
        windows.append(window)
    return windows, []


def _tail(pieces: list[Piece], longest: int) -> list[list[Piece]]:
    """A task's last pieces, in sequences as long as powers of two, so that none needs padding."""
    windows = []
    left = _size(pieces)
    while left:
        room = min(longest, 1 << (left.bit_length() - 1))
        left -= room
        window = []
        while room:
            piece = pieces.pop(0)
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.insert(0, rest)
            window.append(piece)
            room -= len(piece.ids)
        windows.append(window)
    return windows
