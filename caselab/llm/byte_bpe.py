"""Byte-level BPE over a corpus: each distinct word is encoded once, wherever it occurs.

Texts are cut before white space into pre-tokens.  A block of texts keeps its
pre-tokens as positions in the block's own word list, and the word lists are
dealt over the cluster by word, so that equal words of all blocks meet in one
task and are encoded there once.  The ids then return to their block, which
puts them back in the order of the positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from caselab.llm.tokenizers import byte_bpe
from caselab.llm.words import slices, split_chunks, word_hashes

#: Text bytes of a block; bounds the memory of the task that puts it together.
BLOCK_BYTES = 8 << 20

_PARTS = "block long, bucket int, is_words boolean, payload binary"


def encode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: columns ``key`` and ``ids``, one row per input row.

    A NULL or empty text has no ids.  Other columns are not read.  ``docs``
    must come from files, since its rows are read twice and in the same order.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.spark_partition_id().alias("part"))
    key_type = to_arrow_type(rows.schema["key"].dataType)

    def split(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(slices(batches, "text", BLOCK_BYTES)):
            block = (part.column("part")[0].as_py() << 32) + number
            words = split_chunks(part.column("text"))
            home = (word_hashes(words.vocabulary) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(home, kind="stable")
            ends = np.searchsorted(home[order], np.arange(buckets + 1))
            found = []
            if texts:
                keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("key"))
                held = _packed(key=keys, bounds=_spread(words.bounds), codes=_spread(words.codes), order=_spread(order))
                found.append((-1, False, held))
            for bucket in () if texts else np.flatnonzero(np.diff(ends)).tolist():
                own = words.vocabulary.take(pa.array(order[ends[bucket] : ends[bucket + 1]])).to_pylist()
                found.append((bucket, True, _packed(sizes=_spread([len(w) for w in own]), words=[b"".join(own)])))
            if found:
                yield _parts([(block, *x) for x in found])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = byte_bpe(ranks_file), {}
        for batch in batches:
            for row in batch.to_pylist():
                held = _unpacked(row["payload"])
                ends = np.cumsum(_joined(held["sizes"])).tolist()
                words = [held["words"][a:b] for a, b in zip([0, *ends], ends, strict=False)]
                known |= {w: encoding.encode_ordinary(w.decode()) for w in words if w not in known}
                ids = [known[w] for w in words]
                row["payload"] = _packed(sizes=_spread([len(i) for i in ids]), ids=_spread(list(chain.from_iterable(ids))))
                yield _parts([tuple(row.values())])

    def assemble(table: pa.Table) -> pa.Table:
        parts = sorted(table.select(["is_words", "bucket", "payload"]).to_pylist(), key=lambda p: (p["is_words"], p["bucket"]))
        texts, *words = (_unpacked(p["payload"]) for p in parts)
        # The words of all buckets, one after the other, are the block's words in this order.
        order, sizes = _joined(texts["order"]), np.concatenate([[0], *(_joined(w["sizes"]) for w in words)])
        ids = np.concatenate([np.zeros(0, np.int32), *(_joined(w["ids"]) for w in words)])
        of_word = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(ids))
        if len(order) != len(sizes) - 1:
            raise ValueError("the texts changed between two reads")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        found = of_word.take(pa.array(place[_joined(texts["codes"])]))
        bounds = found.offsets.to_numpy()[_joined(texts["bounds"])]
        keys = pa.array(texts["key"], key_type)
        return pa.table({key: keys, "ids": pa.ListArray.from_arrays(pa.array(bounds), found.values)})

    schema = T.StructType([T.StructField(key, rows.schema["key"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    # Texts only go to where they are put together; reading them twice costs less than moving them twice.
    words = rows.mapInArrow(lambda b: split(b, False), _PARTS).repartition(buckets, "bucket").mapInArrow(encode_words, _PARTS)
    met = words.union(rows.mapInArrow(lambda b: split(b, True), _PARTS))
    return met.groupBy("block").applyInArrow(assemble, schema)


def decode(encoded: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for, looked up in the table of token bytes.

    NULL ids give no bytes.  An id outside the vocabulary is an error.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(ranks_file)
        held = dict.fromkeys(range(encoding.n_vocab)) | {encoding.encode_single_token(t): t for t in encoding.token_byte_values()}
        table = pa.array([held[i] for i in range(encoding.n_vocab)], pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                column = part.column(ids)
                lists = pa.array(column.to_pylist(), column.type) if column.null_count else column
                bounds = lists.offsets.to_numpy()
                found = table.take(lists.values.slice(bounds[0], bounds[-1] - bounds[0]))
                if found.null_count:
                    raise ValueError("an id stands for no token")
                ends = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1] if len(found) else np.zeros(1, np.int32)
                offsets = pa.py_buffer(np.ascontiguousarray(ends[bounds - bounds[0]]))
                data = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, offsets, found.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*part.columns, data], [*part.schema.names, decoded])

    return encoded.mapInArrow(look_up, T.StructType([*encoded.schema.fields, T.StructField(decoded, T.BinaryType())]))


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
        ["block", "bucket", "is_words", "payload"],
    )


def _spread(numbers) -> list[bytes]:
    """32-bit numbers with all their lowest bytes first, then the next ones: like bytes lie together and compress well."""
    return [np.asarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()]


def _joined(spread: bytes) -> np.ndarray:
    return np.frombuffer(spread, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _packed(**columns) -> bytes:
    """One row of any columns, compressed."""
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(payload: bytes) -> dict:
    return pa.ipc.open_stream(payload).read_all().to_pylist()[0]
