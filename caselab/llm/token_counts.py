"""Token counts of texts, kept in a cache of content digests so that no content is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselab.llm.tokenizers import library_tokenizer
from caselab.llm.words import slices, split_chunks

#: Words whose counts a task remembers; beyond it the memory starts anew.
KNOWN_WORDS = 1 << 20

_WHITE = bytes([9, 10, 11, 12, 13])
_CACHE = "digest binary, tokenizer binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, work: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row.

    ``cache`` is the folder of a Parquet table of counts by content and
    tokenizer digest.  Contents it lacks are encoded once each and appended to
    it; a missing folder is an empty cache.  ``work`` is a new folder, visible
    to all executors, for the digests of this run.  A NULL or empty text has
    no bytes and no tokens.  Repeated rows are each counted.

    ``tokenizer_file`` must drop white space before it encodes, as word-level
    BPE does: the content digest takes every run of white space as one space.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer_file)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    digested = rows.mapInArrow(_digests, T.StructType([*rows.schema.fields, T.StructField("digest", T.BinaryType())]))
    digested.select("key", F.octet_length("text").cast("long").alias("n_bytes"), "digest").write.parquet(work)
    known = _stored(spark, cache).filter(F.col("tokenizer") == F.lit(version)).select("digest")
    # The partial step of this aggregation leaves one text for each content and task, however often it occurs.
    missing = digested.select("digest", "text").join(known, "digest", "left_anti").dropDuplicates(["digest"])
    counted = missing.mapInArrow(_counter(tokenizer_file), "digest binary, n_tokens long")
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    stored = spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == F.lit(version))
    # Two runs that append at once may both store a content: either count is right.
    stored = stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return spark.read.parquet(work).join(stored, "digest").select(F.col("key").alias(key), "n_bytes", "n_tokens")


def file_digest(path: str) -> bytearray:
    """Tells one version of a tokenizer from another."""
    with open(path, "rb") as file:
        return bytearray(hashlib.file_digest(file, "sha256").digest())


def _stored(spark, cache: str) -> DataFrame:
    try:
        return spark.read.schema(_CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _CACHE)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spaces = bytes.maketrans(_WHITE, b" " * len(_WHITE))
    for batch in batches:
        texts = (t.as_buffer().to_pybytes() for t in batch.column("text").cast(pa.binary()))
        found = [hashlib.sha256(b" ".join(filter(None, t.translate(spaces).split(b" ")))).digest() for t in texts]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "digest"])


def _counter(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = library_tokenizer(path), {}
        for part in slices(batches, "text"):
            totals = _by_word(part.column("text"), tokenizer, known)
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(totals, pa.int64())], ["digest", "n_tokens"])

    return count


def _by_word(texts: pa.Array, tokenizer, known: dict[bytes, int]) -> np.ndarray:
    """Counts of whole texts from the counts of their words: no token spans white space."""
    words = split_chunks(texts)
    held = words.vocabulary.to_pylist()
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [w for w in held if w not in known]
    encoded = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
    known.update(zip(new, map(len, encoded), strict=True))
    counts = np.fromiter(map(known.__getitem__, held), np.int64, len(held))
    running = np.concatenate([[0], np.cumsum(counts[words.codes])])
    return np.diff(running[words.bounds])
