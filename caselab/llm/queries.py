"""The operators over the documents of one folder; each function takes ``(spark, base_dir)``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselab.llm import (
    byte_bpe,
    chat,
    collocations,
    exact_dedup,
    license_scan,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    secrets,
    source_audit,
    token_counts,
    toxicity,
)
from caselab.llm.tokenizers import tokenizer_path
from caselab.session import output_path
from caselab.sources.tables import read_table


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; every fourth label by hash is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = quality_model.fit(docs, read_table(spark, base_dir, "labels"), ~held_out)
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that the ids decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, base_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90% common three-word shingles."""
    docs = read_table(spark, base_dir, "documents")
    groups = ngram_join.similar_groups(docs, output_path(spark, "near_duplicate_groups"), size=3, percent=90)
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text, white space aside."""
    found = exact_dedup.resolve(read_table(spark, base_dir, "documents"), output_path(spark, "exact_duplicate_groups"))
    return found.select(
        F.col("key").alias("doc_id"),
        F.col("winner.key").alias("keep_id"),
        F.col("size").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say, read back from the formatted text and its loss spans."""
    messages = chat.reply_chain(turns)
    formatted = chat.format_paths(chat.best_paths(messages, output_path(turns.sparkSession, "formatted_conversations")))
    schema = formatted.select(F.col("tree").alias("conv_id")).schema
    for name, kind in (("n_turns", "long"), ("turns_sha256", "string"), ("loss_chars", "long"), ("loss_sha256", "string"), ("formatted_chars", "long")):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = chat.parse(text)
                told = "".join(f"{t['role']}\n{t['text']}\n" for t in turns)
                loss = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in spans)
                out.append((len(turns), _sha256(told), len(loss), _sha256(loss), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), *columns], schema.names)

    return formatted.mapInArrow(run, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed kinds, and all spans as ``kind:start:end``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = secrets.scan(docs, vocabulary=tokenizer_path("byte_bpe_50k.tiktoken"))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "password")
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(told(base), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed training sequences."""
    packed = packing.pack(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of every document, the rules it fails, and whether it is kept."""
    ledger = quality_rules.build_ledger(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    shown = [f"measured.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    base = quality_rules.passes(quality_rules.BASE)
    kept = base & quality_rules.passes(quality_rules.POLICY)
    return ledger.select("doc_id", *shown, (~base).alias("base_failed"), kept.alias("kept"), F.col("failed").alias("failed_rules"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    work = output_path(spark, "document_token_counts")
    docs = read_table(spark, base_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"), f"{work}/cache", f"{work}/digests")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document: places of the short phrases, and all labels."""
    found = license_scan.find_notices(read_table(spark, base_dir, "documents"))
    exact = F.filter("notices", lambda n: n["exact"])
    starts = F.transform(exact, lambda n: n["start"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; every fifth label by hash is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels"), ~held_out)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's vocabulary departs from the other sources of its language, and through which terms."""
    return source_audit.audit(read_table(spark, base_dir, "documents"), output_path(spark, "source_divergence"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose parts belong together most."""
    return collocations.collocations(read_table(spark, base_dir, "documents"), output_path(spark, "phrase_collocations"))
