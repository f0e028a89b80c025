"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes all documents that the one before it left, and its decisions
take effect in what it returns.  ``run`` writes every stage's result as Parquet
and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselab.llm import exact_dedup, ngram_join, packing, quality_rules, secrets
from caselab.llm.rows import number_rows, pick_rows, place_rows
from caselab.llm.tokenizers import tokenizer_path
from caselab.session import output_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    ledger = quality_rules.build_ledger(docs)
    passed = quality_rules.passes(quality_rules.BASE) & quality_rules.passes(quality_rules.POLICY)
    return ledger.filter(passed).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside: the one with most characters."""
    docs, row = place_rows(docs)
    return pick_rows(docs, row, exact_dedup.resolve(docs, output_path(spark, "drop_exact_copies"), row=row).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.  Texts without words stay."""
    work = output_path(spark, "drop_near_copies")
    docs, row = number_rows(docs, f"{work}/numbered")
    found = ngram_join.similar_groups(docs, work, size=5, percent=80, row=row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = found.filter("group is not null").groupBy("group").agg(first.alias("first")).select("first.row")
    return pick_rows(docs, row, kept.union(found.filter("group is null").select("row")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind in brackets."""
    spans = "secrets_"
    clean = secrets.scan(docs, spans=spans, redacted="text", vocabulary=tokenizer_path("byte_bpe_50k.tiktoken"))
    chars = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return clean.withColumns(chars).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences of several lengths."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = output_path(spark, f"pipeline_stage_{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
