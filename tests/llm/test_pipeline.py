"""The corpus pipeline's stages on a small folder of documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from caselab.llm.tokenizers import library_tokenizer, tokenizer_path


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    draw = random.Random(8)

    def text(words: int) -> str:
        return " ".join("".join(draw.choices("aeioustnrlm", k=draw.randint(2, 8))) for _ in range(words)) + "."

    base = [text(80) for _ in range(30)]
    near = base[0].split(" ")
    near[40] = "changed"
    # The credential is made up for the test.
    rows = [*base, base[3], "  " + base[3].replace(" ", "  "), " ".join(near), "too short", None, base[5] + " password: Tr7#kQ9!vLx2"]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    kept, docs = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert number == 4 or docs.columns == columns
    copies = {30, 31, 3}
    assert kept[0] == set(range(len(rows))) - {33, 34}
    assert kept[1] == kept[0] - copies | {31}
    assert kept[2] == kept[1] - {32, 35}
    assert kept[3] == kept[4] == kept[2]
    held = {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/3").collect()}
    tokenizer = library_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    tokens = Counter()
    for r in docs.collect():
        tokens[r.doc_id] += r.length
    assert tokens == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in held.items()}
