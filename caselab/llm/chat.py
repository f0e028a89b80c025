"""Turn reply trees into conversations for training, with a mask of what to learn.

Messages name the message they answer, and so form trees.  Iterative
self-joins double the distance over which every message knows its ancestors,
until each knows its root; a tree of depth d takes log2(d) joins.  Branches are
ranked by the mean score of their messages, and each chosen root-to-leaf path
is written as one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Strings with which chat templates mark turns; inside a text they are escaped.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

_TURNS = "array<struct<role string, text string>>"
_SPANS = "array<struct<start long, end long>>"


def escape(text: str) -> str:
    """Put a backslash into every control string; ``unescape`` takes exactly that one out again."""
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[dict], learned: str = "assistant") -> tuple[str, list[dict]]:
    """One conversation as text, and the spans (code points) of the texts whose role is ``learned``."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role = escape(turn["role"] or "").replace("%", "%25").replace("\n", "%0A")
        head, text = f"<|im_start|>{role}\n", escape(turn["text"] or "")
        if turn["role"] == learned:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += [head, text, "<|im_end|>\n"]
        at += sum(map(len, parts[-3:]))
    return "".join(parts), spans


def parse(formatted: str) -> list[dict]:
    """The turns of a text written by ``render``."""
    found = _TURN.findall(formatted)
    return [{"role": unescape(role.replace("%0A", "\n").replace("%25", "%")), "text": unescape(text)} for role, text in found]


def reply_chain(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Messages of conversations that are stored turn by turn: each answers the one before it.

    Rows with equal turn numbers follow each other by role and text.  A row
    without a conversation id belongs to the conversation NULL.
    """
    named = turns.select(*[F.col(c).alias(n) for c, n in ((conversation, "tree"), (turn, "turn"), (role, "role"), (text, "text"))])
    number = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text")).cast("long")
    chain = named.withColumn("id", number).withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))
    return chain.select("tree", "id", "parent", "role", "text", F.lit(1.0).alias("score"))


def best_paths(messages: DataFrame, work: str, branches: int = 1) -> DataFrame:
    """The messages on each tree's ``branches`` best root-to-leaf paths: ``tree``, ``leaf``, ``rank``, ``depth``, ``role``, ``text``.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score`` (NULL counts as 0).  A message whose
    parent is NULL or missing is a root.  Equal mean scores are ranked by the
    deeper and then the smaller leaf.  Messages that answer each other in a
    circle, and what hangs below them, lead to no root and are left out.
    ``work`` is a new folder that all executors see.
    """
    spark = messages.sparkSession
    # NULL is a tree like any other, so joins go by a key that holds a value for it.
    held = messages.withColumn("tree_key", F.to_json(F.struct("tree")))
    held.write.parquet(f"{work}/messages")
    held = spark.read.parquet(f"{work}/messages")
    ids = held.select("tree_key", F.col("id").alias("parent"), F.lit(True).alias("there"))
    up = held.join(ids, ["tree_key", "parent"], "left").select(
        "tree_key", "id", F.when(F.col("there"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth")
    )
    jumps, before = [], None
    while True:
        up.write.parquet(f"{work}/up{len(jumps)}")
        up = spark.read.parquet(f"{work}/up{len(jumps)}")
        open_ = up.filter("up is not null").count()
        if open_ in (0, before):  # as many as before: only circles are left
            break
        jumps.append(up)
        above = up.select("tree_key", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("further"))
        up = up.join(above, ["tree_key", "up"], "left").select(
            "tree_key", "id", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")
        )
        before = open_
    rooted = up.filter("up is null")
    parents = held.select("tree_key", F.col("parent").alias("id")).distinct()
    leaves = rooted.join(parents, ["tree_key", "id"], "left_anti")
    ranks = Window.partitionBy("tree_key").orderBy((F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "id")
    path = leaves.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= branches).select("tree_key", F.col("id").alias("leaf"), "rank", "id")
    for step, jump in reversed(list(enumerate(jumps))):  # from the leaves, ever shorter jumps reach every ancestor once
        # Both the join and the union use the path so far; written, it is worked out once.
        path.write.parquet(f"{work}/path{step}")
        path = spark.read.parquet(f"{work}/path{step}")
        above = path.join(jump.select("tree_key", "id", "up"), ["tree_key", "id"]).filter("up is not null")
        path = path.union(above.select("tree_key", "leaf", "rank", F.col("up").alias("id")))
    placed = path.join(rooted.select("tree_key", "id", "depth"), ["tree_key", "id"])
    return placed.join(held, ["tree_key", "id"]).select("tree", "leaf", "rank", "depth", "role", "text")


def format_paths(paths: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per path: ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss_spans`` (code points, ``end`` exclusive)."""
    turns = F.sort_array(F.collect_list(F.struct("depth", "role", "text")))
    turns = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).cast(_TURNS)
    told = paths.groupBy("tree", "leaf", "rank").agg(turns.alias("turns"))
    schema = told.select("tree", "leaf", "rank", F.lit("").alias("formatted"), F.lit(None).cast(_SPANS).alias("loss_spans")).schema
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for turns in batch.column("turns").to_pylist():
                text, learn = render(turns, learned)
                texts.append(text)
                spans.append(learn)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string()), pa.array(spans, kind)], schema.names)

    return told.mapInArrow(run, schema)
