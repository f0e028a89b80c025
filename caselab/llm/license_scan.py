"""Find license notices by diagonal voting on word pairs.

All rolling word k-grams of the texts are joined to the places where license
templates hold them.  A gram at word p of a text and word q of a template
votes for the diagonal p - q: a verbatim notice puts all its votes on one
diagonal, an inserted or lost word moves the rest to a neighbouring one.
Votes on neighbouring diagonals may repeat a place of the template, so a notice
is verified by how many different places the text holds in the template's order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselab.llm.words import ALPHANUMERIC, gram_hashes, slices, split_words, word_hashes


class Template(NamedTuple):
    """Words that mark a license.  ``exact`` ones count only where all words stand in a row."""

    label: str
    words: str
    exact: bool = False


TEMPLATES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

#: Words in a gram; no template may be shorter.
GRAM = 2

#: Diagonals this close belong to one notice with words inserted or lost.
NEIGHBOURS = 3

#: Share of a template's grams that a notice must hold.
LEAST_SHARE = 0.75

#: A notice's grams begin within this many times the template's length.
STRETCH = 2


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row``, ``key``, ``n_words`` and ``notices`` of every row.

    A notice has its ``label``, its first word's number ``start``, ``exact``,
    and ``score``, the share of the template's grams found in order.  Words are runs of
    ASCII letters (A-Z folded), digits and non-ASCII characters.  NULL counts
    as an empty text; a text without notices has an empty list.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], rows.schema["key"], *T.StructType.fromDDL("n_words long, grams array<long>")])
    grams = rows.mapInArrow(_text_grams, schema).select("row", "key", "n_words", F.posexplode_outer("grams").alias("at", "gram"))

    # The templates are given in code, so this table is small at any size of the corpus.
    held = F.broadcast(_template_grams(docs.sparkSession, templates))
    met = grams.join(held, "gram", "left").withColumn("diagonal", F.col("at") - F.col("place"))
    votes = met.groupBy("row", "key", "n_words", "template", "label", "exact", "size", "diagonal").agg(F.count("*").alias("votes"), _places(templates).alias("places"))

    # Every further step works within a text.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    votes = votes.repartition("row").withColumn("gap", F.col("diagonal") - F.lag("diagonal").over(order))
    new = F.coalesce(F.col("exact") | (F.col("gap") > NEIGHBOURS), F.lit(True)).cast("int")
    notice = votes.withColumn("notice", F.sum(new).over(order)).groupBy("row", "key", "n_words", "template", "label", "exact", "size", "notice")
    notice = notice.agg(
        F.sum("votes").alias("votes"),
        F.max(F.struct("votes", (-F.col("diagonal")).alias("back"))).alias("best"),
        F.collect_list(F.when(~F.col("exact"), F.struct("diagonal", "places"))).alias("hits"),
    )
    share = F.col("votes") / F.col("size")  # NULL for the grams that no template holds
    # Different places are never more than votes, so only notices with enough votes need the look at their places.
    in_order = F.udf(places_in_order, "int", useArrow=True)(F.when(share >= LEAST_SHARE, F.col("hits.diagonal")), "hits.places", "size")
    notice = notice.withColumn("score", F.when(F.col("exact"), share).otherwise(in_order / F.col("size")))
    score = F.col("score")
    verified = F.when(F.col("exact"), score == 1).otherwise(score >= LEAST_SHARE)
    found = F.struct("label", F.greatest(-F.col("best.back"), F.lit(0)).cast("long").alias("start"), "exact", score.alias("score"))
    notices = F.sort_array(F.collect_list(F.when(verified, found)))
    return notice.groupBy("row", "key", "n_words").agg(notices.alias("notices")).withColumnRenamed("key", key)


def _places(templates: tuple[Template, ...]) -> Column:
    """The template places in a group of votes, as bits of as many 64-bit numbers as the longest template needs."""
    longest = max((len(t.words.split()) for t in templates), default=1)
    return F.array(*[F.bit_or(F.expr(f"if(place div 64 = {i}, shiftleft(1L, place % 64), 0L)")) for i in range(-(-longest // 64))])


def places_in_order(diagonals: list[int] | None, places: list[list[int]], size: int) -> int:
    """The most places of a template of ``size`` grams that a text holds in order and close together.

    ``places`` has the bits set that vote for each of ``diagonals``.
    """
    if diagonals is None:
        return 0
    hits = []
    for diagonal, numbers in zip(diagonals, places, strict=True):
        held = [q for q in range(size) if numbers[q // 64] >> q % 64 & 1]
        hits += [(diagonal + q, -q) for q in held]
    if len({q for _, q in hits}) < LEAST_SHARE * size:
        return 0
    # first[q, n] is the latest begin of n places in order of which q is the last.
    none = -STRETCH * size
    first, most = np.full((size, size + 1), none), 0
    for at, back in sorted(hits):
        place = -back
        row = np.full(size + 1, none)
        row[1] = at
        if place:
            row[2:] = first[:place, 1:-1].max(axis=0)
        first[place] = np.maximum(first[place], row)
        most = max(most, int(np.flatnonzero(at - row < STRETCH * size).max()))
    return most


def _template_grams(spark, templates: tuple[Template, ...]) -> DataFrame:
    rows = []
    for number, template in enumerate(templates):
        words = template.words.split()
        if len(words) < GRAM:
            raise ValueError(f"a template needs {GRAM} words: {template.words!r}")
        grams = gram_hashes(word_hashes(pa.array([w.encode() for w in words])), GRAM).view(np.int64).tolist()
        rows += [(gram, number, place, template.label, template.exact, len(grams)) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, place int, label string, exact boolean, size int")


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
        grams = gram_hashes(word_hashes(words.vocabulary)[words.codes], GRAM).view(np.int64)
        # The grams that begin in a text's last words would reach into the next text.
        lengths = np.diff(words.bounds)
        own = np.ones(len(words.codes), bool)
        for k in range(1, GRAM):
            own[words.bounds[1:][lengths >= k] - k] = False
        bounds = np.concatenate([[0], np.cumsum(np.maximum(lengths - GRAM + 1, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(grams[own[: len(grams)]]))
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), part.column("key"), pa.array(lengths.astype(np.int64)), lists], ["row", "key", "n_words", "grams"]
        )
