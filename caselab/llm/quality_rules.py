"""Quality rules as a ledger: every rule is evaluated once, and policies are applied to the stored outcomes.

``build_ledger`` adds the measurements of each text and a bitmask of the rules
it fails.  A policy is a named, versioned choice of rules.  Applying it, or
asking what each of its rules does, only needs the bits.  Everything is built
from Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A row fails where ``fails`` holds over the measurements; ``bit`` never changes its meaning."""

    bit: int
    name: str
    fails: str


class Policy(NamedTuple):
    """The rules that a version of the policy enforces, by name."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule(0, "few_words", "n_words < 10"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > 3 * n_words"),
    Rule(3, "duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "long_words", "word_chars > 20 * n_words"),
    Rule(5, "capitals", "2 * n_capitals > word_chars"),
)

#: The rules that reject a text whatever the policy.
BASE = Policy("base", ("few_words", "repeated_words"))
POLICY = Policy("1", tuple(r.name for r in RULES))

#: White space is ``[\x20\x09-\x0D]``; a word is a run of anything else.
_WORDS = r"array_remove(split({text}, '[\\x20\\x09-\\x0D]+'), '')"
_LINES = r"filter(split({text}, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"

#: Hashes of all windows of five words, at the places where they begin.
_WINDOWS = """
transform(array(transform(_words, w -> xxhash64(w))), h ->
  if(size(h) < 5, array(), transform(sequence(0, size(h) - 5), i -> xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4]))))[0]
"""

#: Words inside windows that occur twice or more: equal windows meet when sorted, and their places, in order, are merged.
_REPEATED = """
if(size(array_distinct(_windows)) = size(_windows), 0,
  aggregate(
    sort_array(transform(
      transform(array(sort_array(transform(_windows, (h, i) -> struct(h, i)))), s ->
        filter(s, (x, k) -> coalesce(get(s, k - 1).h = x.h, false) or coalesce(get(s, k + 1).h = x.h, false)))[0],
      x -> x.i)),
    struct(0 as n, 0 as reached),
    (a, i) -> struct(a.n + i + 5 - greatest(i, a.reached) as n, i + 5 as reached),
    a -> a.n))
"""


def build_ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs``, a struct ``measured`` and the bitmask ``failed`` of the rules that each row fails.

    A NULL text measures as an empty one.  Existing columns ``measured`` and
    ``failed`` are replaced.
    """
    held = [F.col(f"`{c}`").alias(f"d{i}") for i, c in enumerate(docs.columns)]
    given = docs.select(*held, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"))
    split = given.withColumns({"_words": F.expr(_WORDS.format(text="_text")), "_lines": F.expr(_LINES.format(text="_text"))})
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("_text", F.lit("[A-Z]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.expr(_REPEATED),
    }
    measured = F.struct(*[m.cast("long").alias(n) for n, m in measures.items()])
    ledger = split.withColumn("_windows", F.expr(_WINDOWS)).withColumn("_measured", measured)
    ledger = ledger.select(*(f"d{i}" for i in range(len(docs.columns))), "_measured", "_measured.*")
    bits = sum((F.expr(r.fails).cast("long") * (1 << r.bit) for r in rules), F.lit(0).cast("long"))
    names = {c: f"d{i}" for i, c in enumerate(docs.columns) if c not in ("measured", "failed")}
    return ledger.select(*[F.col(d).alias(c) for c, d in names.items()], F.col("_measured").alias("measured"), bits.alias("failed"))


def mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of a policy's rules; an unknown rule name is an error."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in policy.rules)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablate(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of the policy: rows that fail it, and rows that only it rejects.

    The ledger is first counted by bitmask, of which there are few.
    """
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    chosen = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules if r.name in policy.rules]
    each = masks.select("failed", "count", F.explode(F.array(*chosen)).alias("r"))
    hit = F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0))
    alone = F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0))
    return each.groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule")).agg(
        hit.alias("failed"), alone.alias("rejected_alone")
    )
