"""Find secrets: fixed patterns, and values beside a credential word that would be costly to guess."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselab.llm.tokenizers import word_ranks


class Span(NamedTuple):
    """A secret in code points, ``end`` exclusive."""

    start: int
    kind: str
    end: int


#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "password")

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = re.compile(rf"(password|passwd|secret|token|api_?key){_VALUE}", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Further words that introduce a credential.
CONTEXT = re.compile(
    r"(?<![A-Za-z0-9])(?:password|passphrase|passwd|passcode|pwd|pass|secret|token|credentials?|api[_-]?key|access[_-]?key|private[_-]?key"
    r"|authorization|auth|bearer)",
    re.IGNORECASE | re.ASCII,
)

#: What leads from such a word to its value, and the value's first characters.  It counts if it is hard to guess.
VALUE = re.compile(
    r"""(["'`]?(?:\x20+is\b)?\x20*[:=]?\x20*["'`]?)(?:(?<=[:=\x20"'`])(?:basic|bearer)\x20+)?+([^\s"'`]{6})""", re.IGNORECASE | re.ASCII
)

#: Text that must occur, in lower case, before either of the two slow patterns can match.
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer")

#: Guesses, as a power of ten, from which a value beside a credential word counts as a secret.
HARD_TO_GUESS = 10.0

#: Frequent parts of passwords, the most frequent first: a word costs as many guesses as its rank.
COMMON = (
    "password 123456 qwerty admin welcome letmein login secret master dragon monkey sunshine princess shadow "
    "football baseball iloveyou abc test guest root user default changeme hello freedom whatever trustno1 "
    "summer winter spring autumn love money pass token key example sample server database system company office"
).split()

#: Rows of a keyboard, along which a walk costs little.
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

_SPANS = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("kind", T.StringType()).add("end", T.IntegerType()))
_BREAK = re.compile(r"""[\s"'`]""", re.ASCII)
_LETTERS = re.compile(r"[A-Za-z]+")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_AMOUNT = re.compile(r"\d{1,3}(?:,\d{3})+(?:\.\d+)?(?!\d)", re.ASCII)
_STEPS = {(a, b) for row in KEYBOARD for a, b in zip(row, row[1:], strict=False)}
_STEPS |= {(b, a) for a, b in _STEPS}
_RANKS = {w: r for r, w in enumerate(COMMON, 1)}
_LONGEST = max(map(len, COMMON))


def guess_cost(value: str, words: Mapping[str, int] = MappingProxyType({})) -> float:
    """Guesses needed for ``value``, as a power of ten, when it is cut in the way that costs least.

    A span is a common word (its rank), a whole run of letters that ``words``
    holds in lower case (its rank there), a date (days in two centuries), an
    amount with separators (its digits), a repeat or a keyboard walk (first character, length), or single characters
    tried out from an alphabet of the value's size.  ``best[i]`` is the least
    cost of the first i characters, so time grows with the value's length.
    """
    low = value.lower()
    kinds = (str.islower, 26), (str.isupper, 26), (str.isdigit, 10), (lambda c: not c.isalnum(), 33)
    single = math.log10(sum(size for holds, size in kinds if any(map(holds, value))) or 10)
    best, walk, repeat = [0.0], 0, 0
    numbers: dict[int, list[tuple[int, float]]] = {}
    for begin in range(len(value)):
        if value[begin].isdigit() and (m := _DATE.match(value, begin)):
            numbers.setdefault(m.end(), []).append((begin, math.log10(366 * 200)))
        if value[begin].isdigit() and (m := _AMOUNT.match(value, begin)):
            numbers.setdefault(m.end(), []).append((begin, float(sum(map(str.isdigit, m[0])))))
    runs = {m.end(): m.start() for m in _LETTERS.finditer(value)} if words else {}
    for end in range(1, len(value) + 1):
        costs = [best[-1] + single]
        for size in range(2, min(end, _LONGEST) + 1):
            if rank := _RANKS.get(low[end - size : end]):
                shifted = value[end - size : end] != low[end - size : end]
                costs.append(best[end - size] + math.log10(rank * (1 + shifted) + 1))
        if end in runs and (rank := words.get(low[runs[end] : end])):
            costs.append(best[runs[end]] + math.log10(rank + 1))
        costs += [best[begin] + cost for begin, cost in numbers.get(end, ())]
        if end > 1:
            walk = walk + 1 if (low[end - 2], low[end - 1]) in _STEPS else 0
            repeat = repeat + 1 if low[end - 2] == low[end - 1] else 0
            for run in (walk, repeat):
                if run >= 2:
                    costs.append(best[end - 1 - run] + single + math.log10(2 * run))
        best.append(min(costs))
    return best[-1]


def _passwords(text: str, hard: float, words: Mapping[str, int]) -> Iterator[Span]:
    """Values beside credential words that are hard to guess and no prose.

    Names such as "module2" are made of ordinary ``words`` too, and cheap to
    guess.  A value without digits counts only if ':', '=', "is" or a quote
    introduced it, and if its letters have case: scripts without case often
    have no spaces either, and whole sentences would look like one value.

    Every word is tried, also one inside another's value, which then ends where
    the inner secret begins.  Going from the last word to the first, each
    character is read once for all values that share it.
    """
    begin, end, digits, cased = len(text), -1, False, True
    for word in reversed([m.end() for m in CONTEXT.finditer(text)]):
        if not (m := VALUE.match(text, word)):
            continue
        start = m.start(2)
        stop = _BREAK.search(text, start, begin)
        if stop or end < 0:
            part = text[start : stop.start() if stop else begin].rstrip(".,;:!?)")
            end, digits, cased = start + len(part), False, True
        else:
            part = text[start:begin]
        begin = start
        digits = digits or any(map(str.isdigit, part))
        cased = cased and all(c.lower() != c.upper() for c in part if c.isalpha())
        if CONTEXT.fullmatch(text, start, end) or not (digits or (m[1].strip() and cased)):
            continue
        if guess_cost(text[start:end], words) >= hard:
            yield Span(start, "password", end)
            end, digits, cased = start, False, True


def find_spans(text: str, hard: float = HARD_TO_GUESS, words: Mapping[str, int] = MappingProxyType({})) -> list[Span]:
    """All spans of a text, by start and then by kind as listed.  None of the fixed ones depends on the guess cost.

    ``words`` ranks ordinary words, which are easy to guess: "the token is invalid" holds no secret.
    """
    found = [Span(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        found += [Span(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += _passwords(text, hard, words)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each secret replaced by its kind in brackets; overlapping spans count as the first."""
    out, at = [], 0
    for span in spans:
        if span.end > at:
            if span.start >= at:
                out += [text[at : span.start], f"[{span.kind}]"]
            at = span.end
    return "".join([*out, text[at:]])


def scan(
    docs: DataFrame, text: str = "text", spans: str = "secrets", redacted: str | None = None, vocabulary: str | None = None
) -> DataFrame:
    """Add the column ``spans`` (start, kind, end) and, if named, one with the redacted text.

    A NULL text has no spans and stays NULL.  Columns of the same names are
    replaced; ``redacted`` may name the text column itself.  ``vocabulary`` is
    the rank file of a byte-level BPE, whose whole words count as ordinary ones.
    """
    added = [spans, *([redacted] if redacted else [])]
    held = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added or c == text])
    kept = [c for c in held.columns if c not in added]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    schema = T.StructType([f for f in held.schema.fields if f.name in kept]).add(spans, _SPANS)
    schema = schema.add(redacted, "string") if redacted else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ranks(vocabulary) if vocabulary else {}
        for batch in batches:
            texts = batch.column(text).to_pylist()
            found = [find_spans(t or "", words=words) for t in texts]
            columns = [batch.column(c) for c in kept] + [pa.array([[s._asdict() for s in x] for x in found], kind)]
            if redacted:
                columns.append(pa.array([redact(t, s) if s else t for t, s in zip(texts, found, strict=True)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return held.mapInArrow(run, schema)
