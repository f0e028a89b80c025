"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, to: str) -> Column:
    """Cast to ``to``, giving NULL instead of an error for values that do not convert."""
    return _col(c).try_cast(to)


def fold_case(df: DataFrame, case: str = "upper", cols=None, trim: bool = False) -> DataFrame:
    """Upper- or lower-case every string column (or the listed ones) in one projection."""
    fn = F.upper if case == "upper" else F.lower
    targets = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]

    def conv(c):
        v = fn(F.col(c))
        return F.trim(v) if trim else v

    return df.withColumns({c: conv(c) for c in targets})


def strip_non_ascii(c) -> Column:
    """Delete every non-ASCII character (no transliteration)."""
    return F.regexp_replace(_col(c), NON_ASCII, "")


def normalise_key(c) -> Column:
    """Join key: non-ASCII characters deleted, then lower-cased; no trimming."""
    return F.lower(strip_non_ascii(c))


def first_token(c, sep: str | None = None) -> Column:
    """Text before the first ``sep`` (literal, not a regex), or the first word.

    With ``sep`` the whole text is returned when it holds no separator; without
    it the first run of non-space characters is returned.
    """
    if sep is not None:
        return F.substring_index(_col(c), sep, 1)
    return F.nullif(F.regexp_extract(_col(c), r"\S+", 0), F.lit(""))


def replace_text(c, old: str, new: str, regex: bool = False) -> Column:
    """Replace every occurrence of ``old`` (a literal, or a Java regex when ``regex``)."""
    if regex:
        return F.regexp_replace(_col(c), old, new)
    return F.replace(_col(c), F.lit(old), F.lit(new))


def to_number(c, strip=("%",)) -> Column:
    """Remove the listed tokens and surrounding space, then cast to double (NULL if invalid)."""
    v = _col(c)
    for token in strip:
        v = F.replace(v, F.lit(token), F.lit(""))
    return try_cast(F.trim(v), "double")


def contains_flag(c, pattern: str) -> Column:
    """1 when the text matches the Java regex ``pattern`` anywhere, else 0 (NULL stays NULL)."""
    return _col(c).rlike(pattern).cast("int")


def map_values(c, mapping: dict) -> Column:
    """Look values up in ``mapping``; values not listed become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
