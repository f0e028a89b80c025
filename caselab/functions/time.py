"""Date, time and clock expressions.

Everything here works on wall-clock values (``timestamp_ntz`` and ``date``),
so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, as used in 'Dec-11' style text.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# Day-first timestamp layouts: 'd/M/yyyy H:mm' (e.g. 11/7/2016 9:05) and
# 'dd-MM-yyyy HH:mm:ss' (e.g. 13-07-2016 08:33:16).  Each is a regex whose
# groups are day, month, year, hour, minute and optionally second.
DAYFIRST_LAYOUTS = [
    r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z",
    r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})\z",
]

# Named hour-of-day slots of the ride analysis; a slot may wrap midnight.
RIDE_SLOTS = [
    ("Midnight", [1, 2, 3, 4]),
    ("Morning Peak Hour", [5, 6, 7, 8, 9, 10]),
    ("Noon", [11, 12, 13, 14]),
    ("Afternoon", [15, 16, 17]),
    ("Evening Rush", [18, 19, 20, 21]),
    ("Night", [22, 23, 0]),
]

# Meteorological seasons by month number.
SEASONS = [
    ("WINTER", [12, 1, 2]),
    ("SPRING", [3, 4, 5]),
    ("SUMMER", [6, 7, 8]),
    ("FALL", [9, 10, 11]),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(c) -> Column:
    """24-hour value of an ``HHMM`` + ``A``/``P`` clock string such as ``0143A``.

    The text must be exactly two hour digits 00-12, two minute digits and an
    upper-case ``A`` or ``P``.  AM with 00 or 12 is hour 0, PM with 00 or 12 is
    hour 12, other PM hours add 12.  Anything else gives NULL.
    """
    v = _col(c)
    ok = v.rlike(r"^(0[0-9]|1[0-2])[0-9]{2}[AP]\z")
    hh = F.substring(v, 1, 2).cast("int")
    pm = F.when(F.substring(v, 5, 1) == "P", F.lit(12)).otherwise(F.lit(0))
    # 12 AM and 00 AM are hour 0; 12 PM and 00 PM are hour 12.
    return F.when(ok, F.pmod(hh, F.lit(12)) + pm).cast("int")


def to_timestamp_dayfirst(c, layouts=None) -> Column:
    """Parse day-first text into ``timestamp_ntz``; the first layout that fits wins.

    Text that fits no layout, or names an impossible date, gives NULL.
    """
    v = _col(c)
    parsed = []
    for pattern in layouts or DAYFIRST_LAYOUTS:
        def g(i):
            return F.regexp_extract(v, pattern, i).cast("int")

        has_seconds = pattern.count("(") >= 6
        secs = g(6).cast("decimal(16,6)") if has_seconds else F.lit(0).cast("decimal(16,6)")
        ts = F.try_make_timestamp_ntz(g(3), g(2), g(1), g(4), g(5), secs)
        parsed.append(F.when(v.rlike(pattern), ts))
    return F.coalesce(*parsed)


def month_year_to_date(c, pivot: int = 69) -> Column:
    """'Dec-11' style text to the first day of that month.

    Two-digit years from ``pivot`` to 99 are 19xx, the rest 20xx.  Month names
    are matched without regard to case; bad text gives NULL.
    """
    v = F.trim(_col(c))
    pattern = r"^([A-Za-z]{3})-(\d{2})$"
    ok = v.rlike(pattern)
    mon = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(F.regexp_extract(v, pattern, 1)))
    yy = F.regexp_extract(v, pattern, 2).cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    return F.when(ok & (mon > 0), F.make_date(year, mon.cast("int"), F.lit(1)))


def date_parts(ts, parts=("year", "month", "day", "date", "hour", "weekday")) -> dict:
    """Calendar fields of a timestamp as a dict of name -> Column."""
    t = _col(ts)
    fns = {
        "year": lambda: F.year(t),
        "month": lambda: F.month(t),
        "day": lambda: F.dayofmonth(t),
        "date": lambda: F.to_date(t),
        "hour": lambda: F.hour(t),
        "weekday": lambda: F.date_format(t, "EEEE"),
    }
    return {p: fns[p]() for p in parts}


def seconds_between(start, end) -> Column:
    """Exact duration ``end - start`` in seconds (double), time-zone free."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def rate_per_hour(amount, start, end) -> Column:
    """``amount`` per hour of ``end - start``; a zero or unknown duration gives NULL."""
    hours = seconds_between(start, end) / F.lit(3600.0)
    return F.try_divide(_col(amount).cast("double"), F.nullif(hours, F.lit(0.0)))


def time_slot(hour, slots=None) -> Column:
    """Label an hour of day with a named slot; NULL when the hour is NULL or unlisted."""
    h = _col(hour)
    expr = None
    for label, hours in slots or RIDE_SLOTS:
        cond = h.isin(*hours)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def hour_bin(hour, width: int = 4) -> Column:
    """Equal bins of the day labelled ``lo_hi`` (hours inclusive), e.g. ``4_7``."""
    h = _col(hour)
    lo = (F.floor(h / width) * width).cast("int")
    return F.when(
        h.between(0, 23), F.concat(lo.cast("string"), F.lit("_"), (lo + width - 1).cast("string"))
    )


def season(date) -> Column:
    """Season name from the month of a date (Dec-Feb WINTER ... Sep-Nov FALL)."""
    m = F.month(_col(date))
    expr = None
    for label, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
