"""Column expressions built from Spark's own functions (no Python UDFs)."""

from caselab.functions.text import (
    fold_case,
    strip_non_ascii,
    normalise_key,
    first_token,
    replace_text,
    to_number,
    contains_flag,
    map_values,
)
from caselab.functions.time import (
    clock_hour,
    to_timestamp_dayfirst,
    month_year_to_date,
    date_parts,
    seconds_between,
    rate_per_hour,
    time_slot,
    hour_bin,
    season,
)
from caselab.functions.bands import bucketize, stat_bands, argmax_column, inactivity_label

__all__ = [
    "fold_case",
    "strip_non_ascii",
    "normalise_key",
    "first_token",
    "replace_text",
    "to_number",
    "contains_flag",
    "map_values",
    "clock_hour",
    "to_timestamp_dayfirst",
    "month_year_to_date",
    "date_parts",
    "seconds_between",
    "rate_per_hour",
    "time_slot",
    "hour_bin",
    "season",
    "bucketize",
    "stat_bands",
    "argmax_column",
    "inactivity_label",
]
