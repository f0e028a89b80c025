"""Readers and writers for the library's inputs and outputs."""

from caselab.sources.tables import read_table
from caselab.sources.files import (
    read_csv,
    read_delimited,
    read_with_null_tokens,
    read_records,
    declare_text_table,
    open_text_table,
    manage_tables,
    sql_over_views,
    write_partitioned_orc,
    scan_partitions,
    write_predictions,
)

__all__ = [
    "read_table",
    "read_csv",
    "read_delimited",
    "read_with_null_tokens",
    "read_records",
    "declare_text_table",
    "open_text_table",
    "manage_tables",
    "sql_over_views",
    "write_partitioned_orc",
    "scan_partitions",
    "write_predictions",
]
