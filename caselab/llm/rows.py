"""Tell rows apart in a way that stays, and pick rows by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def place_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, read from Parquet files, with each row's file (hashed) and place in it, and the name of that column.

    Nothing is written, and every read gives the same places, however files are
    split among tasks.
    """
    name = _free_name(docs)
    return docs.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))), name


def number_rows(docs: DataFrame, path: str) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own in each row, and the name of that column.

    The numbered rows are written to ``path``, a new folder that all executors
    see.  Numbering the rows anew at each read would not do: numbers depend on
    how files are split among tasks, and that changes with the cluster.
    """
    name = _free_name(docs)
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), name


def _free_name(docs: DataFrame) -> str:
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def pick_rows(numbered: DataFrame, name: str, rows: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose value in column ``name`` is in ``rows.row``, without that column."""
    return numbered.join(rows.select(F.col("row").alias(name)).hint("shuffle_hash"), name, "left_semi").drop(name)
