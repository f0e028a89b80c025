"""File-based sources and sinks: CSV and delimited text, ORC tables, SQL views."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselab.functions.text import try_cast
from pyspark.sql.types import StringType, StructField, StructType

# Tokens read as missing by default, on top of the empty field.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "n/a")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
) -> DataFrame:
    """CSV with a header line, quoted fields and inferred (or declared) types.

    Doubled quotes inside a quoted field are read as one quote, and a quoted
    field that holds a comma stays one value.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    encoding: str = "ISO-8859-1",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Tab- or comma-separated text in a single-byte encoding such as Latin-1."""
    return read_csv(spark, path, schema=schema, sep=sep, encoding=encoding)


def nulls_from_tokens(df: DataFrame, tokens=("Select",), cols=None) -> DataFrame:
    """Turn listed sentinel strings (for example ``Select``) into NULL."""
    targets = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    tokens = list(tokens)
    return df.withColumns(
        {c: F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)) for c in targets}
    )


def read_with_null_tokens(
    spark: SparkSession, path: str, tokens=("Select",), schema=None
) -> DataFrame:
    """Read a CSV where several sentinel tokens mean 'not chosen'.

    The standard tokens (empty, ``NA``, ``NaN`` ...) and the extra ones are
    read as NULL; numeric columns are re-typed after the tokens are removed.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .schema(schema)
        .csv(path)
        if schema is not None
        else spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    )
    cleaned = nulls_from_tokens(raw, tuple(tokens) + DEFAULT_NULL_TOKENS)
    if schema is not None:
        return cleaned
    # Infer numeric columns from the cleaned text: a column is numeric when
    # every non-NULL value casts to double.
    string_cols = [f.name for f in cleaned.schema.fields if f.dataType.simpleString() == "string"]
    if not string_cols:
        return cleaned
    checks = cleaned.agg(
        *[
            F.count_if(F.col(c).isNotNull() & try_cast(F.col(c), "double").isNull()).alias(c)
            for c in string_cols
        ]
    ).first()
    numeric = [c for c in string_cols if checks[c] == 0]
    return cleaned.withColumns({c: try_cast(F.col(c), "double") for c in numeric})


def rename_spaces(df: DataFrame) -> DataFrame:
    """Replace spaces (and other non-word characters) in column names with underscores."""
    mapping = {c: re.sub(r"\W+", "_", c.strip()) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def read_records(
    spark: SparkSession, path: str, schema: StructType, rejected: str = "rejected_record", sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Delimited records in the types of ``schema``, and the whole text of each record that doesn't fit it.

    A record fits when it has as many fields as the schema and each can be read
    in its type; an empty field is NULL.  Otherwise ``rejected`` holds its text
    and all columns are NULL.  Every file starts with a header, which must name
    the schema's columns in order.  Quoted text may hold line breaks, so one task
    reads a whole file: deliver large data as many files.
    """
    options = {
        "sep": sep, "encoding": encoding, "header": True, "enforceSchema": False, "escape": '"', "multiLine": True, "lineSep": "\n",
        # Each record is judged by all its fields, whichever of them are used later.
        "columnPruning": False,
        "columnNameOfCorruptRecord": rejected,
    }
    records = spark.read.options(**options).schema(StructType([*schema, StructField(rejected, StringType())])).csv(path)
    fits = F.col(rejected).isNull()
    return records.select(*[F.when(fits, F.col(f"`{c}`")).alias(c) for c in schema.names], rejected)


def declare_text_table(
    spark: SparkSession, name: str, schema: str, location: str, folder_column: str | None = None, sep: str = ","
) -> None:
    """Bind a typed catalog table to text files with header lines, which stay where they are.

    With ``folder_column``, the files lie in folders named ``<folder_column>=<value>``:
    the value becomes a text column, and a filter on it reads only the folders it
    needs.  Large files are read by several tasks, so no field may hold a line break.
    """
    columns, folders = (f"{schema}, {folder_column} STRING", f"PARTITIONED BY ({folder_column})") if folder_column else (schema, "")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv OPTIONS (header 'true', sep :sep, escape '\"') {folders} LOCATION :location",
        {"sep": sep, "location": location},
    )


def open_text_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows by the files and folders that lie at its location now."""
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def manage_tables(spark: SparkSession, database: str | None = None, drop=()) -> DataFrame:
    """Select a database, drop the listed tables over external files, and list the tables left.

    The files of dropped tables stay.  A table that owns its files is refused,
    as dropping it would delete them.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.catalog.setCurrentDatabase(database)
    for name in filter(spark.catalog.tableExists, drop):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} owns its files; only tables over external files are dropped")
        spark.sql(f"DROP TABLE {name}")
    return spark.sql("SHOW TABLES")


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered as temporary views by name."""
    for view, frame in frames.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(query)


def write_partitioned_orc(
    df: DataFrame,
    path: str,
    partitions=("month", "day"),
    compression: str = "snappy",
) -> None:
    """Write Snappy ORC partitioned by ``partitions``, replacing only touched partitions.

    Rows are first gathered by the partition columns, so that small partitions
    get one file; adaptive execution splits large ones over several writers by
    their size.  Partitions that this write does not produce survive
    (dynamic partition overwrite), and a rerun replaces each partition it
    writes as a whole, so a retried write leaves no duplicates.
    """
    parts = list(partitions)
    (
        df.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*parts)
        .orc(path)
    )


def scan_partitions(spark: SparkSession, path: str, where: Column | str | None = None) -> DataFrame:
    """Read a partitioned ORC table, pruning partitions with ``where``."""
    df = spark.read.orc(path)
    return df.where(where) if where is not None else df


def write_predictions(df: DataFrame, path: str, id_col: str = "ImageId", label_col: str = "Label") -> None:
    """Write a CSV of identifier and predicted label, with a header line."""
    df.select(id_col, label_col).write.mode("overwrite").option("header", True).csv(path)


def all_of(conditions) -> Column:
    """AND of several conditions (SQL three-valued logic)."""
    return reduce(lambda a, b: a & b, conditions)
