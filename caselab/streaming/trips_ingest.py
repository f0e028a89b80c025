"""Continuous trip load: valid rows into the partitioned clean table, the rest to quarantine.

Two file-sink streams read the same landing files.  File sinks commit each
micro-batch through their own metadata log, and each stream keeps its
offsets in its checkpoint, so a restart after a stop neither loses nor
repeats any file's rows, and readers only see committed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselab.operators.profile import all_rules
from caselab.plans.trips import TRIP_SCHEMA, read_clean, trip_rules, with_partitions
from caselab.session import output_path
from caselab.streaming.common import file_stream_path


def failed_rule_names(rules: dict[str, Column]) -> Column:
    """Names of the rules a row fails or cannot be judged on (NULL input)."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
    )


def split_trips(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (with month and day) and quarantined rows (with failed rule names)."""
    rules = trip_rules()
    verdict = all_rules(rules)
    clean = with_partitions(stream.where(verdict))
    quarantined = stream.where(~F.coalesce(verdict, F.lit(False))).withColumn("failed_rules", failed_rule_names(rules))
    return clean, quarantined


def ingest_trip_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start (and with ``available_now`` run to completion) the two ingest streams."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(file_stream_path(source))
    clean, quarantined = split_trips(stream)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q_clean = (
        clean.writeStream.format("orc")
        .option("compression", "snappy")
        .partitionBy("month", "day")
        .option("checkpointLocation", f"{checkpoint_path}/clean")
        .trigger(**trigger)
        .start(table_path)
    )
    q_bad = (
        quarantined.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    if available_now:
        q_clean.awaitTermination()
        q_bad.awaitTermination()
    return q_clean, q_bad


def trips_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the trip table's files into a clean ORC table; return the clean table."""
    root = output_path(spark, "trips_stream_ingest", out_dir)
    ingest_trip_stream(
        spark, f"{base_dir.rstrip('/')}/trips.parquet", f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoints"
    )
    return read_clean(spark, f"{root}/clean")
