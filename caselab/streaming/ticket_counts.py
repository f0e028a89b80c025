"""Running ticket counts per issue date and violation code over arriving ticket files.

Tickets delivered more than once count once (streaming de-duplication on
the summons number, with no watermark, so late tickets of any date still
count).  The stateful count runs in update mode and every micro-batch is
merged into the counts table by key: the new version keeps the old rows of
untouched keys and takes the new totals of updated keys.  Because the
batch carries absolute totals, replaying a batch after a restart writes the
same version again.

On a cluster the de-duplication state grows with the number of distinct
summons numbers; run it with the RocksDB state store provider.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselab.plans.tickets import TICKET_SCHEMA
from caselab.session import output_path
from caselab.streaming.common import file_stream_path

KEYS = ["issue_date", "violation_code"]


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of a merged counts table; empty before the first one."""
    try:
        newest = spark.read.text(f"{table_path}/versions").agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "issue_date date, violation_code int, n_tickets bigint")
    return spark.read.parquet(f"{table_path}/{newest}")


def merge_into(table_path: str):
    """A ``foreachBatch`` function that merges a batch of totals into the table by key.

    Every attempt writes a new folder and then adds its name to ``versions``,
    so a failed or repeated attempt never touches what is there already.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_counts(spark, table_path)
        version = f"v{batch_id:012d}-{time.time_ns():020d}"
        merged = current.join(batch.select(*KEYS), KEYS, "left_anti").unionByName(batch.select(*KEYS, "n_tickets"))
        merged.write.parquet(f"{table_path}/{version}")
        spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(f"{table_path}/versions")

    return merge


def count_ticket_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start (and with ``available_now`` run to completion) the running count stream."""
    reader = spark.readStream.schema(TICKET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(file_stream_path(source))
    counts = (
        stream.dropDuplicates(["Summons_Number"])
        .groupBy(F.col("Issue_Date").alias("issue_date"), F.col("Violation_Code").alias("violation_code"))
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge_into(table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    if available_now:
        query.awaitTermination()
    return query


def ticket_code_stream_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ticket table's files into the merged counts table; return the counts."""
    root = output_path(spark, "ticket_code_stream_counts", out_dir)
    count_ticket_stream(spark, f"{base_dir.rstrip('/')}/tickets.parquet", f"{root}/counts", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/counts")
