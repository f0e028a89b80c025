"""Streaming jobs: final results equal the batch results, restarts add nothing."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from caselab.plans import trips as T
from caselab.plans.tickets import tickets
from caselab.streaming.ticket_counts import count_ticket_stream, read_counts
from caselab.streaming.trips_ingest import ingest_trip_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_trip_ingest_matches_batch_and_restarts_cleanly(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    raw = T.trips(spark, odd)
    # Deliver the table as two files, the second arriving after a restart.
    first, second = raw.where(F.month("tpep_pickup_datetime") <= 11), raw.where(
        ~(F.month("tpep_pickup_datetime") <= 11) | F.col("tpep_pickup_datetime").isNull()
    )
    first.coalesce(1).write.parquet(f"{work}/a")
    second.coalesce(1).write.parquet(f"{work}/b")
    import glob, os

    os.makedirs(landing)
    shutil.copy(glob.glob(f"{work}/a/*.parquet")[0], f"{landing}/part-a.parquet")
    paths = (f"{work}/clean", f"{work}/quarantine", f"{work}/ck")
    ingest_trip_stream(spark, landing, *paths)
    shutil.copy(glob.glob(f"{work}/b/*.parquet")[0], f"{landing}/part-b.parquet")
    ingest_trip_stream(spark, landing, *paths)
    ingest_trip_stream(spark, landing, *paths)  # nothing new: adds nothing
    clean = T.read_clean(spark, paths[0])
    expected = T.with_partitions(T.valid_trips(raw))
    assert _rows(clean) == _rows(expected)
    bad = spark.read.parquet(paths[1])
    assert clean.count() + bad.count() == raw.count()
    assert bad.where(F.size("failed_rules") == 0).count() == 0


def test_ticket_counts_stream_equals_batch_and_dedupes(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    t = tickets(spark, sf001)
    t.write.parquet(f"{landing}/one")
    # The same tickets delivered again must not be counted twice.
    t.where(F.col("Summons_Number") % 7 == 0).write.parquet(f"{landing}/two")
    count_ticket_stream(spark, f"{landing}/*", f"{work}/counts", f"{work}/ck", max_files_per_trigger=2)
    got = read_counts(spark, f"{work}/counts")
    batch = t.groupBy(F.col("Issue_Date").alias("issue_date"), F.col("Violation_Code").alias("violation_code")).agg(
        F.count(F.lit(1)).alias("n_tickets")
    )
    assert _rows(got) == _rows(batch)
