"""Session-level helpers: where shared scratch data goes, and scalar fetches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the folder for written tables that all executors share.

    It is the one that the session names in ``spark.checkpoint.dir`` (or the
    one set with ``SparkContext.setCheckpointDir``), and otherwise the
    session's warehouse folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (found or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes its table: ``out_dir/name``, or a new folder of its own when none is given."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return f"{shared_dir(spark)}/caselab/{name}/{uuid.uuid4().hex}"


def scalars(df: DataFrame) -> dict:
    """Fetch the single row of a bounded statistics frame as a dict."""
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one statistics row, got {len(rows)}")
    return rows[0].asDict()


_FITTED: dict = {}


def fitted(inputs: DataFrame, analysis: str, build):
    """Fit an analysis once for the files that ``inputs`` reads as they are now.

    Analyses of the same input share the fitted state.  Once a file changes,
    the next call fits anew and the earlier state is dropped.
    """
    files = inputs.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    key = (inputs.sparkSession.sparkContext.applicationId, tuple(inputs.inputFiles()[:1]), tuple(state))
    if _FITTED.get(analysis, (None,))[0] != key:
        _FITTED[analysis] = (key, build())
    return _FITTED[analysis][1]


def forget_fitted() -> None:
    """Drop all fitted state, so that every analysis fits anew."""
    _FITTED.clear()
