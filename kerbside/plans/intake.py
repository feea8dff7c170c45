"""Intake jobs for the landed tables and the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import new_run_dir
from kerbside.sources import intake as I
from kerbside.sources.tables import read_table


def snapshot_intake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a dated, cleaned snapshot of all twelve tables; return read and distinct counts.

    The snapshot is dated by the latest API request time in the log.
    """
    last = read_table(spark, root, "api_requests").agg(F.max("event_time")).first()[0]
    label = last.date().isoformat() if last is not None else "empty"
    folder = f"{(out_dir or new_run_dir(spark, 'snapshot')).rstrip('/')}/snapshot={label}"
    return I.snapshot_intake(spark, root, folder)


def request_log_intake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Route the request log by kind; rerunning with the same ``out_dir`` resumes."""
    return I.request_log_intake(spark, root, out_dir or new_run_dir(spark, "request-log"))
