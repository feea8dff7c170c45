"""Streaming jobs run over the landed tables until all available data is processed.

Each run uses a new folder under the shared folder for its output and its
query checkpoint; starting a job again with the same ``out_dir`` resumes
from the checkpoint and processes only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import new_run_dir
from kerbside.sources.tables import TableSet
from kerbside.streaming.admission import run_admission_stream
from kerbside.streaming.common import landed_source
from kerbside.streaming.daily_totals import run_daily_totals_stream
from kerbside.streaming.settlements import run_settlement_analytics_stream
from kerbside.streaming.slot_state import run_floor_occupancy_stream, run_slot_state_stream


def slot_state_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return run_slot_state_stream(spark, landed_source(root, "slot_events"), t.parking_slots,
                                 out_dir or new_run_dir(spark, "slot-state-stream"))


def floor_occupancy_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return run_floor_occupancy_stream(spark, landed_source(root, "slot_events"), t.parking_slots,
                                      out_dir or new_run_dir(spark, "floor-stream"))


def daily_totals_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                        generated_at=None) -> DataFrame:
    t = TableSet(spark, root)
    if generated_at is None:
        generated_at = t.parking_records.agg(F.max("entry_time")).first()[0]
    return run_daily_totals_stream(spark, landed_source(root, "parking_records"),
                                   landed_source(root, "payments"), t.analytics,
                                   out_dir or new_run_dir(spark, "daily-totals-stream"), generated_at)


def reservation_admission_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return run_admission_stream(spark, landed_source(root, "api_requests"), t.reservations,
                                out_dir or new_run_dir(spark, "admission-stream"))


def settlement_analytics_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                                generated_at=None) -> DataFrame:
    """The analytics table, kept current for every date on which a payment was settled."""
    t = TableSet(spark, root)
    if generated_at is None:
        generated_at = t.parking_records.agg(F.max("entry_time")).first()[0]
    return run_settlement_analytics_stream(spark, landed_source(root, "api_requests"), t.payments, t.parking_records,
                                           t.analytics, out_dir or new_run_dir(spark, "settlement-stream"), generated_at)
