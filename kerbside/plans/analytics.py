"""Daily report jobs that upsert into the analytics table.

``as_of`` is the report's generation time. When not given, it is the latest
session entry time in the data, so that rerunning the job over the same
tables reproduces the same snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import analytics as A
from kerbside.operators.common import is_status
from kerbside.session import new_run_dir
from kerbside.sources.sinks import write_table
from kerbside.sources.tables import TableSet


def _as_of(t: TableSet, as_of):
    if as_of is not None:
        return as_of
    return t.parking_records.agg(F.max("entry_time")).first()[0]


def daily_analytics_refresh(spark: SparkSession, root: str, as_of=None,
                            out_dir: str | None = None) -> DataFrame:
    """Recompute every active date, upsert, and write a new analytics snapshot."""
    t = TableSet(spark, root)
    merged = A.refresh_analytics(t.analytics, t.records, t.paid_payments, t.parking_slots,
                                 t.vehicles, _as_of(t, as_of))
    return write_table(merged, out_dir or new_run_dir(spark, "analytics-refresh"))


def _during(column: str, first: dt.date | None, last: dt.date | None) -> Column:
    """``column`` lies in the period, in a form that reaches the scan."""
    inside = F.lit(True)
    if first is not None:
        inside &= F.col(column) >= F.lit(first).cast("timestamp_ntz")
    if last is not None:
        inside &= F.col(column) < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
    return inside


def daily_report_calendar(spark: SparkSession, root: str, first_date: dt.date | None = None,
                          last_date: dt.date | None = None) -> DataFrame:
    """The daily report for every date of a period, idle days included; by default from the first activity to the last."""
    t = TableSet(spark, root)
    sessions = t.distinct_where("parking_records", _during("entry_time", first_date, last_date))
    payments = t.distinct_where("payments", is_status("status", "Paid") & _during("payment_time", first_date, last_date))
    return A.daily_report_calendar(sessions, payments, t.parking_slots, t.vehicles, first_date, last_date)


def analytics_partial_upsert(spark: SparkSession, root: str, as_of=None,
                             out_dir: str | None = None) -> DataFrame:
    """Upsert entry counts and Paid revenue only, and write a new snapshot."""
    t = TableSet(spark, root)
    merged = A.partial_upsert_analytics(t.analytics, t.records, t.paid_payments,
                                        _as_of(t, as_of))
    return write_table(merged, out_dir or new_run_dir(spark, "analytics-partial"))
