"""Enforcement report jobs.

``as_of`` defaults to the latest session entry time in the data, the moment
the tables describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import enforcement as E
from kerbside.sources.tables import TableSet

OVERSTAY_HOURS = 24


def _as_of(t: TableSet, as_of):
    return as_of if as_of is not None else t.parking_records.agg(F.max("entry_time")).first()[0]


def overstay_candidates(spark: SparkSession, root: str, as_of=None, max_hours: int = OVERSTAY_HOURS) -> DataFrame:
    """Open sessions that entered more than ``max_hours`` before ``as_of``."""
    t = TableSet(spark, root)
    return E.overstay_candidates(t.open_records, t.vehicles, t.parking_slots, _as_of(t, as_of), max_hours)


def reservation_no_shows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Active bookings that ended by ``as_of`` with no entry of the booked vehicle on the booked slot."""
    t = TableSet(spark, root)
    return E.reservation_no_shows(t.reservations, t.parking_records, _as_of(t, as_of))


def unpaid_closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Closed sessions with a stored fee above zero and no Paid payment carrying them."""
    t = TableSet(spark, root)
    return E.unpaid_closed_sessions(t.closed_records, t.paid_payments)


def stored_fee_audit(spark: SparkSession, root: str) -> DataFrame:
    """Closed sessions whose stored fee differs from the flat charge under the current rate card."""
    t = TableSet(spark, root)
    return E.stored_fee_audit(t.closed_records, t.vehicles, t.rates)
