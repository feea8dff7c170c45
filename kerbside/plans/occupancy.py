"""Slot state, allocation, booking conflicts and occupancy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import intervals as IV
from kerbside.operators import slots as SL
from kerbside.sources.tables import TableSet


def slot_state(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every slot's status as of a time (all events when ``as_of`` is None)."""
    t = TableSet(spark, root)
    return SL.slot_state(t.parking_slots, t.slot_events, as_of)


def allocate_slots(spark: SparkSession, root: str) -> DataFrame:
    """The k-th entry request without a slot gets the k-th lowest Available slot id."""
    t = TableSet(spark, root)
    return SL.allocate_slots(t.api_requests, t.parking_slots)


def reservation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Each booking request paired with every Active booking it overlaps on its slot."""
    t = TableSet(spark, root)
    return IV.reservation_conflicts(t.api_requests, t.reservations)


def active_reservation_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of Active bookings on one slot whose intervals overlap."""
    return IV.active_reservation_overlaps(TableSet(spark, root).reservations)


def concurrent_sessions_per_slot(spark: SparkSession, root: str) -> DataFrame:
    """Slots held by two or more sessions at one instant, with the peak count."""
    return IV.concurrent_sessions_per_slot(TableSet(spark, root).records)


def hourly_occupancy_by_floor(spark: SparkSession, root: str) -> DataFrame:
    """Occupied slot-hours per floor and clock hour, and the share of the floor's slots."""
    t = TableSet(spark, root)
    return IV.hourly_occupancy_by_floor(t.closed_records, t.parking_slots)
