"""Listing, search and label jobs over single tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import catalog as C
from kerbside.sources.tables import TableSet

# Example search arguments used when a job is run without its own.
EXAMPLE_SLOT_TEXT = "00-0001"
EXAMPLE_SLOT_STATUS = "Available"
EXAMPLE_VEHICLE_TEXT = "ae"
EXAMPLE_PLATE_PREFIX = "AE"
RECENT_K = 5


def available_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots whose status is Available; the reserved flag is not consulted."""
    return C.available_slots(TableSet(spark, root).parking_slots)


def search_slots(spark: SparkSession, root: str, text: str | None = EXAMPLE_SLOT_TEXT,
                 status: str | None = EXAMPLE_SLOT_STATUS, floor: int | None = None) -> DataFrame:
    """Slots matching all given criteria; an empty or null one matches all."""
    return C.search_slots(TableSet(spark, root).parking_slots, text, status, floor)


def search_vehicles(spark: SparkSession, root: str,
                    text: str | None = EXAMPLE_VEHICLE_TEXT) -> DataFrame:
    """Vehicles whose plate or owner name contains the text, ignoring case."""
    return C.search_vehicles(TableSet(spark, root).vehicles, text)


def vehicles_by_plate_prefix(spark: SparkSession, root: str,
                             prefix: str = EXAMPLE_PLATE_PREFIX) -> DataFrame:
    """Vehicles whose plate starts with the prefix, ignoring case."""
    return C.vehicles_by_plate_prefix(TableSet(spark, root).vehicles, prefix)


def user_directory(spark: SparkSession, root: str, exclude_admins: bool = False) -> DataFrame:
    """Accounts by id without password hashes; optionally without admins."""
    return C.user_directory(TableSet(spark, root).users, exclude_admins)


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """'Active' while open, else hours rounded up with an 'h' ('0h' possible)."""
    return C.session_durations(TableSet(spark, root).records)


def payment_sources(spark: SparkSession, root: str) -> DataFrame:
    """What each payment pays for: a fine, a booking, a session, else a dash."""
    return C.payment_sources(TableSet(spark, root).payments_distinct)


def slot_listing(spark: SparkSession, root: str) -> DataFrame:
    """All slots by floor, then slot number as binary text, then id."""
    return C.slot_listing(TableSet(spark, root).parking_slots)


def rate_card(spark: SparkSession, root: str) -> DataFrame:
    """Rates by vehicle type compared case-blind, then id."""
    return C.rate_card(TableSet(spark, root).rates)


def recent_entries(spark: SparkSession, root: str, k: int = RECENT_K,
                   user_id: int | None = None) -> DataFrame:
    """The k newest sessions (ties: higher record id) with plate and slot number."""
    t = TableSet(spark, root)
    return C.recent_entries(t.records, t.vehicles, t.parking_slots, k, user_id)


def recent_payments(spark: SparkSession, root: str, k: int = RECENT_K) -> DataFrame:
    """The k newest payments of any status (ties: higher payment id)."""
    return C.recent_payments(TableSet(spark, root).payments_distinct, k)
