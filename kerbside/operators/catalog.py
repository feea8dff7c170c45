"""Listings, searches and labels over single tables.

These are narrow projections and filters; Catalyst pushes the predicates
and column lists into the Parquet scan. Searches treat their text as a
plain substring (``instr``), so ``%`` and ``_`` are literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import time as TM
from kerbside.functions.text import norm
from kerbside.operators.common import is_status
from kerbside.operators.ledgers import session_history

SLOT_COLUMNS = ("slot_id", "slot_number", "status", "is_reserved", "floor_number")
VEHICLE_COLUMNS = ("vehicle_id", "plate_number", "vehicle_type", "owner_name", "phone", "user_id")


def _contains_ci(c: str, text: str):
    return F.instr(F.lower(F.col(c)), F.lower(F.lit(text))) > 0


def available_slots(slots: DataFrame) -> DataFrame:
    """Slots whose status is Available; the reserved flag is not consulted."""
    return slots.where(is_status("status", "Available")).select(*SLOT_COLUMNS)


def search_slots(slots: DataFrame, text: str | None = None, status: str | None = None,
                 floor: int | None = None) -> DataFrame:
    """Slots matching all given criteria; an empty or null one matches all."""
    cond = F.lit(True)
    if text:
        cond = cond & _contains_ci("slot_number", text)
    if status:
        cond = cond & (norm("status") == F.lower(F.trim(F.lit(status))))
    if floor is not None:
        cond = cond & (F.col("floor_number") == F.lit(floor))
    return slots.where(cond).select(*SLOT_COLUMNS)


def search_vehicles(vehicles: DataFrame, text: str | None = None) -> DataFrame:
    """Vehicles whose plate or owner name contains the text, ignoring case."""
    v = vehicles.select(*VEHICLE_COLUMNS)
    if not text:
        return v
    owner = F.coalesce(_contains_ci("owner_name", text), F.lit(False))
    return v.where(_contains_ci("plate_number", text) | owner)


def vehicles_by_plate_prefix(vehicles: DataFrame, prefix: str) -> DataFrame:
    """Vehicles whose plate starts with the prefix, ignoring case."""
    if not prefix:
        raise ValueError("prefix must be a non-empty string")
    return (vehicles.where(F.startswith(F.lower("plate_number"), F.lower(F.lit(prefix))))
            .select(*VEHICLE_COLUMNS))


def user_directory(users: DataFrame, exclude_admins: bool = False) -> DataFrame:
    """Accounts by id without password hashes; optionally without admins."""
    u = users
    if exclude_admins:
        u = u.where(~F.coalesce(is_status("role", "admin"), F.lit(False)))
    return u.select("user_id", "name", "email", "role", "created_at").orderBy("user_id")


def session_durations(sessions: DataFrame) -> DataFrame:
    """'Active' while open, else hours rounded up with an 'h' ('0h' possible)."""
    hours = F.when(F.col("exit_time").isNotNull(), TM.ceil_hours("entry_time", "exit_time"))
    return sessions.select("record_id", hours.alias("hours")).withColumn(
        "duration_label",
        F.when(F.col("hours").isNull(), F.lit("Active"))
        .otherwise(F.concat(F.col("hours").cast("string"), F.lit("h"))))


def payment_sources(payments: DataFrame) -> DataFrame:
    """What each payment pays for: a fine, a booking, a session, else a dash."""
    label = (F.when(F.col("fine_id").isNotNull(), F.concat(F.lit("Fine #"), F.col("fine_id").cast("string")))
             .when(F.col("reservation_id").isNotNull(),
                   F.concat(F.lit("Reservation #"), F.col("reservation_id").cast("string")))
             .when(F.col("record_id").isNotNull(), F.concat(F.lit("Record #"), F.col("record_id").cast("string")))
             .otherwise(F.lit("—")))
    return payments.select("payment_id", label.alias("source"))


def slot_listing(slots: DataFrame) -> DataFrame:
    """All slots by floor, then slot number as binary text, then id."""
    return slots.select(*SLOT_COLUMNS).orderBy("floor_number", "slot_number", "slot_id")


def rate_card(rates: DataFrame) -> DataFrame:
    """Rates by vehicle type compared case-blind, then id."""
    return rates.select("rate_id", "vehicle_type", "price_per_hour").orderBy(
        F.lower("vehicle_type"), "rate_id")


def recent_entries(sessions: DataFrame, vehicles: DataFrame, slots: DataFrame,
                   k: int = 5, user_id: int | None = None) -> DataFrame:
    """The k newest sessions (ties: higher record id) with plate and slot number."""
    newest = [F.desc("entry_time"), F.desc("record_id")]
    if user_id is not None:
        own = vehicles.where(F.col("user_id") == F.lit(user_id).cast("long")).select("vehicle_id")
        sessions = sessions.join(own, "vehicle_id", "left_semi")
    # Only the k sessions that are returned meet the vehicles and slots.
    h = session_history(sessions.orderBy(*newest).limit(k), vehicles, slots)
    return (h.orderBy(*newest)
            .select("record_id", "plate_number", "slot_number", "entry_time", "fee"))


def recent_payments(payments: DataFrame, k: int = 5) -> DataFrame:
    """The k newest payments of any status (ties: higher payment id)."""
    return (payments.select("payment_id", "amount", "payment_method", "status", "payment_time")
            .orderBy(F.desc("payment_time"), F.desc("payment_id")).limit(k))
