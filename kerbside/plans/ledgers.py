"""Ledger and listing jobs that attribute facts to plates and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import ledgers as L
from kerbside.sources.tables import TableSet

# Account used by the per-user views when no other is named.
EXAMPLE_USER_ID = 2


def vehicles_with_user(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Every vehicle with its account's name; optionally one user's vehicles."""
    t = TableSet(spark, root)
    return L.vehicles_with_user(t.vehicles, t.users, user_id)


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Open sessions of known vehicles and slots, with optional account details."""
    t = TableSet(spark, root)
    return L.active_sessions(t.open_records, t.vehicles, t.parking_slots, t.users)


def session_history(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Sessions with plate, type and slot number, newest entry first."""
    t = TableSet(spark, root)
    return L.session_history(t.records, t.vehicles, t.parking_slots, user_id)


def reservation_history(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Bookings with plate, type, slot number and booker, latest start first."""
    t = TableSet(spark, root)
    return L.reservation_history(t.reservations, t.vehicles, t.parking_slots, t.users, user_id)


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Payments with plate and user via session, then booking, then fine."""
    t = TableSet(spark, root)
    return L.payment_history(t.payments_distinct, t.records, t.reservations, t.fines,
                             t.vehicles, t.users)


def payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Payments with plate and user via session then booking, newest first."""
    t = TableSet(spark, root)
    return L.payment_ledger(t.payments_distinct, t.records, t.reservations, t.vehicles, t.users)


def payments_for_user(spark: SparkSession, root: str, user_id: int = EXAMPLE_USER_ID) -> DataFrame:
    """One account's payments: via a session of its vehicle or its own booking."""
    t = TableSet(spark, root)
    return L.payments_for_user(t.payments_distinct, t.records, t.reservations, t.vehicles,
                               t.users, user_id)


def fine_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Fines with plate and user via the fined session, then direct links."""
    t = TableSet(spark, root)
    return L.fine_ledger(t.fines, t.records, t.vehicles, t.users)


def fines_for_user(spark: SparkSession, root: str, user_id: int = EXAMPLE_USER_ID) -> DataFrame:
    """One account's fines: on a session of its vehicle or naming it directly."""
    t = TableSet(spark, root)
    return L.fines_for_user(t.fines, t.records, t.vehicles, t.users, user_id)


def user_vehicle_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Name and plate pairs, keeping users without vehicles and vehicles without users."""
    t = TableSet(spark, root)
    return L.user_vehicle_pairs(t.users, t.vehicles)


def above_average_fees(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose stored fee is strictly above the mean stored fee."""
    t = TableSet(spark, root)
    return L.above_average_fees(t.records, t.vehicles)


def ledger_json_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the payment ledger as JSON objects and return the exported rows."""
    from kerbside.session import new_run_dir
    from kerbside.sources.sinks import export_json
    ledger = payment_ledger(spark, root).select(
        "payment_id", "record_id", "reservation_id", "fine_id", "amount", "payment_method",
        "payment_time", "status", "plate_number", "user_name")
    return export_json(ledger, out_dir or new_run_dir(spark, "ledger-json"))


def outstanding_balances(spark: SparkSession, root: str) -> DataFrame:
    """What each user still owes over pending payments and unpaid fines."""
    t = TableSet(spark, root)
    return L.outstanding_balances(t.payments_distinct, t.fines.distinct(), t.records, t.reservations, t.vehicles, t.users)
