"""Bulk-change jobs: apply one kind of API request to the tables.

Each job reads the request log and the tables under ``root``, applies the
requests, and writes into a new folder under the shared folder:

- ``outcomes``: one row per request (the job's result, also returned);
- ``rejects``: ``(seq, reason)`` of refused requests;
- ``appended/<table>``, ``updated/<table>``, ``removed/<table>``: the new
  rows, the new versions of changed rows and the keys of deleted rows;
- ``set_aside/<table>``: rows with amounts too large to store, with a reason;
- ``events/slot_events`` and ``events/paid_events``: emitted events.

The stored tables are never overwritten; ``request_log_apply`` shows how the
pieces form the next full snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import changes as CH
from kerbside.session import new_run_dir
from kerbside.sources.sinks import write_table
from kerbside.sources.tables import TableSet


def write_batch(spark: SparkSession, result: CH.BatchResult, label: str,
                out_dir: str | None = None) -> DataFrame:
    """Write every part of a batch result and return its outcomes as written."""
    folder = (out_dir or new_run_dir(spark, label)).rstrip("/")
    outcomes = write_table(result.outcomes, f"{folder}/outcomes")
    write_table(result.rejects, f"{folder}/rejects")
    for part, frames in (("appended", result.appended), ("updated", result.updated),
                         ("removed", result.removed), ("events", result.events),
                         ("set_aside", result.set_aside)):
        for name, df in frames.items():
            write_table(df, f"{folder}/{part}/{name}")
    return outcomes


def vehicle_entry_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admit entry requests: open sessions and occupy slots."""
    t = TableSet(spark, root)
    res = CH.record_entries(t.api_requests, t.vehicles, t.parking_slots, t.parking_records)
    return write_batch(spark, res, "entries", out_dir)


def vehicle_checkout_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Close open sessions and record a Paid payment each."""
    t = TableSet(spark, root)
    res = CH.check_out(t.api_requests, t.parking_records, t.vehicles, t.rates, t.payments, t.parking_slots)
    return write_batch(spark, res, "checkouts", out_dir)


def reservation_booking_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admit booking requests in arrival order."""
    t = TableSet(spark, root)
    res = CH.book(t.api_requests, t.reservations, t.vehicles, t.users, t.parking_slots, t.rates, t.payments)
    return write_batch(spark, res, "bookings", out_dir)


def checkout_procedure_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Close open sessions at the time-of-day fee of each minute and record a Paid payment each."""
    t = TableSet(spark, root)
    res = CH.check_out(t.api_requests, t.parking_records, t.vehicles, t.rates, t.payments, t.parking_slots,
                       rule="db", pricing=t.dynamic_pricing)
    return write_batch(spark, res, "checkouts-by-minute", out_dir)


def booking_procedure_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Book slots that are now Available, each once, whatever other bookings they hold."""
    t = TableSet(spark, root)
    res = CH.book(t.api_requests, t.reservations, t.vehicles, t.users, t.parking_slots, t.rates, t.payments, rule="db")
    return write_batch(spark, res, "bookings-of-free-slots", out_dir)


def reservation_cancellation_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mark bookings Cancelled whatever their status; unknown ids are ignored."""
    t = TableSet(spark, root)
    res = CH.cancel(t.api_requests, t.reservations, t.parking_slots)
    return write_batch(spark, res, "cancellations", out_dir)


def payment_settlement_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set payments Paid with a method, keeping the payment time."""
    t = TableSet(spark, root)
    return write_batch(spark, CH.settle(t.api_requests, t.payments), "settlements", out_dir)


def fine_issue_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Add Unpaid fines after checking reason, amount and any given links."""
    t = TableSet(spark, root)
    res = CH.issue_fines(t.api_requests, t.fines, t.parking_records, t.users, t.vehicles)
    return write_batch(spark, res, "fines-issued", out_dir)


def fine_payment_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mark fines Paid and add a Paid payment carrying the fine and its session."""
    t = TableSet(spark, root)
    return write_batch(spark, CH.pay_fines(t.api_requests, t.fines, t.payments), "fines-paid", out_dir)


def user_registration_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create accounts; the password is stored as an unsalted upper-case SHA-256 hex."""
    t = TableSet(spark, root)
    return write_batch(spark, CH.register_users(t.api_requests, t.users), "users-added", out_dir)


def vehicle_registration_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create vehicles: a new plate, type default Car, empty texts as nulls."""
    t = TableSet(spark, root)
    return write_batch(spark, CH.register_vehicles(t.api_requests, t.vehicles, t.users), "vehicles-added", out_dir)


def resolve_vehicles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Find the vehicle that each booking request means, and create those with new plates."""
    t = TableSet(spark, root)
    return write_batch(spark, CH.resolve_vehicles(t.api_requests, t.vehicles, t.users), "vehicles-resolved", out_dir)


def slot_registration_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create Available slots: a new slot number; a missing or zero floor is 1."""
    t = TableSet(spark, root)
    return write_batch(spark, CH.register_slots(t.api_requests, t.parking_slots), "slots-added", out_dir)


def rate_change_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply rate inserts, reprices and deletes in ``seq`` order."""
    t = TableSet(spark, root)
    return write_batch(spark, CH.apply_rate_changes(t.api_requests, t.rates), "rates", out_dir)


def user_deletion_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete users and null their id in vehicles, bookings and fines."""
    t = TableSet(spark, root)
    res = CH.delete_users(t.api_requests, t.users, t.vehicles, t.reservations, t.fines)
    return write_batch(spark, res, "users-deleted", out_dir)


def vehicle_deletion_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete vehicles that no session, booking or fine refers to."""
    t = TableSet(spark, root)
    res = CH.delete_vehicles(t.api_requests, t.vehicles, t.parking_records, t.reservations, t.fines)
    return write_batch(spark, res, "vehicles-deleted", out_dir)


def slot_deletion_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete slots that no session or booking refers to."""
    t = TableSet(spark, root)
    res = CH.delete_slots(t.api_requests, t.parking_slots, t.parking_records, t.reservations)
    return write_batch(spark, res, "slots-deleted", out_dir)
