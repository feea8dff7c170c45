"""Bulk-change jobs against a one-request-at-a-time model of the same rules."""

from __future__ import annotations

import pytest

import sequential_model as M
from kerbside.plans import changes as C


def _by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from support import data_dir
    return data_dir(request.param)


def test_entries(spark, root):
    got = _by_seq(C.vehicle_entry_batch(spark, root), ["outcome", "record_id", "slot_id"])
    assert got == M.entries(root)


def test_checkouts(spark, root):
    cols = ["outcome", "record_id", "hours", "rate", "fee", "payment_id", "payment_method"]
    got = _by_seq(C.vehicle_checkout_batch(spark, root), cols)
    want = M.checkouts(root)
    assert {k: v[:1] if v[0] == "rejected" else v for k, v in got.items()} == want


def test_bookings(spark, root):
    cols = ["outcome", "reservation_id", "vehicle_id", "vehicle_created", "slot_id", "hours", "fee",
            "payment_id", "payment_status"]
    got = _by_seq(C.reservation_booking_batch(spark, root), cols)
    want = M.bookings(root)
    assert {k: v[:1] if v[0] == "rejected" else v for k, v in got.items()} == want


def test_cancellations(spark, root):
    got = _by_seq(C.reservation_cancellation_batch(spark, root),
                  ["outcome", "reservation_id", "previous_status", "slot_id"])
    assert got == M.cancellations(root)


def test_settlements(spark, root):
    got = _by_seq(C.payment_settlement_batch(spark, root),
                  ["outcome", "payment_id", "payment_method", "became_paid"])
    assert got == M.settlements(root)


def test_fine_issues(spark, root):
    got = _by_seq(C.fine_issue_batch(spark, root), ["outcome", "fine_id", "amount"])
    assert {k: v[:1] if v[0] == "rejected" else v for k, v in got.items()} == M.fine_issues(root)


def test_fine_payments(spark, root):
    cols = ["outcome", "fine_id", "payment_id", "record_id", "amount", "payment_method"]
    got = _by_seq(C.fine_payment_batch(spark, root), cols)
    assert {k: v[:1] if v[0] == "rejected" else v for k, v in got.items()} == M.fine_payments(root)


def test_user_registrations(spark, root):
    got = _by_seq(C.user_registration_batch(spark, root), ["outcome", "user_id", "role"])
    assert {k: v[:1] if v[0] == "rejected" else v for k, v in got.items()} == M.user_registrations(root)


def test_vehicle_registrations(spark, root):
    got = _by_seq(C.vehicle_registration_batch(spark, root), ["outcome", "vehicle_id", "vehicle_type"])
    assert {k: v[:1] if v[0] == "rejected" else v for k, v in got.items()} == M.vehicle_registrations(root)


def test_slot_registrations(spark, root):
    got = _by_seq(C.slot_registration_batch(spark, root), ["outcome", "slot_id", "floor_number"])
    assert {k: v[:1] if v[0] == "rejected" else v for k, v in got.items()} == M.slot_registrations(root)


def test_rate_changes(spark, root):
    got = {r["rate_id"]: (r["vehicle_type"], r["price_per_hour"]) for r in C.rate_change_batch(spark, root).collect()}
    assert got == M.rate_card(root)


def test_vehicle_deletions(spark, root):
    got = _by_seq(C.vehicle_deletion_batch(spark, root), ["vehicle_id", "outcome"])
    want = M.unreferenced_deletions(root, "delete_vehicle", "vehicle_id", "vehicles",
                                    ["parking_records", "reservations", "fines"])
    assert got == want


def test_slot_deletions(spark, root):
    got = _by_seq(C.slot_deletion_batch(spark, root), ["slot_id", "outcome"])
    want = M.unreferenced_deletions(root, "delete_slot", "slot_id", "parking_slots",
                                    ["parking_records", "reservations"])
    assert got == want
