"""Hand-worked cases on small tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kerbside.operators import analytics as A
from kerbside.operators import catalog as C
from kerbside.operators import changes as CH
from kerbside.operators import ledgers as L
from kerbside.operators import pricing as P
from kerbside.operators import reports as R
from kerbside.operators import slots as SL
from kerbside.sources.schemas import SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, table, rows):
    fields = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[table])


def D(x) -> Decimal:
    return Decimal(str(x))


# Prices made up for the tests.
RATES = [dict(rate_id=1, vehicle_type="Car", price_per_hour=D("80.00")),
         dict(rate_id=2, vehicle_type="Motorbike", price_per_hour=D("30.00")),
         dict(rate_id=3, vehicle_type="Truck", price_per_hour=D("170.00")),
         dict(rate_id=4, vehicle_type="EV", price_per_hour=D("95.00"))]

# Price bands: id, type, day type, start and end (seconds, end excluded), price.
BANDS = [(1, "Car", "Weekday", 7 * 3600, 9 * 3600, "132"),
         (2, "Car", "Weekday", 9 * 3600, 16 * 3600, "96"),
         (3, "Car", "Weekend", 0, 86340, "84"),
         (4, "Motorbike", "Any", 0, 86340, "36"),
         (5, "Motorbike", "Weekday", 7 * 3600, 9 * 3600, "45"),
         (6, "Truck", "Any", 0, 86340, "180")]

# Type, entry, exit, expected time-of-day minutes, rate, fee, and flat fee.
BILLING = [
    ("Car", "2024-01-01 07:30:00", "2024-01-01 09:00:00", 90, "132", "198.00", "160.00"),
    ("Car", "2024-01-01 10:00:00", "2024-01-01 11:00:00", 60, "96", "96.00", "80.00"),
    ("Car", "2024-01-01 10:00:59", "2024-01-01 10:02:00", 2, "96", "3.20", "80.00"),
    ("Car", "2024-01-01 20:00:00", "2024-01-01 21:00:01", 60, "80", "80.00", "160.00"),
    ("Car", "2024-01-06 12:00:00", "2024-01-06 12:00:00", 1, "84", "1.40", "80.00"),
    ("Car", "2024-01-06 23:59:30", "2024-01-07 00:29:30", 30, "80", "40.00", "80.00"),
    ("Motorbike", "2024-01-01 08:00:00", "2024-01-01 09:00:00", 60, "45", "45.00", "30.00"),
    ("Motorbike", "2024-01-06 08:00:00", "2024-01-06 09:00:00", 60, "36", "36.00", "30.00"),
    ("Van", "2024-01-01 09:00:00", "2024-01-01 09:45:00", 45, "100", "75.00", "100.00"),
    ("Truck", "2024-01-05 23:00:00", "2024-01-06 01:30:00", 150, "180", "450.00", "510.00"),
]


@pytest.fixture(scope="module")
def tariff(spark):
    rates = frame(spark, "rates", RATES)
    pricing = frame(spark, "dynamic_pricing", [
        dict(pricing_id=i, vehicle_type=t, slot_type="Standard", start_sec=s, end_sec=e, day_type=d,
             demand_level="High", price_per_hour=D(p)) for i, t, d, s, e, p in BANDS])
    return rates, pricing


def test_billing_cases(spark, tariff):
    rates, pricing = tariff
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=i + 1, plate_number=f"T{i}", vehicle_type=c[0])
                                         for i, c in enumerate(BILLING)])
    records = frame(spark, "parking_records", [
        dict(record_id=i + 1, vehicle_id=i + 1, slot_id=1, entry_time=ts(c[1]), exit_time=ts(c[2]))
        for i, c in enumerate(BILLING)])
    dyn = {r["record_id"]: r for r in P.bill_dynamic(records, vehicles, pricing, rates).collect()}
    flat = {r["record_id"]: r for r in P.bill_flat(records, vehicles, rates).collect()}
    for i, (_, _, _, minutes, rate, fee, flat_fee) in enumerate(BILLING):
        got = dyn[i + 1]
        assert (got["minutes"], got["rate"], got["fee"]) == (minutes, D(rate), D(fee)), BILLING[i]
        assert flat[i + 1]["fee"] == D(flat_fee), BILLING[i]


def test_half_cent_is_truncated_before_rounding(spark, tariff):
    rates, _ = tariff
    pricing = frame(spark, "dynamic_pricing", [dict(pricing_id=1, vehicle_type="Car", slot_type="Standard",
                                                    start_sec=0, end_sec=86340, day_type="Any",
                                                    demand_level="Low", price_per_hour=D("99.99"))])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="X", vehicle_type="car ")])
    records = frame(spark, "parking_records", [dict(record_id=1, vehicle_id=1, slot_id=1,
                                                    entry_time=ts("2024-01-02 10:00:00"),
                                                    exit_time=ts("2024-01-02 10:10:00"))])
    row = P.bill_dynamic(records, vehicles, pricing, rates).first()
    assert row["fee"] == D("16.66") and row["vehicle_type"] == "car"


def _booking_tables(spark):
    users = frame(spark, "users", [dict(user_id=1, name="U1", email="u1@example.test", role="user"),
                                   dict(user_id=2, name="U2", email="u2@example.test", role="user")])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="AAA-1", vehicle_type="Car", user_id=1)])
    slots = frame(spark, "parking_slots", [dict(slot_id=1, slot_number="S1", status="Available",
                                                is_reserved=False, floor_number=1)])
    res = frame(spark, "reservations", [])
    pay = frame(spark, "payments", [])
    return users, vehicles, slots, res, pay


def test_allocation_gives_lowest_free_slots(spark):
    slots = frame(spark, "parking_slots", [
        dict(slot_id=i, slot_number=f"S{i}", status="Available" if i in (2, 5) else "Occupied",
             is_reserved=False, floor_number=1) for i in range(1, 7)])
    req = frame(spark, "api_requests", [dict(seq=s, event_time=ts("2024-01-01 08:00:00"), kind="entry",
                                             channel="desk", vehicle_id=1) for s in (7, 3, 9)])
    got = {r["seq"]: r["slot_id"] for r in SL.allocate_slots(req, slots).collect()}
    assert got == {3: 2, 7: 5, 9: None}


def test_latest_event_sets_slot_state(spark):
    slots = frame(spark, "parking_slots", [dict(slot_id=1, slot_number="S1", status="Available",
                                                is_reserved=False, floor_number=1),
                                           dict(slot_id=2, slot_number="S2", status="Reserved",
                                                is_reserved=True, floor_number=1)])
    events = frame(spark, "slot_events", [
        dict(seq=1, event_time=ts("2024-01-01 08:00:00"), slot_id=1, kind="entry"),
        dict(seq=2, event_time=ts("2024-01-01 09:00:00"), slot_id=1, kind=" Reserve"),
        dict(seq=3, event_time=ts("2024-01-01 10:00:00"), slot_id=1, kind="cancel"),
        dict(seq=4, event_time=ts("2024-01-01 07:00:00"), slot_id=1, kind="entry"),
        dict(seq=5, event_time=ts("2024-01-01 11:00:00"), slot_id=2, kind="maintenance")])
    got = {r["slot_id"]: (r["status"], r["is_reserved"]) for r in SL.slot_state(slots, events).collect()}
    assert got == {1: ("Available", False), 2: ("Reserved", True)}
    early = {r["slot_id"]: r["status"] for r in SL.slot_state(slots, events, ts("2024-01-01 09:30:00")).collect()}
    assert early[1] == "Reserved"


def test_daily_report_peak_and_turnover(spark):
    slots = frame(spark, "parking_slots", [dict(slot_id=i, slot_number=f"S{i}", status="Available",
                                                is_reserved=False, floor_number=1) for i in range(1, 7)])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="A", vehicle_type=" ev")])
    rows = [dict(record_id=i + 1, vehicle_id=1, slot_id=1,
                 entry_time=ts(f"2024-01-01 {8 if i < 4 else 17:02d}:{i:02d}:00")) for i in range(8)]
    report = A.daily_report(frame(spark, "parking_records", rows), frame(spark, "payments", []), slots, vehicles)
    r = report.first()
    assert (r["peak_hour"], r["total_vehicles"], r["ev_usage_count"]) == ("8:00", 8, 8)
    assert abs(r["occupancy_rate"] - 133.3333333) < 1e-6


def test_partial_upsert_touches_two_measures(spark):
    stored = frame(spark, "analytics", [dict(analytics_id=5, report_date=dt.date(2024, 1, 1), total_vehicles=1,
                                             total_revenue=D("1.00"), peak_hour="9:00", occupancy_rate=50.0,
                                             ev_usage_count=3, vip_usage_count=2,
                                             generated_at=ts("2024-01-02 00:00:00"))])
    records = frame(spark, "parking_records", [
        dict(record_id=1, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-01 10:00:00")),
        dict(record_id=2, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-03 10:00:00"))])
    payments = frame(spark, "payments", [dict(payment_id=1, amount=D("7.50"), payment_method="Cash",
                                              payment_time=ts("2024-01-01 11:00:00"), status="Paid ")])
    as_of = ts("2024-01-04 00:00:00")
    once = A.partial_upsert_analytics(stored, records, payments, as_of)
    got = {r["report_date"]: r for r in once.collect()}
    old = got[dt.date(2024, 1, 1)]
    assert (old["total_vehicles"], old["total_revenue"], old["peak_hour"], old["occupancy_rate"],
            old["ev_usage_count"], old["generated_at"]) == (1, D("7.50"), "9:00", 50.0, 3, ts("2024-01-02"))
    new = got[dt.date(2024, 1, 3)]
    assert (new["analytics_id"], new["total_vehicles"], new["peak_hour"], new["generated_at"]) == (6, 1, None, as_of)
    twice = A.partial_upsert_analytics(once, records, payments, as_of)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_missing_fee_counts_as_zero_in_type_mean_but_not_in_fee_mean(spark):
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="A", vehicle_type="Car")])
    records = frame(spark, "parking_records", [
        dict(record_id=i + 1, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-01 10:00:00"),
             exit_time=ts("2024-01-01 11:00:00"), fee=fee) for i, fee in enumerate([D(100), D(200), None])])
    r = R.revenue_by_vehicle_type(records, vehicles).first()
    assert (r["total_sessions"], r["avg_fee"]) == (3, D("100.000000"))
    assert [x["record_id"] for x in L.above_average_fees(records, vehicles).collect()] == [2]


def test_user_total_counts_session_linked_payments_only(spark):
    users = frame(spark, "users", [dict(user_id=1, name="U", email="u@example.test", role="user")])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="A", vehicle_type="Car", user_id=1)])
    records = frame(spark, "parking_records", [dict(record_id=1, vehicle_id=1, slot_id=1,
                                                    entry_time=ts("2024-01-01 10:00:00"))])
    t = ts("2024-01-01 12:00:00")
    payments = frame(spark, "payments", [
        dict(payment_id=1, record_id=1, amount=D(100), payment_method="Cash", payment_time=t, status="Paid"),
        dict(payment_id=2, record_id=1, fine_id=1, amount=D(50), payment_method="Cash", payment_time=t,
             status="Paid"),
        dict(payment_id=3, reservation_id=1, amount=D(200), payment_method="Cash", payment_time=t, status="Paid"),
        dict(payment_id=4, fine_id=2, amount=D(70), payment_method="Cash", payment_time=t, status="Paid")])
    assert R.user_summary(users, vehicles, records, payments).first()["total_paid"] == D("150.00")


def test_fine_payment_paths(spark):
    users = frame(spark, "users", [dict(user_id=1, name="One", email="1@example.test", role="user"),
                                   dict(user_id=2, name="Two", email="2@example.test", role="user")])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="P1", vehicle_type="Car", user_id=1)])
    records = frame(spark, "parking_records", [dict(record_id=1, vehicle_id=1, slot_id=1,
                                                    entry_time=ts("2024-01-01 10:00:00"))])
    t = ts("2024-01-01 12:00:00")
    fines = frame(spark, "fines", [dict(fine_id=1, user_id=2, reason="Overstay", amount=D(10), issued_at=t,
                                        status="Unpaid"),
                                   dict(fine_id=2, record_id=1, user_id=2, reason="Overstay", amount=D(10),
                                        issued_at=t, status="Unpaid")])
    payments = frame(spark, "payments", [dict(payment_id=1, fine_id=1, amount=D(10), payment_method="Cash",
                                              payment_time=t, status="Paid")])
    res = frame(spark, "reservations", [])
    hist = L.payment_history(payments, records, res, fines, vehicles, users).first()
    assert (hist["user_name"], hist["user_id"], hist["payment_type"]) == ("Two", 2, "Fine")
    assert L.payment_ledger(payments, records, res, vehicles, users).first()["user_id"] is None
    assert L.payments_for_user(payments, records, res, vehicles, users, 2).count() == 0
    ledger = {r["fine_id"]: r["user_id"] for r in L.fine_ledger(fines, records, vehicles, users).collect()}
    assert ledger == {1: 2, 2: 1}
    assert {r["fine_id"] for r in L.fines_for_user(fines, records, vehicles, users, 1).collect()} == {2}
    assert {r["fine_id"] for r in L.fines_for_user(fines, records, vehicles, users, 2).collect()} == {1, 2}


def test_deletions(spark):
    t = ts("2024-01-01 12:00:00")
    users = frame(spark, "users", [dict(user_id=1, name="U", email="u@example.test", role="user")])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="A", vehicle_type="Car", user_id=1),
                                         dict(vehicle_id=2, plate_number="B", vehicle_type="Car", user_id=1)])
    records = frame(spark, "parking_records", [dict(record_id=1, vehicle_id=1, slot_id=1, entry_time=t)])
    res, fines = frame(spark, "reservations", []), frame(spark, "fines", [])
    req = frame(spark, "api_requests", [dict(seq=1, event_time=t, kind="delete_user", channel="desk", user_id=1),
                                        dict(seq=2, event_time=t, kind="delete_vehicle", channel="desk",
                                             vehicle_id=1),
                                        dict(seq=3, event_time=t, kind="delete_vehicle", channel="desk",
                                             vehicle_id=2),
                                        dict(seq=4, event_time=t, kind="delete_vehicle", channel="desk",
                                             vehicle_id=2)])
    du = CH.delete_users(req, users, vehicles, res, fines)
    assert du.outcomes.first()["vehicles_cleared"] == 2
    assert {r["user_id"] for r in du.updated["vehicles"].collect()} == {None}
    dv = CH.delete_vehicles(req, vehicles, records, res, fines)
    assert {r["seq"]: r["outcome"] for r in dv.outcomes.collect()} == {2: "rejected", 3: "accepted", 4: "ignored"}


def test_session_durations_labels(spark):
    records = frame(spark, "parking_records", [
        dict(record_id=1, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-01 10:00:00")),
        dict(record_id=2, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-01 10:00:00"),
             exit_time=ts("2024-01-01 10:00:00")),
        dict(record_id=3, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-01 10:00:00"),
             exit_time=ts("2024-01-01 12:00:01")),
        dict(record_id=4, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-01 10:00:00"),
             exit_time=ts("2024-01-01 09:30:00"))])
    got = {r["record_id"]: r["duration_label"] for r in C.session_durations(records).collect()}
    assert got == {1: "Active", 2: "0h", 3: "3h", 4: "0h"}


def test_full_refresh_is_idempotent(spark):
    slots = frame(spark, "parking_slots", [dict(slot_id=1, slot_number="S1", status="Available",
                                                is_reserved=False, floor_number=1)])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, plate_number="A", vehicle_type="EV")])
    records = frame(spark, "parking_records", [
        dict(record_id=1, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-01 10:00:00")),
        dict(record_id=2, vehicle_id=1, slot_id=1, entry_time=ts("2024-01-02 09:00:00"))])
    payments = frame(spark, "payments", [])
    stored = frame(spark, "analytics", [dict(analytics_id=3, report_date=dt.date(2024, 1, 1), total_vehicles=9,
                                             total_revenue=D("5.00"), peak_hour="1:00", occupancy_rate=1.0,
                                             ev_usage_count=0, vip_usage_count=4,
                                             generated_at=ts("2023-12-31 00:00:00")),
                                        dict(analytics_id=4, report_date=dt.date(2023, 12, 30), total_vehicles=2,
                                             total_revenue=D("1.00"), peak_hour="2:00", occupancy_rate=2.0,
                                             ev_usage_count=0, vip_usage_count=0,
                                             generated_at=ts("2023-12-31 00:00:00"))])
    as_of = ts("2024-01-03 00:00:00")
    once = A.refresh_analytics(stored, records, payments, slots, vehicles, as_of)
    got = {r["report_date"]: r for r in once.collect()}
    assert (got[dt.date(2024, 1, 1)]["analytics_id"], got[dt.date(2024, 1, 1)]["vip_usage_count"],
            got[dt.date(2024, 1, 1)]["total_vehicles"], got[dt.date(2024, 1, 1)]["peak_hour"]) == (3, 4, 1, "10:00")
    assert got[dt.date(2024, 1, 2)]["analytics_id"] == 5 and got[dt.date(2024, 1, 2)]["occupancy_rate"] == 100.0
    assert got[dt.date(2023, 12, 30)]["generated_at"] == ts("2023-12-31 00:00:00")
    twice = A.refresh_analytics(once, records, payments, slots, vehicles, as_of)
    assert sorted(twice.collect()) == sorted(once.collect())
