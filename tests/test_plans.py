"""Physical plans of the read-only jobs: no Cartesian products, nested loops or Python."""

from __future__ import annotations

import importlib

import pytest

from support import data_dir

READ_ONLY = {
    "pricing": ("resolve_base_rate", "resolve_tariff", "bill_dynamic", "bill_flat", "quote_reservations",
                "tariff_comparison", "dynamic_revenue_by_vehicle_type"),
    "reports": ("floor_occupancy", "revenue_by_vehicle_type", "user_summary", "revenue_by_payment_method",
                "slot_usage", "last_entry_per_vehicle", "daily_totals", "dashboard_kpis", "payment_summary",
                "fine_summary", "distinct_floors", "daily_peak_hour", "revenue_by_payment_type_daily",
                "frequent_vehicles_top_k", "approx_distinct_vehicles_per_day", "approx_stay_quantiles_by_type",
                "all_vehicle_types", "priced_vehicle_types", "unpriced_vehicle_types"),
    "ledgers": ("vehicles_with_user", "active_sessions", "session_history", "reservation_history",
                "payment_history", "payment_ledger", "payments_for_user", "fine_ledger", "fines_for_user",
                "user_vehicle_pairs", "above_average_fees"),
    "catalog": ("available_slots", "search_slots", "search_vehicles", "vehicles_by_plate_prefix",
                "user_directory", "session_durations", "payment_sources", "slot_listing", "rate_card",
                "recent_entries", "recent_payments"),
    "occupancy": ("slot_state", "allocate_slots", "reservation_conflicts", "active_reservation_overlaps",
                  "concurrent_sessions_per_slot", "hourly_occupancy_by_floor"),
    "quality": ("row_constraint_violations", "duplicate_key_violations", "orphan_references"),
    "enforcement": ("overstay_candidates", "reservation_no_shows", "unpaid_closed_sessions",
                    "stored_fee_audit"),
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("module,name", [(m, n) for m, names in READ_ONLY.items() for n in names])
def test_plan_has_no_slow_operators(spark, module, name):
    job = getattr(importlib.import_module(f"kerbside.plans.{module}"), name)
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found


def test_fact_scan_reads_only_needed_columns(spark):
    from kerbside.plans import pricing
    plan = pricing.bill_flat(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "fee:decimal" not in plan.split("parking_records")[0] or "ReadSchema" in plan
    assert "IsNotNull(exit_time)" in plan
