"""Aggregate report jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import forecast
from kerbside.operators import ledgers as L
from kerbside.operators import reports as R
from kerbside.sources.tables import TableSet

# Number of vehicles listed by the frequent-vehicle report.
TOP_K_VEHICLES = 10


def floor_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per floor: slot counts by status and the percentage available."""
    return R.floor_occupancy(TableSet(spark, root).parking_slots)


def revenue_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle type over closed sessions: count, stored-fee total, mean."""
    t = TableSet(spark, root)
    return R.revenue_by_vehicle_type(t.closed_records, t.vehicles)


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: vehicles, sessions, and Paid total on those sessions."""
    t = TableSet(spark, root)
    return R.user_summary(t.users, t.vehicles, t.records, t.paid_payments)


def revenue_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Paid total and count per payment method, largest total first."""
    return R.revenue_by_payment_method(TableSet(spark, root).paid_payments)


def slot_usage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per slot id, busiest first."""
    return R.slot_usage(TableSet(spark, root).parking_records)


def last_entry_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Latest entry per plate (case and trailing spaces ignored), newest first."""
    t = TableSet(spark, root)
    return R.last_entry_per_vehicle(t.parking_records, t.vehicles)


def daily_totals(spark: SparkSession, root: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Per day, or for each of ``dates``: entries and Paid revenue by payment date, zero where none."""
    t = TableSet(spark, root)
    return R.daily_totals(t.records, t.paid_payments, dates)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row: available and occupied slots, Paid revenue, registered vehicles."""
    t = TableSet(spark, root)
    return R.dashboard_kpis(t.parking_slots, t.paid_payments, t.vehicles)


def payment_summary(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Paid and Pending totals and counts, and method counts, over the payment ledger."""
    t = TableSet(spark, root)
    if user_id is None:
        ledger = t.payments_distinct
    else:
        ledger = L.payments_for_user(t.payments_distinct, t.records, t.reservations,
                                     t.vehicles, t.users, user_id)
    return R.payment_summary(ledger)


def fine_summary(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Unpaid and Paid totals and counts over the fine ledger."""
    t = TableSet(spark, root)
    if user_id is None:
        ledger = t.fines
    else:
        ledger = L.fines_for_user(t.fines, t.records, t.vehicles, t.users, user_id)
    return R.fine_summary(ledger)


def distinct_floors(spark: SparkSession, root: str) -> DataFrame:
    """Floors that have slots, in numeric order."""
    return R.distinct_floors(TableSet(spark, root).parking_slots)


def daily_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the hour with the most entries (earliest on ties), as 'H:00'."""
    return R.daily_peak_hour(TableSet(spark, root).records)


def revenue_by_payment_type_daily(spark: SparkSession, root: str) -> DataFrame:
    """Paid revenue per day split into parking, reservation and fine payments."""
    return R.revenue_by_payment_type_daily(TableSet(spark, root).paid_payments)


def frequent_vehicles_top_k(spark: SparkSession, root: str, k: int = TOP_K_VEHICLES) -> DataFrame:
    """The k vehicle ids with the most distinct sessions, with their share."""
    t = TableSet(spark, root)
    return R.frequent_vehicles_top_k(t.records, t.vehicles, k)


def approx_distinct_vehicles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact entries and a HyperLogLog++ estimate of distinct vehicles per day."""
    return R.approx_distinct_vehicles_per_day(TableSet(spark, root).records)


def approx_stay_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile stay minutes per vehicle type."""
    t = TableSet(spark, root)
    return R.approx_stay_quantiles_by_type(t.closed_records, t.vehicles)


def all_vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    """Types registered on a vehicle or priced in the rate card."""
    t = TableSet(spark, root)
    return R.all_vehicle_types(t.vehicles, t.rates)


def priced_vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    """Types both registered and priced."""
    t = TableSet(spark, root)
    return R.priced_vehicle_types(t.vehicles, t.rates)


def unpriced_vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    """Registered types with no rate."""
    t = TableSet(spark, root)
    return R.unpriced_vehicle_types(t.vehicles, t.rates)


def slot_turnover_by_floor(spark: SparkSession, root: str) -> DataFrame:
    """Per day and floor: sessions per slot and the share of slots used at least once."""
    t = TableSet(spark, root)
    return R.slot_turnover_by_floor(t.records, t.parking_slots)


def hourly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Entries per hour of the last two weeks, as counted and as forecast from before, and a forecast for the next week."""
    return forecast.hourly_demand_forecast(TableSet(spark, root).records)
