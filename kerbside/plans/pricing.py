"""Billing and tariff jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import pricing as P
from kerbside.sources.tables import TableSet


def resolve_base_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's base hourly price, or 100.00 when its type has none."""
    t = TableSet(spark, root)
    return P.resolve_base_rate(t.vehicles, t.rates)


def resolve_tariff(spark: SparkSession, root: str) -> DataFrame:
    """The hourly rate that time-of-day billing applies to each session."""
    t = TableSet(spark, root)
    return P.resolve_tariff(t.records, t.vehicles, t.dynamic_pricing, t.rates)


def bill_dynamic(spark: SparkSession, root: str) -> DataFrame:
    """Time-of-day charge of every closed session whose vehicle exists."""
    t = TableSet(spark, root)
    return P.bill_dynamic(t.closed_records, t.vehicles, t.dynamic_pricing, t.rates)


def bill_flat(spark: SparkSession, root: str) -> DataFrame:
    """Flat hourly charge of every closed session whose vehicle exists."""
    t = TableSet(spark, root)
    return P.bill_flat(t.closed_records, t.vehicles, t.rates)


def quote_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Booking quote: whole hours, at least one, at the base rate."""
    t = TableSet(spark, root)
    return P.quote_reservations(t.reservations, t.vehicles, t.rates)


def tariff_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Both billing rules over the same closed sessions, per vehicle type."""
    t = TableSet(spark, root)
    return P.tariff_comparison(t.closed_records, t.vehicles, t.dynamic_pricing, t.rates)


def dynamic_revenue_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """What each vehicle type earns under time-of-day pricing."""
    t = TableSet(spark, root)
    return P.dynamic_revenue_by_vehicle_type(t.closed_records, t.vehicles,
                                             t.dynamic_pricing, t.rates)
