"""Tariffs and billing.

Two billing rules exist side by side:

- time-of-day billing (``bill_dynamic``): minute boundaries crossed, at least
  one, times the rate of the price band that holds the entry time of day;
  without a band, the base rate of the vehicle type, else 100.00;
- flat billing (``bill_flat``): elapsed time rounded up to whole hours, at
  least one, times the base rate, else 100.00.

Plan shape: the rate card and the price bands are small, fixed lookup tables.
They are attached to the vehicles dimension first (one broadcast join each,
behind a row-count check), so the session fact meets a single equi-join on
``vehicle_id``; band selection is then a per-row array expression, not a
range join, and the fact is never shuffled by vehicle type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import money as M
from kerbside.functions import time as TM
from kerbside.functions.ranking import SMALL_LOOKUP_ROWS, broadcast_if_small
from kerbside.functions.text import norm


def base_rates(rates: DataFrame) -> DataFrame:
    """One base price per normalised vehicle type (lowest rate_id wins)."""
    return (rates.where(F.col("vehicle_type").isNotNull())
            .groupBy(norm("vehicle_type").alias("type_key"))
            .agg(F.min_by("price_per_hour", "rate_id").cast(M.RATE).alias("base_rate")))


def band_lists(pricing: DataFrame) -> DataFrame:
    """Price bands collected into one array per normalised vehicle type."""
    band = F.struct(
        F.col("start_sec").alias("start_sec"),
        F.col("end_sec").alias("end_sec"),
        norm("day_type").alias("day_type"),
        F.col("pricing_id").alias("pricing_id"),
        F.col("price_per_hour").cast(M.RATE).alias("price"),
    )
    return (pricing.groupBy(norm("vehicle_type").alias("type_key"))
            .agg(F.collect_list(band).alias("bands")))


def pick_band(bands: Column, entry_time: Column) -> Column:
    """The band holding the entry's second of day for its day type.

    An exact day type beats 'any'; then the lowest pricing_id. Returns a
    struct (any_day, pricing_id, price) or null when no band holds it.
    """
    s = TM.second_of_day(entry_time)
    day = TM.day_type(entry_time)
    held = F.filter(bands, lambda b: (b["start_sec"] <= s) & (s < b["end_sec"])
                    & ((b["day_type"] == day) | (b["day_type"] == F.lit("any"))))
    ranked = F.transform(held, lambda b: F.struct(
        (b["day_type"] == F.lit("any")).cast("int").alias("any_day"),
        b["pricing_id"].alias("pricing_id"),
        b["price"].alias("price")))
    return F.array_min(ranked)


def attach_tariffs(df: DataFrame, rates: DataFrame, pricing: DataFrame | None = None) -> DataFrame:
    """Add base rate (and bands) to rows that carry a normalised ``vehicle_type``.

    The rate card and band lists are small, checked lookup tables joined by
    broadcast, so rows of ``df`` are not moved.
    """
    out = df.join(broadcast_if_small(base_rates(rates), SMALL_LOOKUP_ROWS),
                  F.col("vehicle_type") == F.col("type_key"), "left").drop("type_key")
    if pricing is not None:
        out = out.join(broadcast_if_small(band_lists(pricing), SMALL_LOOKUP_ROWS),
                       F.col("vehicle_type") == F.col("type_key"), "left").drop("type_key")
    return out


def vehicle_types(vehicles: DataFrame) -> DataFrame:
    return vehicles.select("vehicle_id", norm("vehicle_type").alias("vehicle_type"))


def vehicle_tariffs(vehicles: DataFrame, rates: DataFrame,
                    pricing: DataFrame | None = None) -> DataFrame:
    """Vehicles with normalised type, base rate and (optionally) bands."""
    return attach_tariffs(vehicle_types(vehicles), rates, pricing)


def resolve_base_rate(vehicles: DataFrame, rates: DataFrame) -> DataFrame:
    """Each vehicle's base hourly price, or 100.00 when its type has none."""
    return vehicle_tariffs(vehicles, rates).select(
        "vehicle_id", "vehicle_type",
        F.col("base_rate").isNotNull().alias("has_rate"),
        F.coalesce("base_rate", M.default_rate()).alias("rate"))


def _with_tariff(sessions: DataFrame, vehicles: DataFrame, pricing: DataFrame,
                 rates: DataFrame) -> DataFrame:
    s = attach_tariffs(sessions.join(vehicle_types(vehicles), "vehicle_id"), rates, pricing)
    band = pick_band(F.coalesce("bands", F.array()), F.col("entry_time"))
    return (s.withColumn("__band", band)
            .withColumn("rate_source",
                        F.when(F.col("__band").isNotNull(), F.lit("band"))
                        .when(F.col("base_rate").isNotNull(), F.lit("base"))
                        .otherwise(F.lit("default")))
            .withColumn("pricing_id", F.col("__band.pricing_id"))
            .withColumn("rate", F.coalesce(F.col("__band.price"), "base_rate",
                                           M.default_rate()).cast(M.RATE))
            .drop("__band", "bands"))


def resolve_tariff(sessions: DataFrame, vehicles: DataFrame, pricing: DataFrame,
                   rates: DataFrame) -> DataFrame:
    """The hourly rate that time-of-day billing applies to each session."""
    return _with_tariff(sessions, vehicles, pricing, rates).select(
        "record_id", "rate_source", "pricing_id", "rate")


def closed(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("exit_time").isNotNull())


def priced_sessions(sessions: DataFrame, vehicles: DataFrame,
                    pricing: DataFrame, rates: DataFrame) -> DataFrame:
    """Closed sessions with both the time-of-day and the flat charge."""
    s = _with_tariff(closed(sessions).select("record_id", "vehicle_id",
                                             "entry_time", "exit_time"),
                     vehicles, pricing, rates)
    minutes = F.greatest(F.lit(1).cast("long"),
                         TM.minute_boundaries_crossed("entry_time", "exit_time"))
    hours = TM.billable_hours("entry_time", "exit_time")
    flat_rate = F.coalesce("base_rate", M.default_rate()).cast(M.RATE)
    return (s.withColumn("minutes", minutes)
            .withColumn("dynamic_fee", M.prorated_fee("minutes", "rate"))
            .withColumn("hours", hours)
            .withColumn("flat_rate", flat_rate)
            .withColumn("flat_fee", (F.col("hours") * F.col("flat_rate")).cast(M.MONEY)))


def bill_dynamic(sessions: DataFrame, vehicles: DataFrame, pricing: DataFrame,
                 rates: DataFrame) -> DataFrame:
    """Time-of-day charge of every closed session whose vehicle exists."""
    return priced_sessions(sessions, vehicles, pricing, rates).select(
        "record_id", "vehicle_type", "minutes", "rate_source", "pricing_id",
        "rate", F.col("dynamic_fee").alias("fee"))


def bill_flat(sessions: DataFrame, vehicles: DataFrame, rates: DataFrame) -> DataFrame:
    """Flat hourly charge of every closed session whose vehicle exists."""
    s = closed(sessions).select("record_id", "vehicle_id", "entry_time", "exit_time")
    return (attach_tariffs(s.join(vehicle_types(vehicles), "vehicle_id"), rates)
            .select("record_id", "vehicle_type",
                    TM.billable_hours("entry_time", "exit_time").alias("hours"),
                    F.coalesce("base_rate", M.default_rate()).cast(M.RATE).alias("rate"))
            .withColumn("fee", (F.col("hours") * F.col("rate")).cast(M.MONEY)))


def quote_hours(start: str, end: str, rule: str = "api"):
    """Whole hours of a booking, at least one.

    ``api`` rounds the elapsed time up to hours; ``db`` rounds up the minute
    boundaries crossed.
    """
    if rule == "db":
        minutes = TM.minute_boundaries_crossed(start, end)
        return F.greatest(F.lit(1).cast("long"), F.ceil(minutes / F.lit(60)).cast("long"))
    return TM.billable_hours(start, end)


def quote_reservations(reservations: DataFrame, vehicles: DataFrame,
                       rates: DataFrame, rule: str = "api") -> DataFrame:
    """Booking quote: whole hours, at least one, at the base rate.

    Under ``api`` a booking whose vehicle does not exist is priced as a Car;
    under ``db`` it costs the default 100.00, as does a type with no rate.
    Price bands are never used.
    """
    v = vehicles.select("vehicle_id", norm("vehicle_type").alias("vtype"))
    r = reservations.select("reservation_id", "vehicle_id", "start_time", "end_time").join(v, "vehicle_id", "left")
    missing_type = F.lit("car") if rule == "api" else F.lit(None).cast("string")
    r = r.withColumn("type_key", F.coalesce("vtype", missing_type))
    base = broadcast_if_small(base_rates(rates), SMALL_LOOKUP_ROWS)
    return (r.join(base, "type_key", "left")
            .select("reservation_id",
                    quote_hours("start_time", "end_time", rule).alias("hours"),
                    F.coalesce("base_rate", M.default_rate()).cast(M.RATE).alias("rate"))
            .withColumn("fee", (F.col("hours") * F.col("rate")).cast(M.MONEY)))


def revenue_by_type(fees: DataFrame, fee_col: str = "fee") -> DataFrame:
    """Sessions, total and truncated mean of ``fee_col`` per vehicle type."""
    return (fees.groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 M.money(F.sum(F.coalesce(F.col(fee_col), M.zero_money()))).alias("total_fee"))
            .withColumn("avg_fee", M.truncated_ratio("total_fee", "sessions")))


def dynamic_revenue_by_vehicle_type(sessions: DataFrame, vehicles: DataFrame,
                                    pricing: DataFrame, rates: DataFrame) -> DataFrame:
    """What each vehicle type earns under time-of-day pricing."""
    return revenue_by_type(bill_dynamic(sessions, vehicles, pricing, rates))


def tariff_comparison(sessions: DataFrame, vehicles: DataFrame,
                      pricing: DataFrame, rates: DataFrame) -> DataFrame:
    """Both billing rules over the same closed sessions, per vehicle type."""
    p = priced_sessions(sessions, vehicles, pricing, rates)
    d, f = F.col("dynamic_fee"), F.col("flat_fee")
    return (p.groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 M.money(F.sum(d)).alias("dynamic_total"),
                 M.money(F.sum(f)).alias("flat_total"),
                 F.count_if(d > f).alias("dynamic_higher"),
                 F.count_if(d < f).alias("flat_higher"),
                 F.count_if(d == f).alias("equal")))
