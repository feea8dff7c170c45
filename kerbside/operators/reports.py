"""Aggregate reports over slots, sessions, payments and fines.

Every report aggregates with Spark's partial (map-side) aggregation, so a hot
key such as the gate's stand-in vehicle or the busiest slot is combined
inside each task before the shuffle. Where a report needs a per-vehicle
figure joined to vehicle attributes, the fact is aggregated to one row per
vehicle first and only that joins the vehicles dimension.
"""

from __future__ import annotations

from collections.abc import Iterable
import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import money as M
from kerbside.functions import time as TM
from kerbside.functions.text import canonical, key_norm, norm
from kerbside.operators.common import attach_one_row, paid, payment_type
from kerbside.sources.schemas import PAYMENT_METHODS


def floor_occupancy(slots: DataFrame) -> DataFrame:
    """Per floor: slot counts by status and the percentage available."""
    st = norm("status")
    agg = slots.groupBy("floor_number").agg(
        F.count(F.lit(1)).alias("total_slots"),
        F.count_if(st == "available").alias("available_slots"),
        F.count_if(st == "occupied").alias("occupied_slots"),
        F.count_if(st == "reserved").alias("reserved_slots"))
    pct = F.round(F.col("available_slots").cast("decimal(20,0)") * F.lit(100)
                  / F.col("total_slots").cast("decimal(20,0)"), 2).cast("decimal(5,2)")
    return agg.withColumn("availability_pct", pct)


def _closed_sessions_per_vehicle(sessions: DataFrame) -> DataFrame:
    return (sessions.where(F.col("exit_time").isNotNull())
            .groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.coalesce("fee", M.zero_money())).alias("fees")))


def revenue_by_vehicle_type(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle type over closed sessions: count, stored-fee total, mean.

    ``sessions`` must hold distinct sessions. A missing fee counts as zero,
    in the mean too.
    """
    per_vehicle = _closed_sessions_per_vehicle(sessions)
    v = vehicles.select("vehicle_id", norm("vehicle_type").alias("vehicle_type"))
    return (per_vehicle.join(v, "vehicle_id")
            .groupBy("vehicle_type")
            .agg(F.sum("n").cast("long").alias("total_sessions"),
                 M.money(F.sum("fees")).alias("total_revenue"))
            .withColumn("avg_fee", M.truncated_ratio("total_revenue", "total_sessions")))


def user_summary(users: DataFrame, vehicles: DataFrame, sessions: DataFrame,
                 payments: DataFrame) -> DataFrame:
    """Per user: vehicles, sessions, and Paid total on those sessions.

    ``sessions`` and ``payments`` must be distinct. Only payments that carry
    a session count (including fine payments that carry one); each is
    attributed through its session's vehicle.
    """
    paid_per_session = (paid(payments).where(F.col("record_id").isNotNull())
                        .groupBy("record_id").agg(F.sum("amount").alias("paid")))
    per_vehicle = (sessions.select("record_id", "vehicle_id")
                   .join(paid_per_session, "record_id", "left")
                   .groupBy("vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n_sessions"),
                        F.sum("paid").alias("paid")))
    per_user = (vehicles.where(F.col("user_id").isNotNull())
                .select("vehicle_id", "user_id")
                .join(per_vehicle, "vehicle_id", "left")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("vehicle_count"),
                     F.sum("n_sessions").alias("total_parking"),
                     F.sum("paid").alias("total_paid")))
    return (users.select("user_id", "name", "email", "role", "created_at")
            .join(per_user, "user_id", "left")
            .select("user_id", "name", "email", "role", "created_at",
                    F.coalesce("vehicle_count", F.lit(0)).cast("long").alias("vehicle_count"),
                    F.coalesce("total_parking", F.lit(0)).cast("long").alias("total_parking"),
                    F.coalesce(M.money("total_paid"), M.zero_money()).alias("total_paid")))


def method_label(c: str = "payment_method"):
    return F.coalesce(canonical(c, PAYMENT_METHODS), norm(c))


def revenue_by_payment_method(payments: DataFrame) -> DataFrame:
    """Paid total and count per payment method, largest total first."""
    return (paid(payments).groupBy(method_label().alias("payment_method"))
            .agg(M.money(F.sum("amount")).alias("total_revenue"),
                 F.count(F.lit(1)).alias("transactions"))
            .orderBy(F.desc("total_revenue"), "payment_method"))


def slot_usage(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per slot id, busiest first."""
    return (sessions.groupBy("slot_id")
            .agg(F.count_distinct("record_id").alias("usage_count"))
            .orderBy(F.desc("usage_count"), "slot_id"))


def last_entry_per_vehicle(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Latest entry per plate (case and trailing spaces ignored), newest first."""
    per_vehicle = sessions.groupBy("vehicle_id").agg(F.max("entry_time").alias("last_entry"))
    return (per_vehicle.join(vehicles.select("vehicle_id", key_norm("plate_number").alias("plate_number")),
                             "vehicle_id")
            .groupBy("plate_number").agg(F.max("last_entry").alias("last_entry"))
            .orderBy(F.desc("last_entry"), "plate_number"))


def entries_per_day(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy(F.to_date("entry_time").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("total_vehicles")))


def paid_revenue_per_day(payments: DataFrame) -> DataFrame:
    return (paid(payments).groupBy(F.to_date("payment_time").alias("report_date"))
            .agg(M.money(F.sum("amount")).alias("total_revenue")))


def daily_totals(sessions: DataFrame, payments: DataFrame,
                 dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Per day: entries and Paid revenue by payment date, zero where none.

    ``sessions`` and ``payments`` must be distinct. Without ``dates`` the
    days are those with an entry or a Paid payment.
    """
    e = entries_per_day(sessions)
    r = paid_revenue_per_day(payments)
    out = e.join(r, "report_date", "full_outer")
    if dates is not None:
        spine = sessions.sparkSession.createDataFrame(
            [(d,) for d in dates], "report_date date")
        out = spine.join(out, "report_date", "left")
    return out.select("report_date",
                      F.coalesce("total_vehicles", F.lit(0)).cast("long").alias("total_vehicles"),
                      F.coalesce("total_revenue", M.zero_money()).alias("total_revenue"))


def dashboard_kpis(slots: DataFrame, payments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row: available and occupied slots, Paid revenue, registered vehicles.

    The three inputs are tagged and unioned so one global aggregation reads
    them all; ``payments`` must be distinct.
    """
    empty_amount = F.lit(None).cast("decimal(8,2)")
    u = (slots.select(F.lit("slot").alias("src"), norm("status").alias("st"),
                      empty_amount.alias("amount"))
         .unionByName(paid(payments).select(F.lit("pay").alias("src"),
                                            F.lit(None).cast("string").alias("st"),
                                            F.col("amount")))
         .unionByName(vehicles.select(F.lit("veh").alias("src"),
                                      F.lit(None).cast("string").alias("st"),
                                      empty_amount.alias("amount"))))
    src = F.col("src")
    return u.agg(
        F.count_if((src == "slot") & (F.col("st") == "available")).alias("available_slots"),
        F.count_if((src == "slot") & (F.col("st") == "occupied")).alias("occupied_slots"),
        F.coalesce(M.money(F.sum(F.when(src == "pay", F.col("amount")))),
                   M.zero_money()).alias("paid_revenue"),
        F.count_if(src == "veh").alias("registered_vehicles"))


def _sum_if(cond, amount: str = "amount"):
    return F.coalesce(M.money(F.sum(F.when(cond, F.col(amount)))), M.zero_money())


def payment_summary(ledger: DataFrame) -> DataFrame:
    """Summary tiles of a payment ledger (one row)."""
    st, method = norm("status"), norm("payment_method")
    return ledger.agg(
        _sum_if(st == "paid").alias("paid_total"),
        F.count_if(st == "paid").alias("paid_count"),
        _sum_if(st == "pending").alias("pending_total"),
        F.count_if(st == "pending").alias("pending_count"),
        F.count_if(method == "cash").alias("cash_count"),
        F.count_if(method.isin("card", "online")).alias("card_online_count"))


def fine_summary(ledger: DataFrame) -> DataFrame:
    """Summary tiles of a fine ledger (one row)."""
    st = norm("status")
    return ledger.agg(
        _sum_if(st == "unpaid").alias("unpaid_total"),
        F.count_if(st == "unpaid").alias("unpaid_count"),
        _sum_if(st == "paid").alias("paid_total"),
        F.count_if(st == "paid").alias("paid_count"),
        F.count(F.lit(1)).alias("total_count"))


def distinct_floors(slots: DataFrame) -> DataFrame:
    """Floors that have slots, in numeric order."""
    return slots.select("floor_number").distinct().orderBy("floor_number")


def hourly_entries(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy(F.to_date("entry_time").alias("report_date"),
                             F.hour("entry_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def daily_peak_hour(sessions: DataFrame) -> DataFrame:
    """Per day, the hour with the most entries (earliest on ties), as 'H:00'.

    The winner is the maximum of (count, -hour) per day, an ordinary
    aggregate, so no window over a day's rows is needed.
    """
    best = (hourly_entries(sessions).groupBy("report_date")
            .agg(F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("b")))
    return best.select("report_date",
                       TM.hour_label(-F.col("b.neg_hour")).alias("peak_hour"),
                       F.col("b.n").alias("peak_entries"))


def revenue_by_payment_type_daily(payments: DataFrame) -> DataFrame:
    """Paid revenue per day split into parking, reservation and fine payments."""
    return (paid(payments)
            .groupBy(F.to_date("payment_time").alias("report_date"),
                     payment_type().alias("payment_type"))
            .agg(M.money(F.sum("amount")).alias("revenue"),
                 F.count(F.lit(1)).alias("payments")))


def frequent_vehicles_top_k(sessions: DataFrame, vehicles: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicle ids with the most distinct sessions, with their share.

    ``sessions`` must be distinct. The top k is taken with a distributed
    ordered take over the per-vehicle counts.
    """
    per_vehicle = sessions.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("sessions"))
    total = sessions.agg(F.count(F.lit(1)).alias("__total"))
    top = per_vehicle.orderBy(F.desc("sessions"), "vehicle_id").limit(k)
    return (attach_one_row(top, total)
            .join(vehicles.select("vehicle_id", "plate_number"), "vehicle_id", "left")
            .select("vehicle_id", "plate_number", "sessions",
                    (F.col("sessions") / F.col("__total")).alias("share")))


def approx_distinct_vehicles_per_day(sessions: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact entries and a HyperLogLog estimate of distinct vehicles per day.

    ``sessions`` must be distinct, so one aggregation per day serves both
    figures (one sketch per day, not one per session). With 2**14 registers the
    relative standard deviation is under 1% on busy days, and days with few
    vehicles are listed rather than estimated inside the sketch.
    """
    return (sessions.groupBy(F.to_date("entry_time").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("exact_entries"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", sketch_bits)).cast("double").alias("approx_vehicles")))


def approx_stay_quantiles_by_type(sessions: DataFrame, vehicles: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile stay minutes per vehicle type.

    ``percentile_approx`` returns stay lengths of the group whose rank error
    is at most 1/accuracy of the group size. ``sessions`` must be distinct.
    """
    stays = (sessions.where(F.col("exit_time").isNotNull()
                            & (F.col("exit_time") >= F.col("entry_time")))
             .select("vehicle_id",
                     (TM.micros_between("entry_time", "exit_time") / F.lit(60_000_000.0)).alias("m")))
    v = vehicles.select("vehicle_id", norm("vehicle_type").alias("vehicle_type"))
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return (stays.join(v, "vehicle_id").groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("vehicle_type", "stays",
                    F.col("q")[0].alias("p50_minutes"),
                    F.col("q")[1].alias("p90_minutes"),
                    F.col("q")[2].alias("p99_minutes")))


def _types(vehicles: DataFrame, rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (vehicles.select(norm("vehicle_type").alias("vehicle_type")),
            rates.select(norm("vehicle_type").alias("vehicle_type")))


def all_vehicle_types(vehicles: DataFrame, rates: DataFrame) -> DataFrame:
    """Types registered on a vehicle or priced in the rate card."""
    v, r = _types(vehicles, rates)
    return v.union(r).distinct()


def priced_vehicle_types(vehicles: DataFrame, rates: DataFrame) -> DataFrame:
    """Types both registered and priced."""
    v, r = _types(vehicles, rates)
    return v.intersect(r)


def unpriced_vehicle_types(vehicles: DataFrame, rates: DataFrame) -> DataFrame:
    """Registered types with no rate."""
    v, r = _types(vehicles, rates)
    return v.subtract(r)


def slot_turnover_by_floor(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Per day with entries and per floor: sessions per slot and the share of slots used at least once.

    ``sessions`` must be distinct. Sessions on unknown slots count on no
    floor. The floors, a short list, are attached to each day as one value.
    """
    used = (sessions.groupBy(F.to_date("entry_time").alias("report_date"), "slot_id").agg(F.count(F.lit(1)).alias("sessions")))
    found = used.join(slots.select("slot_id", "floor_number"), "slot_id").select(
        "report_date", "floor_number", F.lit(0).cast("long").alias("slots"), "sessions", F.lit(1).alias("used"))
    floors = slots.groupBy("floor_number").agg(F.count(F.lit(1)).alias("slots")).agg(
        F.collect_list(F.struct("floor_number", "slots")).alias("floors"))
    days = attach_one_row(used.select("report_date").distinct(), floors).select("report_date", F.inline("floors"))
    every = days.withColumn("sessions", F.lit(0).cast("long")).withColumn("used", F.lit(0)).unionByName(found)
    share = lambda c: F.col(c).cast("double") / F.col("slots")
    return (every.groupBy("report_date", "floor_number")
            .agg(F.sum("slots").alias("slots"), F.sum("sessions").alias("sessions"), F.sum("used").alias("used_slots"))
            .select("report_date", "floor_number", "slots", "sessions", share("sessions").alias("sessions_per_slot"),
                    "used_slots", (share("used_slots") * 100).alias("used_pct")))
