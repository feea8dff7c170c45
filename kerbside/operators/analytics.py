"""The daily report and its upsert into the ``analytics`` table.

The report covers every active date in one job (dates with an entry or a
Paid payment) instead of one date per call. The upsert is a full outer join
of the stored rows with the fresh ones on ``report_date``: a fresh value
replaces the stored one even when it is null (a day without entries has a
null peak hour), and new dates get ids above the highest stored id in date
order. Applying the same fresh rows twice gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import money as M
from kerbside.functions.ranking import rank_by_key
from kerbside.functions.text import norm
from kerbside.operators import reports as R
from kerbside.operators.common import attach_one_row

ANALYTICS_COLUMNS = ("analytics_id", "report_date", "total_vehicles", "total_revenue",
                     "peak_hour", "occupancy_rate", "ev_usage_count", "vip_usage_count",
                     "generated_at")


def daily_report(sessions: DataFrame, payments: DataFrame, slots: DataFrame,
                 vehicles: DataFrame) -> DataFrame:
    """Per active date: entries, Paid revenue, peak hour, turnover rate, EV entries.

    ``sessions`` and ``payments`` must be distinct. The occupancy rate is
    entries per 100 slots (0 with no slots) and is not clamped.
    """
    totals = R.daily_totals(sessions, payments)
    peak = R.daily_peak_hour(sessions).select("report_date", "peak_hour")
    per_day_vehicle = (sessions.groupBy(F.to_date("entry_time").alias("report_date"), "vehicle_id")
                       .agg(F.count(F.lit(1)).alias("n")))
    ev = (per_day_vehicle.join(vehicles.where(norm("vehicle_type") == "ev").select("vehicle_id"),
                               "vehicle_id", "left_semi")
          .groupBy("report_date").agg(F.sum("n").alias("ev_usage_count")))
    n_slots = slots.agg(F.count(F.lit(1)).alias("__slots"))
    out = (totals.join(peak, "report_date", "left").join(ev, "report_date", "left"))
    out = attach_one_row(out, n_slots)
    rate = F.when(F.col("__slots") > 0,
                  F.col("total_vehicles").cast("double") / F.col("__slots") * F.lit(100.0)).otherwise(F.lit(0.0))
    return out.select("report_date", "total_vehicles", "total_revenue", "peak_hour",
                      rate.alias("occupancy_rate"),
                      F.coalesce("ev_usage_count", F.lit(0)).cast("long").alias("ev_usage_count"))


def daily_report_calendar(sessions: DataFrame, payments: DataFrame, slots: DataFrame, vehicles: DataFrame,
                          first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """The daily report for every date from ``first_date`` to ``last_date``, idle days as zeros without a peak hour.

    A missing bound is the first or last date with an entry or a Paid
    payment. ``sessions`` and ``payments`` must be distinct, and all ``payments`` Paid.
    """
    times = sessions.select(F.to_date("entry_time").alias("d")).unionByName(payments.select(F.to_date("payment_time").alias("d")))
    span = times.agg(F.coalesce(F.lit(first_date), F.min("d")).alias("first"), F.coalesce(F.lit(last_date), F.max("d")).alias("last"))
    dates = span.where(F.col("first") <= F.col("last")).select(F.explode(F.sequence("first", "last")).alias("report_date"))
    report = dates.join(daily_report(sessions, payments, slots, vehicles), "report_date", "left")
    return report.select("report_date", F.coalesce("total_vehicles", F.lit(0).cast("long")).alias("total_vehicles"),
                         F.coalesce("total_revenue", M.zero_money()).alias("total_revenue"), "peak_hour",
                         F.coalesce("occupancy_rate", F.lit(0.0)).alias("occupancy_rate"),
                         F.coalesce("ev_usage_count", F.lit(0).cast("long")).alias("ev_usage_count"))


def _new_ids(existing: DataFrame, new_dates: DataFrame) -> DataFrame:
    """report_date -> analytics_id for dates not yet stored, in date order."""
    top = existing.agg(F.coalesce(F.max("analytics_id"), F.lit(0)).cast("long").alias("__top"))
    ranked = rank_by_key(new_dates.select("report_date", F.unix_date("report_date").cast("long").alias("__d")),
                         "__d", "__k")
    return (attach_one_row(ranked, top)
            .select("report_date", (F.col("__top") + F.col("__k")).alias("new_id")))


def upsert_analytics(existing: DataFrame, fresh: DataFrame, generated_at,
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    """Merge fresh daily rows into the stored analytics table by date.

    ``columns`` names the measures to set on stored dates (all fresh
    measures and the generation time when None). New dates get every fresh
    measure, nulls for missing ones, zero counts and ``generated_at``.
    """
    full = columns is None
    measures = [c for c in ("total_vehicles", "total_revenue", "peak_hour", "occupancy_rate",
                            "ev_usage_count") if c in fresh.columns]
    set_cols = tuple(measures) if full else tuple(columns)
    f = fresh.select("report_date", *[F.col(c).alias(f"__f_{c}") for c in measures]).withColumn(
        "__fresh", F.lit(True))
    new_dates = f.join(existing.select("report_date"), "report_date", "left_anti").select("report_date")
    ids = _new_ids(existing, new_dates)
    j = existing.join(f, "report_date", "full_outer").join(ids, "report_date", "left")
    is_fresh = F.col("__fresh").isNotNull()
    is_new = F.col("new_id").isNotNull()
    gen = F.lit(generated_at).cast("timestamp_ntz")
    defaults = {"total_vehicles": F.lit(0).cast("long"), "total_revenue": M.zero_money(),
                "peak_hour": F.lit(None).cast("string"), "occupancy_rate": F.lit(None).cast("double"),
                "ev_usage_count": F.lit(0).cast("long")}
    out = []
    for c in ANALYTICS_COLUMNS:
        if c == "analytics_id":
            e = F.when(is_new, F.col("new_id")).otherwise(F.col(c))
        elif c == "report_date":
            e = F.col(c)
        elif c == "vip_usage_count":
            e = F.when(is_new, F.lit(0).cast("long")).otherwise(F.col(c))
        elif c == "generated_at":
            e = F.when(is_new | (is_fresh & F.lit(full)), gen).otherwise(F.col(c))
        elif c in measures and (c in set_cols):
            e = F.when(is_fresh, F.col(f"__f_{c}")).otherwise(F.col(c))
        else:
            e = F.when(is_new, defaults[c] if c not in measures else F.col(f"__f_{c}")).otherwise(F.col(c))
        out.append(e.cast(existing.schema[c].dataType).alias(c))
    return j.select(*out)


def refresh_analytics(existing: DataFrame, sessions: DataFrame, payments: DataFrame,
                      slots: DataFrame, vehicles: DataFrame, as_of) -> DataFrame:
    """Recompute the report for every active date and upsert it in full."""
    fresh = daily_report(sessions, payments, slots, vehicles)
    return upsert_analytics(existing, fresh, as_of)


def partial_upsert_analytics(existing: DataFrame, sessions: DataFrame, payments: DataFrame,
                             as_of) -> DataFrame:
    """Upsert only entry counts and Paid revenue; other stored measures stay."""
    fresh = R.daily_totals(sessions, payments)
    return upsert_analytics(existing, fresh, as_of, ("total_vehicles", "total_revenue"))
