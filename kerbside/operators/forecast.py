"""Demand forecast from the weekly rhythm of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import time as TM
from kerbside.functions.ranking import materialize

DAY = 24
WEEK = 7 * DAY


def hourly_demand_forecast(sessions: DataFrame, test_days: int = 14, ahead_days: int = 7, weeks: int = 8) -> DataFrame:
    """``(hour_start, actual_entries, forecast_entries)`` for the last ``test_days`` dates and ``ahead_days`` after them.

    An hour's forecast is the mean of the same hour of the week over the
    ``weeks`` weeks before the period, or over as many as there are; idle
    hours count as zero. The test days are forecast from what came before
    them only, so their error is that of a real forecast. ``sessions`` must be
    distinct. Without any history the forecast is zero; no sessions give no rows.
    """
    # One row per hour from here on, however many sessions there are.
    counts = materialize(sessions.groupBy(TM.hours_since_epoch("entry_time").alias("hour"))
                         .agg(F.count(F.lit(1)).alias("entries")).where("hour is not null"))
    span = counts.agg((F.floor(F.min("hour") / DAY) * DAY).alias("first"), ((F.floor(F.max("hour") / DAY) + 1) * DAY).alias("end"))
    period = lambda origin, until, measured: F.struct(origin.alias("origin"), until.alias("until"), F.lit(measured).alias("measured"))
    periods = span.where("end is not null").select("first", F.explode(F.array(
        period(F.col("end") - test_days * DAY, F.col("end"), True),
        period(F.col("end"), F.col("end") + ahead_days * DAY, False))).alias("p")).select("first", "p.*")

    begin = F.greatest("first", F.col("origin") - weeks * WEEK)
    past = periods.where(F.col("first") < F.col("origin")).select(
        "origin", F.explode(F.sequence(begin, F.col("origin") - 1)).alias("hour"))
    rhythm = (past.join(counts, "hour", "left").groupBy("origin", F.pmod("hour", F.lit(WEEK)).alias("hour_of_week"))
              .agg(F.avg(F.coalesce("entries", F.lit(0))).alias("usual")))

    hours = periods.select("origin", "measured", F.explode(F.sequence(F.col("origin"), F.col("until") - 1)).alias("hour"))
    return (hours.withColumn("hour_of_week", F.pmod("hour", F.lit(WEEK)))
            .join(rhythm, ["origin", "hour_of_week"], "left").join(counts, "hour", "left")
            .select(TM.from_epoch_hours("hour").alias("hour_start"),
                    F.when(F.col("measured"), F.coalesce("entries", F.lit(0).cast("long"))).alias("actual_entries"),
                    F.coalesce("usual", F.lit(0.0)).alias("forecast_entries")))
