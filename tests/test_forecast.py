"""The demand forecast: its error on held-out days, and that these days do not reach it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kerbside.operators.forecast import hourly_demand_forecast
from kerbside.sources.tables import TableSet
from support import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_beats_the_count_of_two_weeks_before(spark, scale):
    sessions = TableSet(spark, data_dir(scale)).records
    counts = {}
    for r in sessions.select("entry_time").collect():
        hour = r[0].replace(minute=0, second=0, microsecond=0)
        counts[hour] = counts.get(hour, 0) + 1
    rows = [r for r in hourly_demand_forecast(sessions).collect() if r["actual_entries"] is not None]
    assert len(rows) == 14 * 24 and all(r["actual_entries"] == counts.get(r["hour_start"], 0) for r in rows)
    error = sum(abs(r["forecast_entries"] - r["actual_entries"]) for r in rows)
    repeat = sum(abs(counts.get(r["hour_start"] - dt.timedelta(days=14), 0) - r["actual_entries"]) for r in rows)
    assert error <= 0.95 * repeat


def test_test_days_do_not_reach_their_own_forecast(spark):
    sessions = TableSet(spark, data_dir("sf0.001")).records.select("entry_time")
    last = sessions.agg(F.max("entry_time")).first()[0]
    extra = spark.createDataFrame([(last,)] * 500, "entry_time timestamp_ntz")
    forecast = lambda s: sorted(tuple(r) for r in hourly_demand_forecast(s).where("actual_entries is not null")
                                .select("hour_start", "forecast_entries").collect())
    assert forecast(sessions) == forecast(sessions.unionByName(extra))


def test_short_and_empty_histories(spark):
    none = spark.createDataFrame([], "entry_time timestamp_ntz")
    assert hourly_demand_forecast(none).count() == 0
    one = spark.createDataFrame([(dt.datetime(2024, 3, 4, 8, 30),)], "entry_time timestamp_ntz")
    rows = {r["hour_start"]: r for r in hourly_demand_forecast(one).collect()}
    assert len(rows) == 21 * 24
    assert rows[dt.datetime(2024, 3, 4, 8)]["actual_entries"] == 1
    assert rows[dt.datetime(2024, 3, 4, 8)]["forecast_entries"] == 0.0
    assert rows[dt.datetime(2024, 3, 11, 8)]["forecast_entries"] == 1.0
