"""The approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from kerbside.plans import reports
from support import data_dir, duck_connection


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_vehicles_within_five_percent(spark, scale):
    root = data_dir(scale)
    got = {r["report_date"]: r for r in reports.approx_distinct_vehicles_per_day(spark, root).collect()}
    exact = duck_connection(root).execute(
        "SELECT entry_time::DATE, count(DISTINCT record_id), count(DISTINCT vehicle_id) "
        "FROM parking_records GROUP BY 1").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, entries, vehicles in exact:
        assert got[d]["exact_entries"] == entries
        assert abs(got[d]["approx_vehicles"] - vehicles) <= 0.05 * vehicles


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_stay_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    got = {r["vehicle_type"]: r for r in reports.approx_stay_quantiles_by_type(spark, root).collect()}
    stays = duck_connection(root).execute(
        "WITH s AS (SELECT DISTINCT * FROM parking_records WHERE exit_time IS NOT NULL AND exit_time >= entry_time) "
        "SELECT lower(trim(v.vehicle_type)), date_diff('microsecond', s.entry_time, s.exit_time) / 60000000.0 "
        "FROM s JOIN vehicles v USING (vehicle_id)").fetchall()
    by_type: dict[str, list[float]] = {}
    for t, m in stays:
        by_type.setdefault(t, []).append(m)
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t]["stays"] == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            allowed = {round(v, 9) for v in values[lo - 1:hi]}
            assert round(got[t][col], 9) in allowed, (t, q)
