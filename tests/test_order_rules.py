"""Bulk changes whose outcome depends on long chains of earlier ones, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from kerbside.operators import changes
from kerbside.operators.reports import approx_distinct_vehicles_per_day
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.sinks import write_snapshot_table
from kerbside.sources.tables import TableSet

NOON = dt.datetime(2025, 3, 3, 12)


def table(spark, name, rows):
    """Made-up rows given as dictionaries; columns left out are null."""
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def requests(spark, kind, rows):
    return table(spark, "api_requests", [
        {"seq": k + 1, "event_time": NOON, "kind": kind, "channel": "online", **r} for k, r in enumerate(rows)])


def test_snapshot_tables_read_back(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    entry = {"record_id": 1, "vehicle_id": 1, "slot_id": 1, "entry_time": NOON}
    write_snapshot_table("parking_records", table(spark, "parking_records", [entry]), folder)
    write_snapshot_table("payments", table(spark, "payments", []), folder)
    tables = TableSet(spark, folder)
    assert tables.parking_records.schema.simpleString() == SCHEMAS["parking_records"].simpleString()
    assert (tables.parking_records.count(), tables.payments.count()) == (1, 0)


def test_quiet_days_are_estimated_well(spark):
    days = [{"record_id": 20 * d + v, "vehicle_id": 1000 * d + v, "slot_id": 1, "entry_time": NOON + dt.timedelta(days=d)}
            for d in range(300) for v in range(5 + d % 16)]
    for row in approx_distinct_vehicles_per_day(table(spark, "parking_records", days)).collect():
        assert abs(row["approx_vehicles"] - row["exact_entries"]) <= 0.05 * row["exact_entries"]
