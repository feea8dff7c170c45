"""Streaming jobs across a restart equal their batch counterparts.

Each test splits a landed table into two files: the first is streamed, the
query stops, the second file lands (with some rows of the first delivered
again), and the query restarts from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kerbside.operators import reports as R
from kerbside.operators import slots as SL
from kerbside.operators.analytics import upsert_analytics
from kerbside.sources.tables import TableSet
from kerbside.streaming import admission, daily_totals, settlements, slot_state
from kerbside.streaming.common import run_to_end
from support import data_dir
import sequential_model as M


def _split(root: str, table: str, key: str, folder: str) -> str:
    """Write the table as two files: rows up to the median key, then the rest plus a few repeats."""
    src = os.path.join(folder, table)
    os.makedirs(src)
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    cut = pc.approximate_median(t[key]).as_py()
    first = t.filter(pc.less_equal(t[key], cut))
    pq.write_table(first, os.path.join(src, "part-1.parquet"))
    second = t.filter(pc.greater(t[key], cut))
    repeats = first.slice(0, min(50, first.num_rows))
    return src, second, repeats


def _land(src: str, second, repeats) -> None:
    pq.write_table(pa.concat_tables([second, repeats]), os.path.join(src, "part-2.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_slot_state_stream_restart(spark, scale):
    root = data_dir(scale)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, second, repeats = _split(root, "slot_events", "seq", work)
    t = TableSet(spark, root)
    out = os.path.join(work, "out")
    run_to_end(slot_state.start_slot_state(spark, src, out, t.parking_slots, with_floors=True))
    _land(src, second, repeats)
    run_to_end(slot_state.start_slot_state(spark, src, out, t.parking_slots, with_floors=True))
    got = slot_state.slot_state_result(spark, out, t.parking_slots)
    assert _rows(got) == _rows(SL.slot_state(t.parking_slots, t.slot_events))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_totals_stream_restart(spark, scale):
    root = data_dir(scale)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rsrc, rsecond, rrep = _split(root, "parking_records", "record_id", work)
    psrc, psecond, prep = _split(root, "payments", "payment_id", work)
    out = os.path.join(work, "out")
    t = TableSet(spark, root)
    keep = {"analytics": t.analytics, "generated_at": dt.datetime(2025, 7, 1)}
    run_to_end(daily_totals.start_daily_totals(spark, rsrc, psrc, out, **keep))
    _land(rsrc, rsecond, rrep)
    _land(psrc, psecond, prep)
    run_to_end(daily_totals.start_daily_totals(spark, rsrc, psrc, out, **keep))
    want = R.daily_totals(t.records, t.payments_distinct)
    assert _rows(daily_totals.daily_totals_result(spark, out)) == _rows(want)
    measures = ("report_date", "total_vehicles", "total_revenue")
    kept = daily_totals.current_analytics(spark, out, t.analytics)
    whole = upsert_analytics(t.analytics, want, keep["generated_at"], measures[1:])
    assert _rows(kept.select(*measures)) == _rows(whole.select(*measures))


def _admission_model(root: str) -> dict[int, bool]:
    held: dict[int, list] = {}
    for r in M.rows(root, "SELECT * FROM reservations WHERE lower(trim(status)) = 'active'"):
        held.setdefault(r["slot_id"], []).append((r["start_time"], r["end_time"]))
    out, latest = {}, None
    for r in M.requests(root, "book"):
        s, e, slot = r["start_time"], r["end_time"], r["slot_id"]
        ok = (None not in (s, e, slot) and e > s
              and (latest is None or s >= latest - dt.timedelta(days=1))
              and not any(M.overlaps((s, e), h) for h in held.get(slot, [])))
        if ok:
            held.setdefault(slot, []).append((s, e))
        out[r["seq"]] = ok
        latest = r["event_time"] if latest is None else max(latest, r["event_time"])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admission_stream_restart_matches_sequential_model(spark, scale):
    root = data_dir(scale)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, second, repeats = _split(root, "api_requests", "seq", work)
    t = TableSet(spark, root)
    out = os.path.join(work, "out")
    run_to_end(admission.start_admission(spark, src, t.reservations, out))
    _land(src, second, repeats)
    run_to_end(admission.start_admission(spark, src, t.reservations, out))
    got = {r["seq"]: r["accepted"] for r in admission.admission_result(spark, out).collect()}
    assert got == _admission_model(root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_settlement_stream_restart(spark, scale):
    """Stopped half-way and started again with repeated requests, the stream ends with the same analytics as one run."""
    root = data_dir(scale)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, second, repeats = _split(root, "api_requests", "seq", work)
    t = TableSet(spark, root)
    tables = (t.payments, t.parking_records, t.analytics)
    when, out = dt.datetime(2025, 7, 1), os.path.join(work, "out")
    run_to_end(settlements.start_settlements(spark, src, *tables, out, when))
    halfway = _rows(daily_totals.current_analytics(spark, out, t.analytics))
    _land(src, second, repeats)
    got = _rows(settlements.run_settlement_analytics_stream(spark, src, *tables, out, when))
    whole = _rows(settlements.run_settlement_analytics_stream(spark, src, *tables, os.path.join(work, "whole"), when))
    without_ids = lambda rows: sorted(r[1:] for r in rows)
    assert without_ids(got) == without_ids(whole)
    assert halfway != got and halfway != _rows(t.analytics)
