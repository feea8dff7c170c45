"""Intake and export behaviour: schema checks, resumable routing, JSON shape."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kerbside.functions.text import password_hash
from kerbside.plans import intake, ledgers
from kerbside.sources import intake as sources_intake
from kerbside.sources.intake import routed_requests
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.sinks import side_by_side, write_table
from kerbside.sources.tables import SchemaMismatch, read_table
from support import data_dir


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up rates file whose price column landed as text.
    pq.write_table(pa.table({"rate_id": pa.array([1], pa.int64()), "vehicle_type": ["Car"],
                             "price_per_hour": ["100.00"]}), os.path.join(folder, "rates.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "rates")


def test_request_log_intake_resumes_after_last_seq(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = intake.request_log_intake(spark, root, out)
    total = sum(r["requests"] for r in first.collect())
    assert total == routed_requests(spark, out).count() > 0
    second = intake.request_log_intake(spark, root, out)
    assert second.count() == 0
    assert routed_requests(spark, out).count() == total
    kinds = {os.path.basename(p) for p in glob.glob(os.path.join(out, "requests", "run=*", "kind=*"))}
    assert "kind=entry" in kinds and "kind=book" in kinds


def test_stopped_intake_is_repeated_without_duplicates_or_plain_passwords(spark, monkeypatch):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def land(*rows):
        # Made-up requests: seq, hour, password.
        at = lambda hour: dt.datetime(2025, 3, 3, hour)
        names = SCHEMAS["api_requests"].fieldNames()
        given = [dict(seq=s, event_time=at(h), kind="register_user", channel="online", name="N", email=f"{s}@example.test",
                      password=p) for s, h, p in rows]
        part = spark.createDataFrame([tuple(r.get(c) for c in names) for r in given], SCHEMAS["api_requests"])
        part.write.mode("append").parquet(os.path.join(root, "api_requests.parquet"))

    land((1, 9, "open sesame"), (2, 12, None))
    with monkeypatch.context() as stopped:
        stopped.setattr(sources_intake, "_record_progress", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            intake.request_log_intake(spark, root, out)
    assert routed_requests(spark, out).count() == 0
    intake.request_log_intake(spark, root, out)
    land((3, 11, ""))
    assert intake.request_log_intake(spark, root, out).first()["out_of_order"] == 1
    routed = routed_requests(spark, out)
    assert sorted(r["seq"] for r in routed.collect()) == [1, 2, 3]
    hashed = hashlib.sha256(b"open sesame").hexdigest().upper()
    assert {r["seq"]: r["password"] for r in routed.collect()} == {1: "sha256:" + hashed, 2: None, 3: None}
    assert [r[0] for r in routed.where("seq = 1").select(password_hash("password")).collect()] == [hashed]


def test_ledger_json_keeps_nulls_and_exact_values(spark):
    root = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    rows = ledgers.ledger_json_export(spark, root, out)
    lines = [json.loads(line) for f in glob.glob(os.path.join(out, "*.json")) for line in open(f)]
    assert len(lines) == rows.count() > 0
    assert all(len(obj) == len(rows.columns) for obj in lines)
    assert any(obj["plate_number"] is None for obj in lines)
    sample = next(obj for obj in lines if obj["payment_time"])
    assert "T" in sample["payment_time"]
    assert isinstance(sample["amount"], (int, float))
    text = open(glob.glob(os.path.join(out, "*.json"))[0]).readline()
    assert '"amount":' in text and "E" not in text.split('"amount":')[1].split(",")[0]


def test_writes_side_by_side_keep_their_order_and_errors(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = lambda n: lambda: write_table(spark.range(n), f"{folder}/{n}")
    assert [t.count() for t in side_by_side(*map(write, range(1, 7)))] == [1, 2, 3, 4, 5, 6]
    with pytest.raises(AnalysisException):
        side_by_side(write(7), write(1))
