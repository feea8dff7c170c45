"""Merging repeated accounts and vehicles."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kerbside.functions.text import key_norm
from kerbside.plans.master_data import master_data_merge
from kerbside.sources.tables import TableSet
from support import data_dir


def test_merged_tables_are_unique_and_need_no_second_merge(spark):
    root, out = data_dir("sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merges = master_data_merge(spark, root, out)
    before, after = TableSet(spark, root), TableSet(spark, os.path.join(out, "tables"))
    assert merges.count() > 0
    for table, name in (("users", "email"), ("vehicles", "plate_number")):
        named = after.table(table).where(F.trim(name) != "")
        assert named.groupBy(key_norm(name)).count().where("count > 1").count() == 0
        dropped = merges.where(F.col("table_name") == table)
        assert after.table(table).count() == before.table(table).count() - dropped.count()
    for table, key, entity in (("parking_records", "vehicle_id", "vehicles"), ("reservations", "user_id", "users"),
                               ("vehicles", "user_id", "users"), ("fines", "vehicle_id", "vehicles")):
        dropped = merges.where(F.col("table_name") == entity).select(F.col("dropped_id").alias(key))
        assert after.table(table).join(dropped, key, "left_semi").count() == 0
    assert after.parking_records.count() == before.parking_records.count()
    assert master_data_merge(spark, os.path.join(out, "tables")).count() == 0
