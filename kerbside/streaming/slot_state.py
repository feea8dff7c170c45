"""Slot state and per-floor slot counts kept current from the slot event stream.

The stream is aggregated per slot with the maximum of ``(event_time, seq,
kind)`` in update mode: the state store keeps one row per slot, a
redelivered event changes nothing, and an older event arriving late loses to
the newer one already kept. There is no watermark, because the state is
bounded by the number of slots, not by time.

Each micro-batch's changed slot states are written under
``<out>/slot_updates``; the floor job also writes the counts of the floors
those slots are on under ``<out>/floor_updates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.slots import apply_slot_state, event_kind
from kerbside.operators.common import is_status
from kerbside.streaming.common import (BATCH, latest_per_key, read_parts, read_stream, run_to_end,
                                       write_batch_part)

SLOT_UPDATES = T.StructType([T.StructField("slot_id", T.LongType()),
                             T.StructField("event_time", T.TimestampNTZType()),
                             T.StructField("seq", T.LongType()),
                             T.StructField("last_kind", T.StringType())])


def latest_events(events: DataFrame) -> DataFrame:
    """Streaming aggregate: per slot, its latest known event."""
    known = events.select("slot_id", "event_time", "seq", event_kind().alias("k")).where(F.col("k").isNotNull())
    best = F.max(F.struct("event_time", "seq", "k")).alias("b")
    return known.groupBy("slot_id").agg(best).select(
        "slot_id", F.col("b.event_time").alias("event_time"), F.col("b.seq").alias("seq"),
        F.col("b.k").alias("last_kind"))


def current_latest(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """slot_id -> kind of the latest event, from the written micro-batches."""
    parts = read_parts(spark, out_dir, "slot_updates", SLOT_UPDATES)
    if upto is not None:
        parts = parts.where(F.col(BATCH) <= upto)
    return latest_per_key(parts, ["slot_id"], ["last_kind"])


LATEST = T.StructType([T.StructField("slot_id", T.LongType()), T.StructField("last_kind", T.StringType())])


def read_latest_snapshot(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The newest compacted latest-event snapshot written at or before ``batch_id`` (empty if none)."""
    parts = read_parts(spark, out_dir, "latest", LATEST).where(F.col(BATCH) <= batch_id)
    newest = parts.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return spark.createDataFrame([], LATEST)
    return parts.where(F.col(BATCH) == newest).drop(BATCH)


def floor_counts(states: DataFrame, slots: DataFrame) -> DataFrame:
    """Per floor: total slots and slots by resulting status."""
    s = slots.select("slot_id", "floor_number").join(states, "slot_id")
    return s.groupBy("floor_number").agg(
        F.count(F.lit(1)).alias("total_slots"),
        F.count_if(is_status("status", "Available")).alias("available_slots"),
        F.count_if(is_status("status", "Occupied")).alias("occupied_slots"),
        F.count_if(is_status("status", "Reserved")).alias("reserved_slots"))


def start_slot_state(spark: SparkSession, source: str, out_dir: str, slots: DataFrame | None = None,
                     with_floors: bool = False, checkpoint: str | None = None,
                     max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the slot state stream; with ``with_floors`` also keep floor counts."""
    events = read_stream(spark, source, "slot_events", max_files)
    out = out_dir.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(batch, out, "slot_updates", batch_id)
        if with_floors and slots is not None:
            # Compacted latest event per slot: the previous batch's snapshot
            # with this batch's changed slots replaced, so each batch reads
            # one snapshot rather than every earlier batch.
            previous = read_latest_snapshot(spark, out, batch_id - 1)
            changed = batch.select("slot_id", "last_kind")
            latest = previous.join(changed.select("slot_id"), "slot_id", "left_anti").unionByName(changed)
            write_batch_part(latest, out, "latest", batch_id)
            latest = read_latest_snapshot(spark, out, batch_id)
            changed_floors = (slots.join(changed.select("slot_id"), "slot_id", "left_semi")
                              .select("floor_number").distinct())
            counts = floor_counts(apply_slot_state(slots, latest), slots).join(
                changed_floors, "floor_number", "left_semi")
            write_batch_part(counts, out, "floor_updates", batch_id)

    writer = (latest_events(events).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
              .foreachBatch(per_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def slot_state_result(spark: SparkSession, out_dir: str, slots: DataFrame) -> DataFrame:
    """Every slot's state after the stream has run."""
    return apply_slot_state(slots, current_latest(spark, out_dir))


def run_slot_state_stream(spark: SparkSession, source: str, slots: DataFrame, out_dir: str,
                          checkpoint: str | None = None) -> DataFrame:
    run_to_end(start_slot_state(spark, source, out_dir, checkpoint=checkpoint))
    return slot_state_result(spark, out_dir, slots)


def run_floor_occupancy_stream(spark: SparkSession, source: str, slots: DataFrame, out_dir: str,
                               checkpoint: str | None = None) -> DataFrame:
    run_to_end(start_slot_state(spark, source, out_dir, slots, with_floors=True, checkpoint=checkpoint))
    return floor_counts(slot_state_result(spark, out_dir, slots), slots)
