"""Booking admission as requests arrive, so that no slot is ever double-booked.

Booking requests are read as a stream. Each micro-batch decides its new
requests in ``seq`` order:

- a request is refused when a field is missing, its interval does not end
  after it starts, or it starts more than one day before the latest event
  time of all earlier requests (a running maximum over ``seq`` within the
  micro-batch, started from the latest time recorded by earlier ones);
- a request overlapping a stored Active booking, or a booking accepted in an
  earlier micro-batch, is refused;
- the rest are folded per slot in ``seq`` order (``admit_in_order``), so a
  request is accepted exactly when it overlaps no earlier accepted one.

The state is a compacted snapshot written by every micro-batch: the latest
event time seen (``progress``) and the accepted bookings that can still
overlap a request that is not too early (``live``), i.e. those ending after
the latest event time less one day; older ones are dropped, so the state is
bounded by the bookings of roughly the last day. Decisions are written per
micro-batch, partitioned by ``seq`` range, so a redelivered request is found
by reading only the decisions of the ranges its batch touches. A replayed
micro-batch rewrites its own output and skips requests already decided.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.ranking import materialize
from kerbside.functions.scan import running_max_by_seq
from kerbside.functions.text import norm
from kerbside.operators.changes.bookings import admit_in_order
from kerbside.operators.intervals import active_reservations, overlapping_any
from kerbside.streaming.common import BATCH, read_parts, read_stream, run_to_end, write_batch_part

LATE_LIMIT = dt.timedelta(days=1)
DECISIONS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("slot_id", T.LongType()),
                          T.StructField("start_time", T.TimestampNTZType()),
                          T.StructField("end_time", T.TimestampNTZType()),
                          T.StructField("accepted", T.BooleanType()),
                          T.StructField("event_time", T.TimestampNTZType())])
DECISIONS_STORED = T.StructType(list(DECISIONS.fields) + [T.StructField("seq_bucket", T.LongType())])


SEQ_BUCKET = "seq_bucket"
SEQ_BUCKET_WIDTH = 1 << 20
LIVE = T.StructType([T.StructField("slot_id", T.LongType()),
                     T.StructField("start_time", T.TimestampNTZType()),
                     T.StructField("end_time", T.TimestampNTZType())])
PROGRESS = T.StructType([T.StructField("latest", T.TimestampNTZType())])


def decide(new: DataFrame, prior_latest, live: DataFrame, reservations: DataFrame) -> DataFrame:
    """Decisions for booking requests not decided before.

    ``prior_latest`` is the latest event time of all earlier requests (None
    before the first); ``live`` holds bookings accepted earlier that may
    still overlap a request that is not too early.
    """
    b = running_max_by_seq(new, "seq", "event_time", "__batch_prev")
    prior = F.lit(prior_latest).cast("timestamp_ntz") if prior_latest is not None \
        else F.lit(None).cast("timestamp_ntz")
    b = b.withColumn("prev_max", F.greatest(prior, F.col("__batch_prev")))
    limit = F.make_dt_interval(F.lit(LATE_LIMIT.days))
    static_bad = (F.col("slot_id").isNull() | F.col("start_time").isNull() | F.col("end_time").isNull()
                  | (F.col("end_time") <= F.col("start_time"))
                  | (F.col("prev_max").isNotNull() & (F.col("start_time") < F.col("prev_max") - limit)))
    b = b.withColumn("static_bad", F.coalesce(static_bad, F.lit(True)))
    held = (active_reservations(reservations).select("slot_id", "start_time", "end_time")
            .unionByName(live.select("slot_id", "start_time", "end_time")))
    cands = b.where(~F.col("static_bad"))
    clash = overlapping_any(cands, held)
    accepted = admit_in_order(cands.join(clash, "seq", "left_anti").select("seq", "slot_id", "start_time",
                                                                          "end_time"))
    return (b.join(accepted.withColumn("accepted", F.lit(True)), "seq", "left")
            .select("seq", "slot_id", "start_time", "end_time",
                    F.coalesce("accepted", F.lit(False)).alias("accepted"), "event_time"))


def _newest(spark: SparkSession, out: str, part: str, schema, before: int) -> DataFrame:
    """The newest snapshot of ``part`` written by a micro-batch before ``before`` (empty if none)."""
    parts = read_parts(spark, out, part, schema).where(F.col(BATCH) < before)
    newest = parts.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    return parts.where(F.col(BATCH) == newest).drop(BATCH)


def start_admission(spark: SparkSession, requests_source: str, reservations: DataFrame, out_dir: str,
                    checkpoint: str | None = None, max_files: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    out = out_dir.rstrip("/")
    books = (read_stream(spark, requests_source, "api_requests", max_files)
             .where(norm("kind") == "book")
             .select("seq", "event_time", "slot_id", "start_time", "end_time"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(batch.dropDuplicates(["seq"]).withColumn(
            SEQ_BUCKET, F.floor(F.col("seq") / F.lit(SEQ_BUCKET_WIDTH)).cast("long")))
        buckets = [r[0] for r in fresh.select(SEQ_BUCKET).distinct().collect()]
        decided = (read_parts(spark, out, "decisions", DECISIONS_STORED)
                   .where((F.col(BATCH) < batch_id) & F.col(SEQ_BUCKET).isin(buckets)).select("seq"))
        new = fresh.join(decided, "seq", "left_anti").drop(SEQ_BUCKET)
        progress = _newest(spark, out, "progress", PROGRESS, batch_id).first()
        prior_latest = progress["latest"] if progress is not None else None
        live = _newest(spark, out, "live", LIVE, batch_id)
        decisions = materialize(decide(new, prior_latest, live, reservations))
        (decisions.withColumn(SEQ_BUCKET, F.floor(F.col("seq") / F.lit(SEQ_BUCKET_WIDTH)).cast("long"))
         .write.mode("overwrite").partitionBy(SEQ_BUCKET).parquet(f"{out}/decisions/{BATCH}={batch_id}"))
        batch_latest = decisions.agg(F.max("event_time")).first()[0]
        latest = max([t for t in (prior_latest, batch_latest) if t is not None], default=None)
        write_batch_part(spark.createDataFrame([(latest,)], PROGRESS), out, "progress", batch_id)
        kept = live.unionByName(decisions.where("accepted").select("slot_id", "start_time", "end_time"))
        if latest is not None:
            kept = kept.where(F.col("end_time") > F.lit(latest - LATE_LIMIT).cast("timestamp_ntz"))
        write_batch_part(kept, out, "live", batch_id)

    writer = (books.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
              .foreachBatch(per_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def admission_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """One decision per booking request seen so far."""
    d = read_parts(spark, out_dir, "decisions", DECISIONS_STORED)
    return d.select("seq", "slot_id", "start_time", "end_time", "accepted")


def run_admission_stream(spark: SparkSession, requests_source: str, reservations: DataFrame, out_dir: str,
                         checkpoint: str | None = None) -> DataFrame:
    run_to_end(start_admission(spark, requests_source, reservations, out_dir, checkpoint))
    return admission_result(spark, out_dir)
