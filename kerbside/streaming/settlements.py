"""Daily analytics kept current while payments are settled.

Settlement requests are read as a stream. Each micro-batch decides its
requests by the settlement rule, notes which payments became Paid, and
recomputes entries and revenue of only the dates those payments fall on. A
payment becomes Paid once, whatever is delivered again later; a replayed
micro-batch replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.text import norm
from kerbside.operators.analytics import upsert_analytics
from kerbside.operators.changes.money import settle
from kerbside.operators.common import paid
from kerbside.operators.reports import daily_totals
from kerbside.streaming.common import BATCH, read_parts, read_stream, run_to_end, write_batch_part
from kerbside.streaming.daily_totals import current_analytics

SETTLED = T.StructType([T.StructField("payment_id", T.LongType()), T.StructField("amount", T.DecimalType(18, 2)),
                        T.StructField("payment_time", T.TimestampNTZType())])


def _on(column: str, dates: list[dt.date]) -> Column:
    """``column`` falls on one of ``dates``; the bounds around them reach the scan."""
    first, after = (F.lit(d).cast("timestamp_ntz") for d in (min(dates), max(dates) + dt.timedelta(days=1)))
    return (F.col(column) >= first) & (F.col(column) < after) & F.to_date(column).isin(dates)


def start_settlements(spark: SparkSession, requests_source: str, payments: DataFrame, sessions: DataFrame,
                      analytics: DataFrame, out_dir: str, generated_at, checkpoint: str | None = None,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``payments`` and ``sessions`` are the stored tables, copies included."""
    out = out_dir.rstrip("/")
    requests = read_stream(spark, requests_source, "api_requests", max_files).where(norm("kind") == "settle")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_parts(spark, out, "settled", SETTLED).where(F.col(BATCH) < batch_id)
        became = settle(batch, payments).events["paid_events"].join(earlier.select("payment_id"), "payment_id", "left_anti")
        write_batch_part(became, out, "settled", batch_id)
        settled = read_parts(spark, out, "settled", SETTLED).where(F.col(BATCH) <= batch_id)
        # One batch of requests touches few dates.
        touched = [r[0] for r in settled.where(F.col(BATCH) == batch_id).select(F.to_date("payment_time")).distinct().collect()]
        if not touched:
            return
        now_paid = (paid(payments).where(_on("payment_time", touched)).dropDuplicates(["payment_id"])
                    .select(*SETTLED.fieldNames())
                    .unionByName(settled.where(_on("payment_time", touched)).select(*SETTLED.fieldNames()))
                    .withColumn("status", F.lit("Paid")))
        entered = sessions.where(_on("entry_time", touched)).dropDuplicates(["record_id"])
        merged = upsert_analytics(current_analytics(spark, out, analytics, batch_id), daily_totals(entered, now_paid),
                                  generated_at, ("total_vehicles", "total_revenue"))
        write_batch_part(merged, out, "analytics", batch_id)

    writer = (requests.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint or f"{out}/_checkpoint").foreachBatch(per_batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_settlement_analytics_stream(spark: SparkSession, requests_source: str, payments: DataFrame, sessions: DataFrame,
                                    analytics: DataFrame, out_dir: str, generated_at) -> DataFrame:
    """Run the stream to the end and return the analytics table as it then stands."""
    run_to_end(start_settlements(spark, requests_source, payments, sessions, analytics, out_dir, generated_at))
    return current_analytics(spark, out_dir, analytics)
