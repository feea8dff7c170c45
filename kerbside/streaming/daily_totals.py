"""Daily entry counts and Paid revenue kept current from session and payment streams.

The two streams are reduced to facts ``(kind, id, report_date, amount)``:
one per session entry and one per Paid payment. Each micro-batch appends its
facts under ``<out>/facts``, partitioned by report date, then recomputes the
totals of only the dates it touched from all facts of those dates (partition
pruning keeps that to the touched dates). Because totals are recomputed from
distinct facts, a redelivered row counts once, and a late row, however
late, reaches its own date; no streaming state grows with the number of
sessions or payments.

Each micro-batch also upserts the totals of its dates (entries and revenue
only) into the analytics table as the last micro-batch left it, and writes
the result as a new snapshot, so that analytics are current while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions import money as M
from kerbside.functions.ranking import materialize
from kerbside.operators.analytics import upsert_analytics
from kerbside.operators.common import is_status
from kerbside.streaming.common import (latest_per_key, read_parts, read_stream, run_to_end,
                                       write_batch_part)

FACTS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
                      T.StructField("amount", T.DecimalType(8, 2)),
                      T.StructField("report_date", T.DateType())])
TOTALS = T.StructType([T.StructField("report_date", T.DateType()),
                       T.StructField("total_vehicles", T.LongType()),
                       T.StructField("total_revenue", T.DecimalType(18, 2))])


def facts_of(records: DataFrame, payments: DataFrame) -> DataFrame:
    """Entry facts and Paid-payment facts of two (streaming) frames."""
    entries = records.select(F.lit("entry").alias("kind"), F.col("record_id").alias("id"),
                             F.lit(None).cast("decimal(8,2)").alias("amount"),
                             F.to_date("entry_time").alias("report_date"))
    paid = (payments.where(is_status("status", "Paid"))
            .select(F.lit("paid").alias("kind"), F.col("payment_id").alias("id"), F.col("amount"),
                    F.to_date("payment_time").alias("report_date")))
    return entries.unionByName(paid)


def totals_of(facts: DataFrame) -> DataFrame:
    d = facts.dropDuplicates(["kind", "id"])
    return d.groupBy("report_date").agg(
        F.count_if(F.col("kind") == "entry").alias("total_vehicles"),
        F.coalesce(M.money(F.sum(F.when(F.col("kind") == "paid", F.col("amount")))),
                   M.zero_money()).alias("total_revenue"))


def start_daily_totals(spark: SparkSession, records_source: str, payments_source: str, out_dir: str,
                       checkpoint: str | None = None, max_files: int | None = None,
                       available_now: bool = True, analytics: DataFrame | None = None,
                       generated_at=None) -> StreamingQuery:
    """Start the stream; with ``analytics``, keep a copy of that table current, new dates marked ``generated_at``."""
    out = out_dir.rstrip("/")
    facts = facts_of(read_stream(spark, records_source, "parking_records", max_files),
                     read_stream(spark, payments_source, "payments", max_files))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(batch.dropDuplicates(["kind", "id"]))
        fresh.write.mode("overwrite").partitionBy("report_date").parquet(f"{out}/facts/batch_id={batch_id}")
        # A batch touches few dates; filtering on them as literals prunes the
        # fact partitions of every other date.
        touched = [r[0] for r in fresh.select("report_date").distinct().collect()]
        relevant = (read_parts(spark, out, "facts", FACTS)
                    .where((F.col("batch_id") <= batch_id) & F.col("report_date").isin(touched)))
        write_batch_part(totals_of(relevant.drop("batch_id")), out, "totals", batch_id)
        if analytics is not None:
            totals = read_parts(spark, out, "totals", TOTALS).where(F.col("batch_id") == batch_id).drop("batch_id")
            merged = upsert_analytics(current_analytics(spark, out, analytics, batch_id), totals, generated_at,
                                      ("total_vehicles", "total_revenue"))
            write_batch_part(merged, out, "analytics", batch_id)

    writer = (facts.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
              .foreachBatch(per_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_analytics(spark: SparkSession, out_dir: str, analytics: DataFrame, before: int | None = None) -> DataFrame:
    """The analytics table as the last micro-batch (``before`` a given one) left it; ``analytics`` if there is none."""
    parts = read_parts(spark, out_dir, "analytics", analytics.schema)
    if before is not None:
        parts = parts.where(F.col("batch_id") < before)
    last = parts.agg(F.max("batch_id")).first()[0]
    return analytics if last is None else parts.where(F.col("batch_id") == last).drop("batch_id")


def daily_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per date, from the latest micro-batch that touched each date."""
    parts = read_parts(spark, out_dir, "totals", TOTALS)
    return latest_per_key(parts, ["report_date"], ["total_vehicles", "total_revenue"])


def run_daily_totals_stream(spark: SparkSession, records_source: str, payments_source: str,
                            analytics: DataFrame, out_dir: str, generated_at,
                            checkpoint: str | None = None) -> DataFrame:
    """Run the stream to the end, keeping analytics current, and return the totals."""
    run_to_end(start_daily_totals(spark, records_source, payments_source, out_dir, checkpoint,
                                  analytics=analytics, generated_at=generated_at))
    return daily_totals_result(spark, out_dir)
