"""Intake of landed tables and of the API request log.

``snapshot_intake`` reads the twelve landed tables with their declared
schemas (failing on any mismatch), maps enumerations to their canonical
spelling, drops rows repeated in full, sets aside rows that break a column
constraint, and writes a dated snapshot; facts are partitioned by event date.

``request_log_intake`` reads the request log, drops redelivered rows (same
``seq``), sets aside rows of unknown kind or without an event time, writes
each kind's requests to its own folder partitioned by event date, and records
the last processed ``seq`` so that a rerun into the same folder resumes after
it. Neither writes a password in clear text.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.scan import running_max_by_seq
from kerbside.functions.ranking import materialize
from kerbside.functions.text import canonical, norm, sealed_password
from kerbside.sources import schemas as S
from kerbside.sources.sinks import EVENT_DATE, write_snapshot_table, write_table
from kerbside.sources.tables import read_table

# Enumerated columns and their canonical spellings, per table.
ENUMS: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    **S.DOMAINS,
    "slot_events": (("kind", tuple(S.SLOT_EVENT_STATUS)),),
    "api_requests": (("kind", S.REQUEST_KINDS), ("channel", ("desk", "online"))),
}


def normalise_enums(table: str, df: DataFrame) -> DataFrame:
    """Trim enumerations and map them case-blind to canonical spelling.

    A value outside the domain is kept trimmed, so constraint checks still
    see it.
    """
    out = df
    for col, values in ENUMS.get(table, ()):
        out = out.withColumn(col, F.coalesce(canonical(col, values), F.trim(F.col(col))))
    return out


def intake_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read and rows left after dropping full repeats."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        parts.append(copies.agg(F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("rows_read"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows_read", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def without_plain_passwords(df: DataFrame) -> DataFrame:
    """``df`` with any ``password`` column hashed, so that it can be written."""
    return df.withColumn("password", sealed_password("password")) if "password" in df.columns else df


def snapshot_intake(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load, normalise, de-duplicate, quarantine and write a snapshot; return counts.

    Column constraints are per-row tests, so each table is tagged with its
    failed checks in the pass that writes it: clean rows go to
    ``tables/<table>``, failing rows as they are to
    ``quarantine/tables/<table>``, and their ids and reasons, for all tables
    alike, to ``quarantine/rows``. Duplicate keys and orphaned references are findings
    about several rows or tables; they are listed under ``quarantine/keys``
    and ``quarantine/orphans`` and the rows stay in the snapshot.
    """
    from kerbside.operators import quality as Q
    folder = out_dir.rstrip("/")
    raw = {name: read_table(spark, root, name, verify=True) for name in S.TABLES}
    clean = {name: without_plain_passwords(normalise_enums(name, df)).distinct() for name, df in raw.items()}
    for name, df in clean.items():
        checks = Q.failed_checks_column(name)
        if checks is None:
            write_snapshot_table(name, df, f"{folder}/tables")
            continue
        tagged = materialize(df.withColumn("__failed", checks))
        write_snapshot_table(name, tagged.where(F.size("__failed") == 0).drop("__failed"), f"{folder}/tables")
        failed = tagged.where(F.size("__failed") > 0)
        write_table(failed.withColumnRenamed("__failed", "reasons"), f"{folder}/quarantine/tables/{name}")
        bad = failed.select(
            F.lit(name).alias("table_name"), F.col(S.key_column(name)).alias("row_id"),
            F.explode("__failed").alias("reason"))
        write_table(bad, f"{folder}/quarantine/rows", mode="append")
    checked = {n: raw[n] for n in Q.CHECKED_TABLES}
    write_table(Q.duplicate_key_violations(checked), f"{folder}/quarantine/keys")
    write_table(Q.orphan_references(checked), f"{folder}/quarantine/orphans")
    return intake_counts(raw)


def request_log_intake(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Route the requests after the last processed one by kind; return statistics per kind and channel.

    Every run writes into folders of its own, which count only once its
    progress is recorded, the last thing it does. A run that stopped before
    that is thus repeated without duplicates; ``routed_requests`` reads what counts.
    """
    folder, run = out_dir.rstrip("/"), f"run={uuid.uuid4().hex}"
    done = _progress(spark, folder)
    last_seq, latest = done.agg(F.max("last_seq"), F.max("latest_time")).first() if done else (None, None)
    log = read_table(spark, root, "api_requests", verify=True)
    if last_seq is not None:
        log = log.where(F.col("seq") > last_seq)
    log = without_plain_passwords(log.dropDuplicates(["seq"]))
    log = materialize(log.withColumn("kind", norm("kind")).withColumn("channel", norm("channel")))
    known = F.col("kind").isin(list(S.REQUEST_KINDS)) & F.col("event_time").isNotNull()
    write_table(log.where(~known), f"{folder}/quarantine/{run}")
    routed = log.where(known).withColumn(EVENT_DATE, F.to_date("event_time"))
    (routed.hint("rebalance", "kind", EVENT_DATE)
     .write.partitionBy("kind", EVENT_DATE).parquet(f"{folder}/requests/{run}"))
    ordered = running_max_by_seq(log.select("seq", "event_time", "kind", "channel"), "seq", "event_time",
                                 "__prev_max")
    before = F.greatest("__prev_max", F.lit(latest).cast("timestamp_ntz"))
    stats = (ordered.where(known)
             .groupBy("kind", "channel")
             .agg(F.count_distinct("seq").alias("requests"), F.min("seq").alias("first_seq"),
                  F.max("seq").alias("last_seq"), F.min("event_time").alias("earliest_time"),
                  F.max("event_time").alias("latest_time"),
                  F.count_if(F.col("event_time") < before).alias("out_of_order")))
    stats = write_table(stats, f"{folder}/stats/{run}")
    last = log.agg(F.max("seq"), F.max("event_time")).first()
    if last[0] is not None:
        _record_progress(spark, folder, run, *last)
    return stats


def routed_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """All requests that finished runs of ``request_log_intake`` routed, each once."""
    folder = out_dir.rstrip("/")
    done = _progress(spark, folder)
    schema = T.StructType([*S.SCHEMAS["api_requests"].fields, T.StructField(EVENT_DATE, T.DateType())])
    runs = [r["run"] for r in done.select("run").collect()] if done else []
    if not runs:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{folder}/requests")
            .parquet(*[f"{folder}/requests/{run}" for run in runs]).select(*schema.fieldNames()))


_PROGRESS = "run string, last_seq long, latest_time timestamp_ntz"


def _progress(spark: SparkSession, folder: str) -> DataFrame | None:
    """One row per finished run, or None before the first."""
    try:
        return spark.read.schema(_PROGRESS).parquet(f"{folder}/_progress")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _record_progress(spark: SparkSession, folder: str, run: str, last_seq: int, latest_time: dt.datetime) -> None:
    spark.createDataFrame([(run, last_seq, latest_time)], _PROGRESS).coalesce(1).write.mode("append").parquet(f"{folder}/_progress")
