"""Sinks: table snapshots, JSON exports and rejects.

Writes never overwrite a path that is being read: every job writes into a
new folder and hands back a DataFrame read from what was written, which
also cuts the lineage of the job that produced it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.sources.schemas import EVENT_DATE_COLUMN, SCHEMAS
from kerbside.sources.tables import EVENT_DATE, table_path


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    if partition_by:
        # Group rows of one partition value into few tasks; adaptive execution
        # splits a value that is too large for one task.
        df = df.hint("rebalance", partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    back = df.sparkSession.read.schema(_with_partition(df.schema, partition_by)).parquet(path)
    if partition_by:
        back = back.select(*df.columns)
    return back


def side_by_side(*writes: Callable[[], DataFrame]) -> list[DataFrame]:
    """The results of ``writes`` that do not build on each other, run eight at a time.

    Planning a write and its last tasks leave executors idle, which another
    write can use.
    """
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(8) as pool:
        return [f.result() for f in [pool.submit(inherit(w)) for w in writes]]


def _with_partition(schema: T.StructType, partition_by: str | None) -> T.StructType:
    if not partition_by or partition_by in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(partition_by, T.DateType(), True)])


def with_event_date(table: str, df: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column of a fact table."""
    col = EVENT_DATE_COLUMN[table]
    return df.withColumn(EVENT_DATE, F.to_date(col))


def write_snapshot_table(table: str, df: DataFrame, folder: str) -> DataFrame:
    """Write one table of a snapshot with its declared types; facts are partitioned by event date.

    ``read_table`` reads the result like a landed table, an empty one included.
    """
    path = table_path(folder, table)
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
    if table not in EVENT_DATE_COLUMN:
        return write_table(df, path)
    return write_table(with_event_date(table, df), path, EVENT_DATE).drop(EVENT_DATE)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, null fields kept, and read it back.

    Timestamps are written as ISO-8601 text and decimals as exact JSON
    numbers, so reading with the same schema returns the same rows.
    """
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .json(path))
    return (df.sparkSession.read.schema(df.schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .json(path))
