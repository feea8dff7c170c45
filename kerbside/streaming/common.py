"""Stream sources and the micro-batch output layout shared by the streaming jobs.

Every job writes each micro-batch's output under ``<out>/<part>/batch_id=<n>``
with overwrite semantics for that one folder, so a micro-batch replayed after
a failure replaces its own output instead of adding to it; together with the
query checkpoint this gives exactly-once results. Readers take, per key, the
row of the highest batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.tables import table_path

BATCH = "batch_id"


def landed_source(root: str, name: str) -> str:
    """Stream source path of a landed table.

    A folder of files is streamed as is. A table landed as one file is
    matched with a glob, since a file stream source lists a folder or a
    pattern, not a single file.
    """
    path = table_path(root, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isdir(local):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one table with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def write_batch_part(df: DataFrame, out_dir: str, part: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``part``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{part}/{BATCH}={batch_id}")


def read_parts(spark: SparkSession, out_dir: str, part: str, schema) -> DataFrame:
    """All written micro-batches of ``part``, with their ``batch_id``."""
    path = f"{out_dir.rstrip('/')}/{part}"
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Ask the path's own file system, which may be shared storage."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row with the highest batch id."""
    last = F.max(F.struct(F.col(BATCH), *[F.col(v) for v in values])).alias("__last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])
