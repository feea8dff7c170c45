"""Distributed ranking and size-checked broadcasting.

``rank_by_key`` numbers the rows of a frame 1, 2, 3, ... in ascending order
of a unique long key without sending all rows through one task: the key
range is cut into fixed-width buckets, each bucket is numbered by its own
window, and a bucket's offset is the running count of the buckets before
it. A bucket holds at most ``width`` distinct keys, so no task sees more
than that many rows whatever the data size; the bucket count table has one
row per non-empty bucket.

``broadcast_if_small`` broadcasts a side only after counting that it holds
at most a stated number of rows; beyond that the planner keeps its own join
strategy (sort-merge, or a broadcast chosen by adaptive execution).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 20


def rank_by_key(df: DataFrame, key: str, rank_col: str = "rank",
                width: int = BUCKET_WIDTH, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col``: 1-based position of ``key`` in ascending order.

    ``key`` must be a non-null long that is unique within ``df``. With
    non-null columns ``by``, every combination of their values is numbered
    on its own, and ``key`` need only be unique within it.
    """
    bucket = "__rank_bucket"
    tagged = df.withColumn(bucket, F.floor(F.col(key) / F.lit(width)).cast("long"))
    counts = tagged.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, bucket, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*by, bucket).orderBy(key)
    return (tagged.join(offsets, [*by, bucket])
            .withColumn(rank_col, (F.col("__offset") + F.row_number().over(within)).cast("long"))
            .drop(bucket, "__offset"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Lookup tables that do not grow with activity (rate cards, price bands) are
# broadcast when they stay within this many rows.
SMALL_LOOKUP_ROWS = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several outputs, so that each
    output does not recompute it, and to cut long lineages.
    """
    from kerbside.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
