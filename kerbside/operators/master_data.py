"""Merging of accounts and vehicles that were registered more than once.

Accounts are the same if their emails agree, vehicles if their plates do,
both without case or trailing spaces. The lowest id of a group stays; rows
that refer to another one are pointed to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import key_norm
from kerbside.operators.common import only_keys


def repeated_entities(table: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """``(dropped_id, kept_id)`` of the rows whose name a row with a lower id also carries; blank names match nothing."""
    named = table.select(F.col(id_column).alias("dropped_id"), key_norm(name_column).alias("name")).where("name != ''")
    groups = named.groupBy("name").agg(F.min("dropped_id").alias("kept_id"), F.max("dropped_id").alias("last"))
    return (named.join(groups.where("last > kept_id"), "name").where("dropped_id > kept_id")
            .select("dropped_id", "kept_id"))


def with_reference_counts(dropped: DataFrame, id_column: str, referring: list[DataFrame]) -> DataFrame:
    """Add ``references_moved``: how many distinct rows of the ``referring`` tables point to ``dropped_id``."""
    moved = [only_keys(t, id_column, dropped, "dropped_id").distinct().select(id_column) for t in referring]
    counts = reduce(DataFrame.unionByName, moved).groupBy(F.col(id_column).alias("dropped_id")).agg(
        F.count(F.lit(1)).alias("references_moved"))
    return dropped.join(counts, "dropped_id", "left").withColumn(
        "references_moved", F.coalesce("references_moved", F.lit(0).cast("long")))


def repointed(table: DataFrame, id_column: str, dropped: DataFrame) -> DataFrame:
    """``table`` with every dropped id in ``id_column`` replaced by the kept one."""
    kept = dropped.select(F.col("dropped_id").alias(id_column), "kept_id")
    return (table.join(kept, id_column, "left").withColumn(id_column, F.coalesce("kept_id", id_column))
            .select(*table.columns))
