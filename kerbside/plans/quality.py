"""Integrity check jobs over the ten parking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import quality as Q
from kerbside.sources.tables import TableSet


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = TableSet(spark, root)
    return {name: t.table(name) for name in Q.CHECKED_TABLES}


def row_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every (table, row id, check) that breaks a declared column constraint."""
    return Q.row_constraint_violations(_tables(spark, root))


def duplicate_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more stored rows, per table and key."""
    return Q.duplicate_key_violations(_tables(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Non-null foreign-key values with no parent, over the declared links."""
    return Q.orphan_references(_tables(spark, root))
