"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import norm


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row frame (a global aggregate) to every row of ``df``.

    Each column becomes a scalar subquery, evaluated once and inlined as a
    value, so no join (and no nested-loop or Cartesian plan) is involved.
    """
    out = df
    for c in one_row.columns:
        out = out.withColumn(c, one_row.select(c).scalar())
    return out


def only_keys(parent: DataFrame, parent_key: str, wanted: DataFrame, col: str) -> DataFrame:
    """Rows of ``parent`` whose key is among ``wanted[col]``.

    The wanted keys come from one user or one batch of requests and are few,
    so the semi join is planned as a broadcast and the parent table is
    filtered in place instead of being shuffled.
    """
    keys = wanted.where(F.col(col).isNotNull()).select(F.col(col).alias(parent_key)).distinct()
    return parent.join(keys, parent_key, "left_semi")


def is_status(c: str, value: str) -> Column:
    """Trimmed, case-blind equality with an enumeration value."""
    return norm(c) == F.lit(value.lower())


def paid(payments: DataFrame) -> DataFrame:
    return payments.where(is_status("status", "Paid"))


def payment_type(fine_id: str = "fine_id", reservation_id: str = "reservation_id") -> Column:
    """'Fine' when a fine is linked, else 'Reservation' when a booking is, else 'Parking'."""
    return (F.when(F.col(fine_id).isNotNull(), F.lit("Fine"))
            .when(F.col(reservation_id).isNotNull(), F.lit("Reservation"))
            .otherwise(F.lit("Parking")))
