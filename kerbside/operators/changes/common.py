"""Shared pieces of the bulk-change operators.

A bulk operator takes a frame of API requests (one row per distinct ``seq``,
``seq`` giving arrival order and ``event_time`` standing in for the clock)
and the current tables, and returns a ``BatchResult``:

- ``outcomes``: one row per request with its outcome and the values written;
- ``rejects``: ``(seq, reason)`` for every refused request, the reason naming
  the first failing check;
- ``appended`` / ``updated`` / ``removed``: per table, the new rows, the new
  versions of changed rows, and the keys of deleted rows;
- ``events``: emitted ``slot_events`` and ``paid_events`` rows;
- ``set_aside``: per table, rows with an amount too large for its column. Their
  requests stay accepted, but the rows are in neither ``appended`` nor ``updated``.

Order-dependent rules ("no earlier accepted request ...") are resolved with
aggregates wherever acceptance depends only on the first valid request per
key (``min(seq)`` per key), which combines map-side and never gathers a key's
requests into one task. New ids are the highest stored id plus the rank of
the accepted request by ``seq``, computed with bucketed ranks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.ranking import rank_by_key
from kerbside.functions.text import canonical, norm
from kerbside.operators.common import attach_one_row, only_keys
from kerbside.sources.schemas import PAYMENT_METHODS, SCHEMAS


@dataclass
class BatchResult:
    outcomes: DataFrame
    rejects: DataFrame
    appended: dict[str, DataFrame] = field(default_factory=dict)
    updated: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)
    events: dict[str, DataFrame] = field(default_factory=dict)
    set_aside: dict[str, DataFrame] = field(default_factory=dict)


def of_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds (trimmed, case-blind), one row per ``seq``.

    Filtering comes before de-duplication so only the slice of the log that
    the operator needs is shuffled.
    """
    return requests.where(norm("kind").isin(list(kinds))).dropDuplicates(["seq"])


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first check whose condition holds, else null."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def method_or_default(c: str, default: str) -> tuple[Column, Column]:
    """(canonical method, is valid): null or empty takes ``default``."""
    raw = F.col(c)
    empty = raw.isNull() | (raw == F.lit(""))
    method = F.when(empty, F.lit(default)).otherwise(canonical(raw, PAYMENT_METHODS))
    return method, method.isNotNull()


def with_new_ids(accepted: DataFrame, existing: DataFrame, key: str, new_col: str,
                 order: str = "seq") -> DataFrame:
    """Add ``new_col`` = highest ``existing.key`` plus rank by ``order``."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("__top"))
    ranked = rank_by_key(accepted, order, "__rank")
    return (attach_one_row(ranked, top)
            .withColumn(new_col, F.col("__top") + F.col("__rank"))
            .drop("__top", "__rank"))


def first_per_key(valid: DataFrame, key: Column | str, order: str = "seq",
                  flag: str = "is_first") -> DataFrame:
    """Flag the row with the lowest ``order`` for each key among ``valid``."""
    k = F.col(key) if isinstance(key, str) else key
    firsts = valid.groupBy(k.alias("__k")).agg(F.min(order).alias("__first"))
    return (valid.withColumn("__k", k).join(firsts, "__k", "left")
            .withColumn(flag, F.col(order) == F.col("__first"))
            .drop("__k", "__first"))


def outcome_columns(reason: Column, accepted: Column) -> list[Column]:
    return [F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
            F.when(accepted, F.lit(None).cast("string")).otherwise(reason).alias("reject_reason")]


def only_if(accepted: Column, value: Column, name: str) -> Column:
    return F.when(accepted, value).alias(name)


def rejects_of(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("outcome") == "rejected")
            .select("seq", F.col("reject_reason").alias("reason")))


def _fits(table: str) -> Column:
    """Every decimal of the row fits the declared column of ``table``."""
    fits = F.lit(True)
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, T.DecimalType):
            fits &= F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull()
    return fits


def table_rows(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the declared columns of ``table``, without rows whose amounts do not fit."""
    return df.where(_fits(table)).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def unfit_rows(df: DataFrame, table: str) -> DataFrame:
    """The rows that ``table_rows`` leaves out, as computed, with a reason."""
    return df.where(~_fits(table)).select(
        *[F.col(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name).cast(f.dataType).alias(f.name)
          for f in SCHEMAS[table].fields], F.lit("amount too large for its column").alias("reason"))


def slot_event_rows(df: DataFrame, kind: str, record_col: str | None = None,
                    reservation_col: str | None = None) -> DataFrame:
    """Slot events emitted by accepted requests (``seq`` is the request's)."""
    return df.select(
        F.col("seq").cast("long").alias("seq"),
        F.col("event_time").cast("timestamp_ntz").alias("event_time"),
        F.col("slot_id").cast("long").alias("slot_id"),
        F.lit(kind).alias("kind"),
        (F.col(record_col) if record_col else F.lit(None)).cast("long").alias("record_id"),
        (F.col(reservation_col) if reservation_col else F.lit(None)).cast("long").alias("reservation_id"))


def paid_event_rows(df: DataFrame) -> DataFrame:
    """Events announcing that a payment became Paid."""
    return df.select(F.col("payment_id").cast("long"), F.col("amount").cast("decimal(18,2)"),
                     F.col("payment_time").cast("timestamp_ntz"))


def slot_updates(slots: DataFrame, changed: DataFrame, status: str, reserved: bool) -> DataFrame:
    """New versions of the slots listed in ``changed.slot_id``."""
    ids = changed.select("slot_id").distinct()
    return (slots.join(ids, "slot_id", "left_semi")
            .withColumn("status", F.lit(status))
            .withColumn("is_reserved", F.lit(reserved)))


def exists_flag(df: DataFrame, parent: DataFrame, col: str, parent_key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: ``df[col]`` names a row of ``parent``."""
    keys = (only_keys(parent.select(parent_key), parent_key, df, col)
            .distinct().select(F.col(parent_key).alias("__pk")).withColumn(flag, F.lit(True)))
    return (df.join(keys, F.col(col) == F.col("__pk"), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
            .drop("__pk"))
