"""Table integrity checks: column constraints, unique keys and references.

Parquet enforces none of the declared constraints, so they are checked as
queries:

- ``row_constraint_violations``: one pass per table; every row yields an
  array of the checks it fails, which is exploded.
- ``duplicate_key_violations``: a grouped count per key, text compared
  lower-cased and right-trimmed.
- ``orphan_references``: per link, the distinct non-null child values are
  aggregated first (a hot value collapses to one row in every task), anti-
  joined with the parent keys, and only the few orphan values are joined
  back to the child rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.sources.schemas import (DOMAINS, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL,
                                      POSITIVE, SCHEMAS, UNIQUE_KEYS, key_column)


def _failed_checks(table: str) -> list[Column]:
    checks: list[Column] = []
    for c in NOT_NULL.get(table, ()):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")))
    for c, n in MAX_LENGTH.get(table, ()):
        checks.append(F.when(F.char_length(c) > n, F.lit(f"{c}:length")))
    for c, values in DOMAINS.get(table, ()):
        allowed = [v.lower() for v in values]
        checks.append(F.when(~F.lower(F.trim(c)).isin(allowed), F.lit(f"{c}:domain")))
    for c in POSITIVE.get(table, ()):
        checks.append(F.when(F.col(c) <= 0, F.lit(f"{c}:positive")))
    if table == "reservations":
        checks.append(F.when(F.col("end_time") <= F.col("start_time"), F.lit("end_time:order")))
    return checks


def failed_checks_column(table: str) -> Column | None:
    """Array of the names of the checks a row of ``table`` fails (None: no checks)."""
    checks = _failed_checks(table)
    if not checks:
        return None
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def table_violations(table: str, df: DataFrame) -> DataFrame:
    """(table_name, row_id, check_name) for each failed check of one table."""
    checks = _failed_checks(table)
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(key_column(table)).alias("row_id"), F.explode(failed).alias("check_name"))
            .select(F.lit(table).alias("table_name"), "row_id", "check_name"))


def row_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table, row id, check) that breaks a declared column constraint."""
    parts = [table_violations(name, df) for name, df in tables.items() if _failed_checks(name)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _key_text(df: DataFrame, cols: tuple[str, ...]) -> Column:
    schema = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols:
        t = schema[c]
        if isinstance(t, T.StringType):
            parts.append(F.lower(F.rtrim(F.col(c))))
        elif isinstance(t, T.DateType):
            parts.append(F.date_format(F.col(c), "yyyy-MM-dd"))
        else:
            parts.append(F.col(c).cast("string"))
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws("|", *parts)


def table_key_duplicates(table: str, df: DataFrame) -> DataFrame:
    keys = ((key_column(table),),) + UNIQUE_KEYS.get(table, ())
    outs = []
    for cols in keys:
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        outs.append(df.where(present)
                    .groupBy(_key_text(df, cols).alias("key_value"))
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .where(F.col("rows") >= 2)
                    .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                            "key_value", "rows"))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def duplicate_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more stored rows, per table and key."""
    parts = [table_key_duplicates(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def link_orphans(child_table: str, child: DataFrame, column: str, parent: DataFrame,
                 parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` value has no parent row."""
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("missing_value")).distinct()
    missing = values.join(parent.select(F.col(parent_key).alias("missing_value")), "missing_value",
                          "left_anti")
    rows = child.select(F.col(key_column(child_table)).alias("row_id"),
                        F.col(column).alias("missing_value"))
    return (rows.join(missing, "missing_value", "left_semi")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                    "row_id", "missing_value"))


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign-key values with no parent, over the declared links."""
    parts = [link_orphans(child, tables[child], column, tables[parent], key_column(parent))
             for child, column, parent in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


CHECKED_TABLES = tuple(t for t in SCHEMAS if t not in ("slot_events", "api_requests"))
