"""Helpers shared by the tests: a local session, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("users", "vehicles", "parking_slots", "rates", "dynamic_pricing",
          "parking_records", "reservations", "fines", "payments", "analytics",
          "slot_events", "api_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


class _Approx(float):
    """A float that compares equal within a relative tolerance of 1e-9."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"~{float(self)!r}"


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _Approx(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(df_rows) -> list[tuple]:
    return sorted((tuple(_canon(x) for x in r) for r in df_rows), key=_key)


def compare(spark_df, sql: str, root: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and a DuckDB statement (empty when equal)."""
    con = duck_connection(root)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    problems = []
    if list(spark_df.columns) != duck_cols:
        problems.append(f"columns differ: spark {spark_df.columns} duck {duck_cols}")
    got = spark_df.collect()
    if ordered:
        a = [tuple(_canon(x) for x in r) for r in got]
        b = [tuple(_canon(x) for x in r) for r in duck_rows]
    else:
        a, b = rows_of(got), rows_of(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        problems.append(f"rows differ: spark {len(a)} duck {len(b)}; "
                        f"only spark {only_a}; only duck {only_b}")
    return problems
