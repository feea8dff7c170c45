"""Typed scans of the landed tables.

``read_table`` checks the files' own schema against the declared one and
fails on any difference in column names or types, then reads with the
declared schema so no inference runs over the data. ``TableSet`` gives lazy,
per-table access to a folder of tables plus de-duplicated views of the fact
tables whose redelivered rows are full copies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.sources.schemas import SCHEMAS, key_column


# Date folders of fact tables in a snapshot.
EVENT_DATE = "event_date"


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(dtype: T.DataType) -> str:
    return dtype.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    want = [(f.name, _shape(f.dataType)) for f in declared.fields]
    got = [(f.name, _shape(f.dataType)) for f in found.fields]
    if want != got:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"{name}: schema differs from the declared one; "
            f"expected but absent {missing}, present but undeclared {extra}")


def read_table(spark: SparkSession, root: str, name: str,
               verify: bool = True, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema.

    With ``verify`` the files' footer schema is compared first, so a file
    that was landed with other columns or types fails instead of being
    silently cast or padded with nulls.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    if verify:
        try:
            found = spark.read.format(fmt).load(path).schema
        except AnalysisException as e:
            # A table without rows that is partitioned by date has no file to check.
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            check_schema(T.StructType([f for f in found.fields if f.name != EVENT_DATE]), declared, name)
    return spark.read.format(fmt).schema(declared).load(path).select(*declared.fieldNames())


class TableSet:
    """Lazy access to the tables of one folder.

    ``tables.users`` scans on first use and keeps the DataFrame. The
    ``*_distinct`` properties drop redelivered copies: rows of
    ``parking_records`` and ``payments`` that share a key are full copies, and
    so are rows of the two logs that share a ``seq``, so de-duplicating on the
    key is the same as removing rows repeated in full while letting the
    optimizer prune unused columns.

    ``read`` holds tables of the folder that were read before, whose files
    need not be listed again.
    """

    def __init__(self, spark: SparkSession, root: str, verify: bool = True, read: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.verify = verify
        self._cache: dict[str, DataFrame] = dict(read or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name,
                                           verify=self.verify)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def distinct(self, name: str) -> DataFrame:
        return self.table(name).dropDuplicates([key_column(name)])

    def distinct_where(self, name: str, condition) -> DataFrame:
        """Rows meeting ``condition``, de-duplicated on the key.

        Copies of a row are identical, so filtering before de-duplication
        gives the same rows while the filter reaches the Parquet scan and
        shrinks the shuffle.
        """
        return self.table(name).where(condition).dropDuplicates([key_column(name)])

    @property
    def records(self) -> DataFrame:
        """Distinct sessions."""
        return self.distinct("parking_records")

    @property
    def closed_records(self) -> DataFrame:
        """Distinct sessions with an exit time."""
        return self.distinct_where("parking_records", F.col("exit_time").isNotNull())

    @property
    def open_records(self) -> DataFrame:
        """Distinct sessions without an exit time."""
        return self.distinct_where("parking_records", F.col("exit_time").isNull())

    @property
    def payments_distinct(self) -> DataFrame:
        return self.distinct("payments")

    @property
    def paid_payments(self) -> DataFrame:
        """Distinct payments whose status, trimmed and case-blind, is Paid."""
        return self.distinct_where("payments", F.lower(F.trim("status")) == "paid")

    @property
    def slot_events_distinct(self) -> DataFrame:
        return self.distinct("slot_events")

    @property
    def requests(self) -> DataFrame:
        """API requests, one row per distinct ``seq``."""
        return self.distinct("api_requests")
