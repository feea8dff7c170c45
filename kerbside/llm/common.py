"""Table access, stored intermediates and labelled texts shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a folder holding one ``<table>.parquet`` per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and return the written copy.

    The copy survives lost executors, cuts the lineage, and is computed once
    however many later steps read it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_remainder(key: str, modulus: int) -> Column:
    """CRC-32 of the key written as text, modulo ``modulus``: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, held_out: Column | None = None,
                   part_rows: int = 20_000) -> DataFrame:
    """Every labelled document as ``(text, label)``, dealt by id into parts of about ``part_rows``.

    ``held_out`` is a condition on ``doc_id`` whose rows are left out.
    Repeated labels of one document count once, the highest value winning;
    rows without an id, a text or a label take no part.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if held_out is not None:
        known = known.where(~held_out)
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    parts = max(1, -(-known.count() // part_rows))
    texts = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    if held_out is not None:
        texts = texts.where(~held_out)
    # Both sides are dealt alike, so the texts move once. A join has at least the session's
    # number of partitions, which may be more than these rows can fill.
    return (texts.repartition(parts, "doc_id").join(known.repartition(parts, "doc_id").hint("shuffle_hash"), "doc_id")
            .coalesce(parts).sortWithinPartitions("doc_id").select("text", "label"))
