"""Training corpus pipeline: from raw documents to packed token sequences.

Toxic and poor documents go, one of each group of near duplicates stays,
documents that hold benchmark passages go, and the rest is packed. Every
stage reads the written result of the one before, so lost executors never
set it back to an earlier stage. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import read_table, stored
from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.packing import pack
from kerbside.llm.quality import fit_quality
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.toxicity import fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with at least a fair chance of being good."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.3)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their ids and places in the training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near duplicates", remove_copies),
    ("decontamination", remove_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
