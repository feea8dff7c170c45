"""The operators applied to the tables of a folder, each as a job ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import key_remainder, read_table, stored
from kerbside.llm.decontamination import benchmark_overlaps
from kerbside.llm.hashed_logit import HashedLogit
from kerbside.llm.html_text import extract_text
from kerbside.llm.licenses import scan_licenses
from kerbside.llm.packing import pack
from kerbside.llm.quality import fit_quality
from kerbside.llm.simhash import near_duplicates
from kerbside.llm.suffix_tree import score_texts
from kerbside.llm.topk import top_k
from kerbside.llm.toxicity import fit_toxicity
from kerbside.llm.url_filter import filter_urls, page_outcomes
from kerbside.llm.whitening import covariance_error, whiten

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Names of licences whose every mention is counted.
LICENSE_NAMES = ["gnu general public license", "apache license", "cc by", "mit license"]


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, root, "pages"))


def _classified(documents: DataFrame, model: HashedLogit, held_out: F.Column, threshold: float) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, held_out = read_table(spark, root, "documents"), key_remainder("doc_id", 5) == 0
    model = fit_toxicity(documents, read_table(spark, root, "labels"), held_out=held_out)
    return _classified(documents, model, held_out, 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; a low bar keeps doubtful texts."""
    documents, held_out = read_table(spark, root, "documents"), key_remainder("doc_id", 5) == 0
    model = fit_quality(documents, read_table(spark, root, "labels"), held_out=held_out)
    return _classified(documents, model, held_out, 0.3)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the words that agree."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a suffix tree learned from six sevenths of them."""
    held_out = key_remainder("doc_id", 7) == 2
    scored = score_texts(read_table(spark, root, "documents"), F.coalesce(~held_out, F.lit(True)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule or reputation verdict for every page's URL; outcomes come from the noise in page texts."""
    pages = read_table(spark, root, "pages")
    return filter_urls(pages, page_outcomes(pages), URL_RULES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the eight leading components, a row each, with what the component explains."""
    rows, model = whiten(read_table(spark, root, "embeddings"))
    rows = stored(rows, "whitened")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(covariance_error(rows)).alias("identity_error"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document: where the best-known names stand, and all labels, those of reworded notices included."""
    found = scan_licenses(read_table(spark, root, "documents"))
    named = F.filter("found", lambda f: f["template"].isin(LICENSE_NAMES))
    places, joined = F.flatten("named.places"), lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("*", named.alias("named")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), joined("named.label").alias("base_labels"), joined("found.label").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))
