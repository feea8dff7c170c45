"""Benchmark decontamination by spaced-seed hashing, in DataFrame functions only.

A spaced seed hashes five words of a short span and ignores the words in
between, so it still matches where an ignored word was replaced. Seeds of
the benchmark items are joined with those of every place in every document;
around each hit the document's words are laid against the item's, and the
overlap counts if enough of them agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places of a span that are hashed. The masks survive a replaced word at every
# third, fourth and fifth place.
MASKS = ((0, 1, 3, 4, 6), (0, 1, 2, 4, 5), (0, 1, 2, 3, 5))
SPAN = 7
# An overlap is a run of this many words, or the whole of a shorter item, of
# which at least this share agree.
RUN_WORDS = 13
AGREEMENT = 0.8
# Seeds are sent to every executor up to this many (some 100 MB), and shuffled beyond.
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, which are runs of letters and digits regardless of case."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame) -> DataFrame:
    """A row per place and mask of ``texts(words, ...)``: the other columns with ``place`` and ``seed``."""
    carried = [c for c in texts.columns if c != "words"]
    # Each row takes along the words of its own span only, so that long texts stay small.
    spans = F.transform(F.sequence(F.lit(1), F.size("words") - SPAN + 1), lambda i: F.slice("words", i, SPAN))
    places = texts.where(F.size("words") >= SPAN).select(*carried, F.posexplode(spans).alias("place", "span"))
    seeds = [F.xxhash64(F.lit(k), *[F.get("span", F.lit(i)) for i in mask]) for k, mask in enumerate(MASKS)]
    return places.select(*carried, "place", F.explode(F.array(*seeds)).alias("seed"))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, agreeing_words, text_hash)`` for every document that holds part of a benchmark item.

    Items with the same words count as one, named by the smallest
    ``item_id``; ``agreeing_words`` is the most words that agree in any run
    compared. Items and documents shorter than a seed's span, null and empty
    ones among them, overlap with nothing. Documents that repeat an id and
    a text give one row per item; ``text_hash`` tells apart those that share
    an id or have none. Other columns are ignored.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    items = items.where(F.size("words") >= SPAN).groupBy("words").agg(F.min("item_id").alias("item_id"))
    seeds = _seeds(items).select("seed", "item_id", F.col("place").alias("item_place"))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hits = (_seeds(texts.select("text_hash", word_hashes(F.col("text")).alias("words"))).join(seeds, "seed")
            .select("text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    hits = hits.join(items.withColumnRenamed("words", "item"), "item_id")
    # The item's words and the document's from where both have begun, side by side.
    item = F.slice("item", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item"))
    beside = F.slice(word_hashes(F.col("text")), F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("item"))
    agree = F.zip_with(item, beside, lambda a, b: F.when(a == b, 1).otherwise(0))
    run = F.least(F.size("item"), F.lit(RUN_WORDS))
    runs = F.transform(F.sequence(F.lit(1), F.size("agree") - F.col("run") + 1),
                       lambda i: F.aggregate(F.slice("agree", i, F.col("run")), F.lit(0), lambda a, b: a + b))
    return (texts.join(hits, "text_hash").select("doc_id", "text_hash", "item_id", agree.alias("agree"), run.alias("run"))
            .where(F.size("agree") >= F.col("run")).select("doc_id", "text_hash", "item_id", "run", F.array_max(runs).alias("words"))
            .where(F.col("words") >= AGREEMENT * F.col("run"))
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("words").alias("agreeing_words"))
            .select("doc_id", "item_id", "agreeing_words", "text_hash"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns."""
    texts = benchmark_overlaps(documents, benchmark).select("text_hash").distinct()
    own = [F.col(f"d.`{c}`") for c in documents.columns]
    return (documents.alias("d").join(texts.alias("t"), F.xxhash64("d.text") == F.col("t.text_hash"), "left_anti")
            .select(*own))
