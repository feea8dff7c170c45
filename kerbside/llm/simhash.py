"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's bit is set if more than half of the text's word shingles
have it set in their hash, so similar texts differ in few bits. Two
fingerprints that differ in at most ``MAX_BITS`` bits agree on at least two
of four 16-bit blocks; joining on each pair of blocks finds every such pair,
and the bit distance is then checked. Equal fingerprints are joined once, as
one node.

A pair of blocks may be shared by very many fingerprints, as when one
template yields thousands of variants. Comparing all of them with each other
would take quadratic work, so there each fingerprint instead meets others at
the values within one bit of it on the two remaining blocks: two
fingerprints differ in at most two bits exactly if some value is within one
bit of both. All that meet at one value are close to each other, so linking
each with the smallest of them connects the same documents.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.graph import components
from kerbside.llm.common import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCKS = [0xFFFF << (16 * i) for i in range(4)]
# Up to this many fingerprints that share two blocks are compared pair by pair.
PAIRWISE = 32


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _majority(hashes: np.ndarray) -> int:
    """Each bit set in over half of ``hashes``.

    Eight one-bit counters share a 64-bit number, so sums run over at most
    255 hashes before the counters are widened.
    """
    if not len(hashes):
        return 0
    lanes = np.uint64(0x0101010101010101)
    cuts = np.arange(0, len(hashes), 255)
    bits = 0
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, cuts)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        bits |= sum(1 << (8 * byte + shift) for byte in range(8) if 2 * int(counts[byte]) > len(hashes))
    return bits


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text; 0 for null and for texts without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Repeated shingles count each time; a text with fewer words than a shingle
    is one shingle.
    """
    words = (text or "").encode().lower().split()
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words] * bool(words)
    return _majority(np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a long column holding the 64 bits."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(text_fingerprint(t.as_py(), shingle_words)) for t in texts], pa.int64())

    return bits(text)


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct longs ``fingerprint`` within ``MAX_BITS`` bits of each other."""
    masks = [_signed(x | y) for x, y in itertools.combinations(_BLOCKS, 2)]
    mask = F.explode(F.array(*map(F.lit, masks))).alias("mask")
    keyed = fingerprints.select("fingerprint", mask).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, ["mask", "key"]), "simhash-blocks")

    few = shared.where(F.col("size") <= PAIRWISE).select("mask", "key", "fingerprint")
    pairs = (few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), ["mask", "key"])
             .where("a < b").select("a", "b"))

    flips = F.array(F.lit(0), *[F.lit(_signed(1 << i)) for i in range(64)])
    many = shared.where(F.col("size") > PAIRWISE).withColumn("flip", F.explode(flips))
    many = many.where(F.col("flip").bitwiseAND(F.col("mask")) == 0).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting"))
    least = many.groupBy("mask", "meeting").agg(F.min("fingerprint").alias("least"))
    meetings = many.join(least, ["mask", "meeting"]).select(F.col("fingerprint").alias("a"), F.col("least").alias("b"))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return pairs.union(meetings).where((F.col("a") != F.col("b")) & near).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``MAX_BITS``
    bits; ``component_id`` is the smallest ``doc_id`` among all documents
    reachable over links. Texts without words have fingerprint zero and are
    linked like any others. Repeated rows each come back; a null ``doc_id``
    names no component unless all ids of its component are null. Other
    columns are ignored.
    """
    return _grouped(documents, shingle_words).drop("text_hash")


def _grouped(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``near_duplicates`` with a hash of each text."""
    prints = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                     fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = components(close_fingerprints(nodes.select("fingerprint")))
    named = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = stored(named, "simhash-names")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Columns are those of ``documents``. Rows that repeat an id and its text
    count as one document; other texts under a repeated id are documents of
    their own. Documents without an id cannot be named as a
    group's representative and stay, repeated texts among them once.
    """
    found = _grouped(documents, shingle_words)
    extra = found.where("doc_id != component_id").select(F.col("doc_id").alias("extra_id"), F.col("text_hash").alias("extra_hash")).distinct()
    same = (documents["doc_id"] == extra["extra_id"]) & (F.xxhash64(documents["text"]) == extra["extra_hash"])
    return documents.join(extra, same, "left_anti").dropDuplicates(["doc_id", "text"])
