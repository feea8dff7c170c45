"""Hard negatives for contrastive training, for every anchor and each of its positives at once.

A good negative scores close to a positive, but safely below it. So every
positive of an anchor asks for the best rows of other labels whose scores lie
in a window of its own, and these windows overlap. Their upper limits cut the
scores into disjoint slots. The search keeps only the best few rows of each
slot. A window begins at the top of a slot, so the best rows of that slot and
all lower ones, merged in falling order, hold its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.common import stored
from kerbside.llm.topk import quantised

ANCHOR_BLOCK = 512
CANDIDATE_BLOCK = 8192


def _parts(rows: DataFrame, size: int) -> DataFrame:
    """Into how many blocks each team of ``rows(team)`` is dealt, if more than one: a row per ``size`` rows at most."""
    parts = F.ceil(F.count("*") / size).alias("parts")
    return F.broadcast(rows.groupBy("team").agg(parts).where("parts > 1"))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``(team, part, name)``: ``rows(team, row, ...)`` in lists of about ``size``."""
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1))).alias("part")
    fields = F.struct(*[c for c in rows.columns if c != "team"]).alias("one")
    return (rows.join(_parts(rows, size), "team", "left").select("team", part, fields)
            .groupBy("team", "part").agg(F.collect_list("one").alias(name)))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A row per vector; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < pc.list_value_length(vectors).to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _search(anchors: DataFrame, candidates: DataFrame, k: int,
            slots: Callable[[dict, int, dict, np.ndarray], np.ndarray]) -> DataFrame:
    """``(anchor, slot, vec_id, score)``: each anchor's best ``k`` candidates of its team in every slot.

    ``slots(anchors, i, candidates, scores)`` numbers the slots of all
    candidates' scores for anchor ``i``, with -1 for those that take no part.
    Every block of a team's anchors meets every block of its candidates, so
    a team that holds most rows is spread like any other.
    """
    asking = _blocks(anchors, ANCHOR_BLOCK, "anchors").drop("part").join(_parts(candidates, CANDIDATE_BLOCK), "team", "left")
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    # The copies outgrow any one machine, which the planner cannot foresee, so they must not be broadcast.
    pairs = asking.hint("merge").join(_blocks(candidates, CANDIDATE_BLOCK, "candidates"), ["team", "part"]).select("anchors", "candidates")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(batch.column("anchors"), batch.column("candidates")):
                vectors = [side.values.field("v") for side in sides]
                size = max(pc.max(pc.list_value_length(v)).as_py() for v in vectors)
                scores = np.rint(_matrix(vectors[0], size) @ _matrix(vectors[1], size).T).astype(np.int64)
                asked, offered = ({f.name: side.values.field(f.name).to_numpy(zero_copy_only=False)
                                   for f in side.values.type if f.name != "v"} for side in sides)
                found = []
                for i, score in enumerate(scores):
                    slot = slots(asked, i, offered, score)
                    for s in np.unique(slot[slot >= 0]):
                        at = np.flatnonzero(slot == s)
                        at = at[best(score[at], offered["vec_id"][at], k)]
                        found.append((np.full(len(at), asked["row"][i]), np.full(len(at), s), offered["vec_id"][at], score[at]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                                     ["anchor", "slot", "vec_id", "score"])

    # Spark cuts every slot to its best k in each task before rows are shuffled, and once more after.
    best_first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "anchor long, slot long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).drop("rank"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows where ``is_anchor`` holds.

    Scores are inner products of the quantised components of
    ``vectors(vec_id, embedding, label)``. An anchor's positives are the best
    ``positives`` other rows of its label. Each positive gets the best
    ``negatives`` rows of other labels that score ``low`` to ``high`` percent
    of what it scores, fewer if there are fewer; a positive that scores below
    zero has no such window. Higher scores come first and ties go to the
    smaller ``vec_id``.

    Rows without an id or a label take no part, nor do those whose vector is
    null or holds a null or non-finite component. Rows that repeat an id are
    rows of their own. Other columns are ignored.
    """
    rows = vectors.select("vec_id", quantised(F.col("embedding")).alias("v"), F.col("label").cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = stored(rows.where("v is not null and vec_id is not null and label is not null")
                  .select("*", F.monotonically_increasing_id().alias("row"), F.lit(0).alias("everyone")), "labelled-vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def others(asked: dict, i: int, offered: dict, score: np.ndarray) -> np.ndarray:
        return np.where(offered["row"] == asked["row"][i], -1, 0)

    team = F.col("label").alias("team")
    wanted = stored(_search(anchors.select("row", "v", team), rows.select("row", "vec_id", "v", team), positives, others), "positives")
    # Whole numbers throughout: a score fits if it lies between the two limits, both included.
    wanted = wanted.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                           F.ceil(F.col("score") * low / F.lit(100)).alias("lower"), F.floor(F.col("score") * high / F.lit(100)).alias("upper"))
    wanted = wanted.where("lower <= upper")
    limits = wanted.groupBy("anchor").agg(F.min("lower").alias("lowest"), F.array_sort(F.collect_set("upper")).alias("limits"))

    def by_limit(asked: dict, i: int, offered: dict, score: np.ndarray) -> np.ndarray:
        slot = np.searchsorted(asked["limits"][i], score)
        out = (slot == len(asked["limits"][i])) | (score < asked["lowest"][i]) | (offered["label"] == asked["label"][i])
        return np.where(out, -1, slot)

    asking = anchors.select("row", "v", "label", F.col("everyone").alias("team")).join(limits.withColumnRenamed("anchor", "row"), "row")
    found = _search(asking, rows.withColumnRenamed("everyone", "team"), negatives, by_limit)
    # All slots of an anchor in falling order: a window's answer begins where its upper limit does.
    falling = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("score", -F.col("vec_id"))), asc=False).alias("found"))
    fits = F.filter("found", lambda x: (x["score"] <= F.col("upper")) & (x["score"] >= F.col("lower")))
    chosen = wanted.join(falling, "anchor").select("*", F.posexplode(F.slice(fits, 1, negatives)).alias("place", "one"))
    return chosen.join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), (-F.col("one.col2")).alias("negative_id"),
        "positive_score", F.col("one.score").alias("negative_score"))
