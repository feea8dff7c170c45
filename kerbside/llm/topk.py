"""Exact top-k inner-product search by columnar branch and bound.

Vectors are quantised to integers and packed into blocks that hold one row
per dimension. Every block of queries meets every block of candidates once.
Within such a pair, scores grow a group of dimensions at a time; what the
remaining dimensions can still add is bounded by the lengths of the
remaining parts, and candidates that can no longer reach any query's k-th
best score leave the block before the next group is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.common import stored

SCALE = 256
GROUP_DIMENSIONS = 16
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192


def quantised(vector: Column) -> Column:
    """``floor(256 * x)`` of every component as doubles, or null if the vector or a component is null or not finite."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fit, values)


def _matrix(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as columns; shorter vectors end in zeros."""
    ids, lengths = ids.to_numpy(), np.array([len(v) for v in vectors], np.int64)
    out = np.zeros((int(lengths.max(initial=0)), len(ids)))
    column = np.repeat(np.arange(len(ids)), lengths)
    row = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = vectors.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], out[:, order]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query, ids, scores)`` of each query's best ``k`` candidates of one block, ties to smaller ids.

    ``queries`` and ``vectors`` hold one row per dimension; ``ids`` ascend.
    A candidate with the query's own id is passed over.
    """
    dimensions = min(len(queries), len(vectors))
    rest = lambda m: np.sqrt(np.cumsum((m**2)[::-1], 0)[::-1])
    query_rest, vector_rest = rest(queries), rest(vectors)
    scores = np.zeros((len(query_ids), len(ids)))
    alive = np.arange(len(ids))
    for at in range(0, dimensions, GROUP_DIMENSIONS):
        upto = min(at + GROUP_DIMENSIONS, dimensions)
        scores += queries[at:upto].T @ vectors[at:upto, alive]
        # One more than k, as a query may find itself among the best.
        if upto < dimensions and len(alive) > k + 1:
            slack = np.outer(query_rest[upto], vector_rest[upto, alive]) * (1 + 1e-12) + 1e-6
            floor = np.partition(scores - slack, len(alive) - k - 1, 1)[:, len(alive) - k - 1]
            keep = ((scores + slack) >= floor[:, None]).any(0)
            if not keep.all():
                alive, scores = alive[keep], scores[:, keep]
    for query, row in zip(query_ids, scores):
        other = ids[alive] != query
        mine, found = row[other], ids[alive][other]
        if len(mine) > k:
            worst = np.partition(mine, len(mine) - k)[len(mine) - k]
            better = np.flatnonzero(mine > worst)
            chosen = np.concatenate([better, np.flatnonzero(mine == worst)[:k - len(better)]])
            mine, found = mine[chosen], found[chosen]
        yield int(query), found, mine.astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors for each row where ``is_query`` holds.

    ``vectors(vec_id, embedding)`` are compared by the inner product of their
    quantised components, exact while it stays below 2**53; ties go to the
    smaller ``vec_id``. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without an id. Of rows that repeat a
    ``vec_id`` the smallest vector counts. Fewer than ``k`` candidates give
    fewer rows.
    """
    usable = vectors.select("vec_id", quantised(F.col("embedding")).alias("v"), is_query.alias("is_query"))
    usable = usable.where("v is not null and vec_id is not null").groupBy("vec_id").agg(
        F.min("v").alias("v"), F.max("is_query").alias("is_query"))
    usable = stored(usable, "vectors")
    n = usable.count()
    groups = max(1, -(-n // CANDIDATE_BLOCK))
    packs = max(1, -(-usable.where("is_query").count() // QUERY_BLOCK))

    def packed(rows: DataFrame, key: str, count: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(key)
        return rows.select(block, F.struct("vec_id", "v").alias("row")).groupBy(key).agg(F.collect_list("row").alias(key + "_rows"))

    # Each query block is copied to every candidate block, and the two meet there. The copies outgrow
    # any one machine, which the planner cannot foresee, so they must not be broadcast.
    queries = packed(usable.where("is_query"), "pack", packs).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = queries.hint("merge").join(packed(usable, "part", groups), "part").select("pack_rows", "part_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, part in zip(batch.column("pack_rows"), batch.column("part_rows")):
                sides = [_matrix(side.values.field("vec_id"), side.values.field("v")) for side in (pack, part)]
                out = list(search_block(*sides[0], *sides[1], k))
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat([q for q, _, _ in out], [len(i) for _, i, _ in out]).astype(np.int64),
                    "vec_id": np.concatenate([i for _, i, _ in out]).astype(np.int64),
                    "score": np.concatenate([s for _, _, s in out])})

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    # Spark keeps k rows per query in every task before the shuffle, so no list of all finds is built.
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
