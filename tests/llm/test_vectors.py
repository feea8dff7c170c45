"""Hard negatives and whitening of made-up vectors, held against plain searches and a dense eigensolver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import hard_negatives as HN
from kerbside.llm.common import stored
from kerbside.llm.hard_negatives import hard_negatives
from kerbside.llm.topk import top_k
from kerbside.llm.whitening import OFFSET, SCALE, covariance_error, leading_eigenvectors, whiten

NAN, INF = float("nan"), float("inf")


def plain_negatives(rows, is_anchor):
    """Looks through all rows for each anchor and positive; rows are ``(vec_id, vector, label)``."""
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = []
    for a in (k for k, i in enumerate(ids) if is_anchor(i)):
        score = [int(s) for s in whole @ whole[a]]
        order = sorted(range(len(rows)), key=lambda k: (-score[k], ids[k]))
        for p in [k for k in order if k != a and labels[k] == labels[a]][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            out += [(ids[a], ids[p], n + 1, ids[k], score[p], score[k]) for n, k in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 40])
def test_negatives_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(HN, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(HN, "ANCHOR_BLOCK", 3)
    rng = np.random.default_rng(5)
    # One label holds most rows, many scores tie, and one label has a single row.
    rows = [(k, [float(x) for x in np.round(rng.normal(0.3, 0.5, 12), 1)], 0 if k % 3 else k % 5) for k in range(250)]
    rows += [(300 + k, rows[k % 4][1], k % 3) for k in range(30)] + [(500, rows[0][1], 99), (50, rows[7][1], 0)]
    odd = [(600, None, 1), (650, [None] * 12, 1), (700, [NAN] * 12, 1), (750, [INF] * 12, 2), (800, rows[0][1], None), (None, rows[0][1], 0)]
    frame = spark.createDataFrame([(*r, 1.0, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, score double, row string")
    got = sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()))
    assert got == plain_negatives(rows, lambda i: i % 50 == 0)
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_copies_of_queries_are_not_broadcast(spark, capsys):
    frame = spark.createDataFrame([(k, [float(k % 7), 1.0], k % 2) for k in range(60)], "vec_id long, embedding array<float>, label int")
    top_k(frame, F.col("vec_id") % 50 == 0).explain()
    rows = stored(frame.select(F.col("vec_id").alias("row"), "vec_id", F.col("embedding").alias("v"), F.col("label").alias("team")), "rows")
    HN._search(rows, rows, 5, None).explain()
    plans = capsys.readouterr().out
    assert plans.count("MapInArrow") == plans.count("SortMergeJoin") == 2


@pytest.mark.parametrize("rows, size", [(400, 30), (5, 12), (300, 3), (900, 120)])
def test_eigenvectors_match_a_dense_solver(rows, size):
    x = np.random.default_rng(rows).normal(size=(rows, size))
    x -= x.mean(0)
    a, count = x.T @ x / rows, min(8, size)
    values, vectors = leading_eigenvectors(lambda v: a @ v, size, count)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:count], atol=1e-13 * values[0])
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13


def test_whitened_vectors(spark):
    rng = np.random.default_rng(9)
    rows = [(k, [float(v) for v in rng.normal(0, 0.2, 10) * np.arange(1, 11)]) for k in range(200)]
    rows += [(5, rows[5][1]), (None, rows[6][1]), (201, rows[7][1][:4])]
    odd = [(300, None), (301, [None] * 10), (302, [NAN] * 10), (303, [INF] * 10), (304, [1e30] * 10)]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], "vec_id long, embedding array<double>, n int, whitened string")
    found, model = whiten(frame, 4)
    got = found.collect()
    x = np.array([np.pad(np.floor(SCALE * np.array(v)) + OFFSET, (0, 10 - len(v)), constant_values=OFFSET) for _, v in rows]).astype(np.int64)
    n, sums = len(x), x.sum(0)
    assert model.n == n and sorted(int(r.deviation) for r in got) == sorted(int(((n * v - sums) ** 2).sum()) for v in x)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    expected = np.sort(np.abs(centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])), 0)
    assert np.allclose(np.sort(np.abs([r.whitened for r in got]), 0), expected, atol=1e-9)
    assert covariance_error(found) < 1e-12


def test_vectors_that_do_not_differ_have_no_components(spark):
    frame = spark.createDataFrame([(k, [0.5, 0.25]) for k in range(3)], "vec_id long, embedding array<float>")
    for rows in (frame, frame.limit(1), frame.limit(0), frame.withColumn("embedding", F.array().cast("array<float>"))):
        found, model = whiten(rows)
        assert [(r.deviation, r.whitened) for r in found.collect()] == [(0, [])] * rows.count()
        assert model.total_variance == 0 and covariance_error(found) == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(9)], "vec_id long, embedding array<float>")
    assert len(whiten(line)[1].variances) == 1
