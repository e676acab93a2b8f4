"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tickerlens.llm import multiindex, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def made():
    """Random vectors with copies of one, and the same as a table with odd rows."""
    rng = np.random.default_rng(4)
    found = rng.normal(size=(400, 12)).astype(np.float32)
    found[50:120] = found[0]
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 12), (None, [1.0] * 12),
           (904, [float("inf")] * 12)]
    return found, [*((i, v.tolist(), "x") for i, v in enumerate(found)), (7, found[7].tolist(), "again"),
                   *((i, v, None) for i, v in odd)]


def test_exact_top_k(spark, made, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 150)
    found, rows = made
    got = topk.top_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", k=9).collect()
    values = np.floor(found.astype(float) * 64)
    for query in range(0, 400, 20):
        scores = values @ values[query]
        want = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != query][:9]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [(r.vec_id, r.score) for r in mine] == [(i, int(scores[i])) for i in want]
    assert {r.query_id for r in got} == set(range(0, 400, 20))


def test_threshold_stops_early():
    """With one dominant component the lists need not be read to the end."""
    values = np.zeros((4096, 4))
    values[:, 0] = np.arange(4096)
    ids, scores = topk.SortedLists(np.arange(4096), values).top(np.array([2.0, 0, 0, 0]), -1, 3)
    assert ids.tolist() == [4095, 4094, 4093] and scores.tolist() == [8190, 8188, 8186]


def test_all_cells_give_exact_neighbours(spark, made):
    found, rows = made
    frame = spark.createDataFrame([*rows, (905, [0.0] * 12, None)], SCHEMA)
    got = multiindex.nearest(frame, "vec_id % 50 = 0", probe_share=1.0, centroids=8).collect()
    unit = found.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for query in range(0, 400, 50):
        scores = (unit * unit[query]).sum(axis=1).round(9)
        want = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == want
        assert np.allclose([r.score for r in mine], scores[want])


def test_small_tables_give_all_neighbours(spark, made):
    for n in (3, 6, 8):
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made[0][200:200 + n])],
                                      "vec_id long, embedding array<float>")
        assert multiindex.nearest(frame, "true").count() == n * min(5, n - 1)


def test_recall(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/embeddings.parquet")
    got = {(r.query_id, r.vec_id) for r in multiindex.nearest(frame, "vec_id % 10 = 0").collect()}
    want = {(r.query_id, r.vec_id)
            for r in multiindex.nearest(frame, "vec_id % 10 = 0", probe_share=1.0).collect()}
    assert len(got & want) >= 0.9 * len(want)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert topk.top_products(none, "true").count() == 0
    assert multiindex.nearest(none, "true").count() == 0
