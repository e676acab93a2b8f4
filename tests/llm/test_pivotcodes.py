"""Vector codes against a search of every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tickerlens.llm import pivotcodes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, own int"


def plain_codes(values: np.ndarray, parts: int = 16, entries: int = 64):
    """Codes, errors and final codebooks, with every part compared to every entry."""
    points = np.floor(values.astype(float) * 256).astype(np.int64).reshape(len(values), parts, -1)
    book = points[:entries].copy()

    def assign():
        squares = ((points[:, None] - book[None]) ** 2).sum(3)
        return squares.argmin(1), squares.min(1)

    for _ in range(2):
        codes, _ = assign()
        for p in range(parts):
            for e in range(len(book)):
                mine = points[codes[:, p] == e, p]
                if len(mine):
                    book[e, p] = mine.sum(0) // len(mine)
    codes, squares = assign()
    return codes, squares.sum(1), book.transpose(1, 0, 2)


def check(spark, tmp_path, values, labels, extra=()):
    rows = [(i, v.tolist(), label, "clash", 1) for i, (v, label) in enumerate(zip(values, labels))]
    (spark.createDataFrame([*rows, *extra], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet"))
    got = {r.vec_id: r for r in pivotcodes.run_codes(spark, str(tmp_path)).collect()}
    codes, errors, book = plain_codes(values)
    total = {}
    for label, error in zip(labels, errors):
        total[label] = total.get(label, 0) + int(error)
    sha = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    assert got.keys() == set(range(len(values)))
    for i, label in enumerate(labels):
        assert tuple(got[i]) == (i, bytes(codes[i].tolist()).hex(), int(errors[i]), total[label], sha)


def test_equals_a_full_search(spark, tmp_path):
    rng = np.random.default_rng(11)
    values = rng.normal(size=(700, 32)).astype(np.float32)
    # Coarse values and copies make many equal distances and entries that nothing uses.
    values[300:] = np.round(values[300:])
    values[5:40] = values[4]
    odd = [(900, None, 1, None, None), (901, [None] * 32, 1, "x", 1), (902, [float("nan")] * 32, None, "x", 1),
           (903, [float("-inf")] * 32, 2, "x", 1)]
    check(spark, tmp_path, values, [None if i % 7 == 0 else i % 3 for i in range(700)], odd)


def test_fewer_vectors_than_entries(spark, tmp_path):
    check(spark, tmp_path, np.random.default_rng(1).normal(size=(9, 64)).astype(np.float32), [1] * 9)


def test_repeated_and_short_vectors(spark):
    rows = [(1, [1.0] * 16, 1, "a", 1), (1, [1.0] * 16, 1, "a", 1), (None, [2.0] * 3, 1, "b", 1), (2, [], 1, "c", 1)]
    coded, book = pivotcodes.encode(spark.createDataFrame(rows, SCHEMA))
    assert sorted((str(r.vec_id), r.error) for r in coded.collect()) == [("1", 0), ("1", 0), ("None", 0)]
    assert book.shape == (16, 3, 1)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert pivotcodes.run_codes(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_nearest_with_ties(spread):
    rng = np.random.default_rng(spread)
    points, entries = rng.integers(-spread, spread + 1, (500, 4)), rng.integers(-spread, spread + 1, (40, 4))
    pivots = pivotcodes.pivots_of(entries[None])[0]
    index, best = pivotcodes.nearest(points, pivotcodes.distances(points, pivots), entries, pivots)
    squares = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (index == squares.argmin(1)).all() and (best == squares.min(1)).all()
