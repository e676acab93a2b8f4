"""Hash trees against a plain loop over all rows."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickerlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, path int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Root of a list of nodes, and each node's siblings with whether they stand left."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i ^ 1] if i ^ 1 < len(nodes) else "", i % 2 == 1))
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf_of(row), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, _, leaf, _ in sorted(groups[g], key=lambda r: r[:3])]) for g in names}
    root, tops = climb([trees[g][0] for g in names])
    out = []
    for g, top in zip(names, tops):
        for (_, _, leaf, row), path in zip(sorted(groups[g], key=lambda r: r[:3]), trees[g][1]):
            node, path = leaf, path + top
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                node = leaf_of((*row[:3], None if row[3] is None else row[3] + 1, row[4]))
            for sibling, left in path:
                node = digest(sibling + node if left else node + sibling)
            out.append((row[0], leaf, trees[g][0], root, digest("".join(s for s, _ in path)), node, node == root))
    return out


def run(spark, rows, tmp_path) -> list[tuple]:
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    return [tuple(r) for r in merkle.run_manifest(spark, str(tmp_path)).collect()]


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (5, 3, 1, 8), (257, 256, 255, 1)])
def test_equals_a_plain_loop(spark, tmp_path, sizes):
    names = [None, "", "é", "z"]
    rows = [(1000 * g + i, "s" if i % 3 else None, names[g], None if i % 5 == 0 else i, "x" * (i % 4), "clash", 1)
            for g, n in enumerate(sizes) for i in range(n)]
    assert sorted(run(spark, rows, tmp_path), key=repr) == sorted(expected(rows), key=repr)


def test_several_rounds_of_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 4)
    rows = [(i, "s", "a" if i % 9 else f"l{i}", i, f"text {i}", None, None) for i in range(150)]
    assert sorted(run(spark, rows, tmp_path), key=repr) == sorted(expected(rows), key=repr)


def test_odd_rows(spark, tmp_path):
    twice = (7, "s", "a", 3, "日本語", None, None)
    rows = [twice, twice, (None, None, None, None, None, None, None), (7, "s", "a", 4, "other", None, None),
            (None, "s", "a", 1, "", None, None), (3, "s", "a", 2, "word " * 20000, None, None)]
    assert sorted(run(spark, rows, tmp_path), key=repr) == sorted(expected(rows), key=repr)


def test_empty_table(spark, tmp_path):
    assert run(spark, [], tmp_path) == []


def test_any_change_is_found(spark):
    rows = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang"))
    found = merkle.manifest(rows, merkle.record_hash("doc_id", "lang"))
    other = merkle.folded(merkle.record_hash(F.col("doc_id") + 1, F.lit("a")), "path")
    assert found.where(merkle.folded(F.col("leaf"), "path") != F.col("root")).isEmpty()
    assert found.where(other == F.col("root")).isEmpty()
