"""Comparing a set of query vectors with all vectors, block by block.

Queries and candidates are dealt into blocks by a hash of their ids, and every pair of
blocks is searched in a task of its own, so neither side has to fit anywhere as a whole and
no task depends on how alike the vectors are.  Each task returns the best of its block for
each query; the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Expected candidates and queries in one pair of blocks.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """One row ``vec_id, v`` (doubles) per id with a vector of finite components.

    Rows with a null id, a null or empty vector, or a null or non-finite component are left
    out.  Of rows that share an id the one with the smallest vector counts.
    """
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"), bad.alias("bad"))
    return (rows.where("vec_id IS NOT NULL AND size(v) > 0 AND NOT bad")
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def first_copies(vectors: DataFrame, n: int) -> DataFrame:
    """Keep the ``n`` smallest ids of every distinct vector.

    Equal vectors score alike and ties go to the smaller id, so a search for ``n - 1``
    results beside the query itself never returns any other.
    """
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    return vectors.withColumn("place", place).where(F.col("place") <= n).drop("place")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles; shorter vectors end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), sizes[0])
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def by_blocks(candidates: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
              schema: str) -> DataFrame:
    """Run ``search(candidates, queries)`` on every pair of blocks; both have ``vec_id``."""
    n_rows = 1 + candidates.count() // BLOCK_ROWS
    n_queries = 1 + queries.count() // BLOCK_QUERIES

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    left = dealt(candidates, "row_block", n_rows, "query_block", n_queries)
    right = dealt(queries, "query_block", n_queries, "row_block", n_rows)
    return (left.groupBy("row_block", "query_block").cogroup(right.groupBy("row_block", "query_block"))
            .applyInArrow(lambda a, b: search(a, b), schema))


def best(partial: DataFrame, k: int, score: Column) -> DataFrame:
    """The ``k`` rows with the highest score of each ``query_id``, ties to the smaller ``vec_id``."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(score.desc(), F.col("vec_id")))
    return (partial.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
