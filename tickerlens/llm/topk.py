"""Exact top-k inner products by the threshold algorithm.

Each component of the candidates is kept as a sorted list.  For a query, all lists are read
from their better ends in step; every vector met for the first time is scored in full.  No
unread vector can score more than the query times the components last read, so reading
stops once that bound is below the k-th best score, or when every vector has been met.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import vectors
from tickerlens.session import table_path

#: Results for each query.
K = 20
#: A component x is compared as floor(SCALE * x).
SCALE = 64

#: Sums of products up to this size are exact in doubles.
_EXACT = float(1 << 53)
#: The first stretch read of every list is this part of it; later ones are twice as long each.
_FIRST = 16


class SortedLists:
    """Integer vectors with a sorted list for every component."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        # One row for each component, so that reading a stretch of a list is contiguous.
        self.order = np.argsort(np.ascontiguousarray(values.T), axis=1)
        self.sorted = np.take_along_axis(values.T, self.order, axis=1)

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own_id``, best first."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = self.ids == own_id
        ids, scores = self.ids[:0], self.values[:0, 0]
        depth, step = 0, max(k, n // _FIRST)
        while True:
            to = min(depth + step, n)
            if to == n or n - np.count_nonzero(seen) <= n // _FIRST:
                # The few that are left are met at once; so are all where the query has only
                # zeros, and no list to read.
                to, met = n, ~seen
            else:
                met = np.zeros(n, np.bool_)
                for component in up:
                    met[self.order[component, n - to:n - depth]] = True
                for component in down:
                    met[self.order[component, depth:to]] = True
                met &= ~seen
            seen |= met
            new = np.flatnonzero(met)
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.values[new] @ query])
            if len(scores) > k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                keep = scores >= kth
                ids, scores = ids[keep], scores[keep]
            if to == n:
                break
            bound = self.sorted[up, n - to] @ query[up] + self.sorted[down, to - 1] @ query[down]
            if len(scores) >= k and bound < scores.min():
                break
            depth, step = to, step * 2
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def top_products(rows: DataFrame, is_query: str, k: int = K, scale: int = SCALE, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id, rank, vec_id, score``,
    ties to the smaller id; fewer rows where there are fewer candidates.

    Unusable vectors take no part, neither as queries nor as candidates, and repeated ids
    count once (see ``vectors.usable``).  Shorter vectors count as ending in zeros.
    """
    whole = vectors.usable(rows, vec_id, vector)
    whole = whole.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double"))).checkpoint()

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if candidates.num_rows and queries.num_rows:
            values, wanted = vectors.same_width(vectors.matrix(candidates["v"]), vectors.matrix(queries["v"]))
            if np.abs(values).max() * np.abs(wanted).max() * values.shape[1] >= _EXACT:
                values, wanted = values.astype(np.int64), wanted.astype(np.int64)
            lists = SortedLists(candidates["vec_id"].to_numpy(), values)
            for own, query in zip(queries["vec_id"].to_pylist(), wanted):
                found.append((own, *lists.top(query, own, k)))
        sizes = [len(ids) for _, ids, _ in found]
        flat = lambda i: np.concatenate([one[i] for one in found]) if found else np.empty(0)
        return pa.table({"query_id": pa.array(np.repeat([one[0] for one in found], sizes).astype(np.int64)),
                         "vec_id": pa.array(flat(1).astype(np.int64)),
                         "score": pa.array(flat(2).astype(np.int64))})

    partial = vectors.by_blocks(vectors.first_copies(whole, k + 1), whole.where(is_query), search,
                                "query_id long, vec_id long, score long")
    return vectors.best(partial, k, F.col("score"))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twentieth embedding against all others."""
    return top_products(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id % 20 = 0")
