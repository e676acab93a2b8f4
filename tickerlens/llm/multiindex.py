"""Approximate nearest neighbours by an inverted multi-index.

The first and the second half of each vector are quantised apart, so two small codebooks
make a fine grid of cells.  A query walks the pairs of centroids by their summed distance,
nearest first, with a heap, until the cells met hold a given share of all vectors; their
entries are then ranked by exact cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import vectors
from tickerlens.session import table_path

#: Results for each query.
K = 5
#: Centroids of each half.
CENTROIDS = 32
#: Vectors on which the codebooks are fitted, at most.
SAMPLE = 16384
#: Share of all vectors that a query's cells must hold.
PROBE_SHARE = 0.6


def fit_half(points: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` (k-means from spread-out starting points)."""
    rng = np.random.default_rng(7)
    centroids = points[rng.permutation(len(points))[:n]]
    for _ in range(rounds):
        nearest = assign(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances without the part that is the same for all centroids."""
    return (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T


def assign(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return distances(points, centroids).argmin(axis=1)


def nearest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: float) -> list[int]:
    """Cells by the sum of their two distances, until they hold ``enough`` entries.

    ``first`` and ``second`` are a query's distances to the centroids of each half and
    ``counts`` the entries of cell ``i * len(second) + j``.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    first, second, width = first[a].tolist(), second[b].tolist(), len(second)
    a, b = a.tolist(), b.tolist()
    heap, found, held = [(first[0] + second[0], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = a[i] * width + b[j]
        if counts[cell]:
            found.append(cell)
            held += counts[cell]
        if j + 1 < width:
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return found


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.sqrt((m * m).sum(axis=1))[:, None]


def nearest(rows: DataFrame, is_query: str, k: int = K, centroids: int = CENTROIDS, sample: int = SAMPLE,
            probe_share: float = PROBE_SHARE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by cosine: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``.  The codebooks are fitted on at most about
    ``sample`` vectors, chosen by a hash of their ids; every vector is indexed.  Ties go to
    the smaller id.

    Zero vectors and unusable ones take no part, and repeated ids count once (see
    ``vectors.usable``).  Shorter vectors count as ending in zeros.
    """
    whole = (vectors.usable(rows, vec_id, vector)
             .where(F.exists("v", lambda x: x != 0)).checkpoint())
    part = min(1.0, sample / max(1, whole.count()))
    chosen = whole.where(F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(1 << 30)) < part * (1 << 30))
    points = vectors.matrix(pa.chunked_array([chosen.select("v").toArrow()["v"].combine_chunks()]))
    if not len(points):
        return whole.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                            F.lit(0.0).alias("score")).limit(0)
    width = points.shape[1]
    half = (width + 1) // 2
    points = _unit(points)
    books = fit_half(points[:, :half], centroids), fit_half(points[:, half:], centroids)
    n_cells = len(books[0]) * len(books[1])

    def halves(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        m = _unit(np.pad(m, ((0, 0), (0, max(0, width - m.shape[1])))))
        return m[:, :half], m[:, half:width]

    def index(batches):
        for batch in batches:
            a, b = halves(vectors.matrix(batch.column(1)))
            cells = assign(a, books[0]) * len(books[1]) + assign(b, books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())],
                                             ["vec_id", "v", "cell"])

    entries = (vectors.first_copies(whole, k + 1).select("vec_id", "v")
               .mapInArrow(index, "vec_id long, v array<double>, cell int").checkpoint())
    counts = np.zeros(n_cells, np.int64)  # one number for each cell, however many vectors
    for row in entries.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    enough = max(probe_share * counts.sum(), k + 1)  # the query may be among them

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if candidates.num_rows and queries.num_rows:
            own, asked = vectors.same_width(vectors.matrix(candidates["v"]), vectors.matrix(queries["v"]))
            ids, cells = candidates["vec_id"].to_numpy(), candidates["cell"].to_numpy()
            norms, (a, b) = np.sqrt((own * own).sum(axis=1)), halves(asked)
            first, second = distances(a, books[0]), distances(b, books[1])
            for i, query_id in enumerate(queries["vec_id"].to_pylist()):
                probed = np.zeros(n_cells, np.bool_)
                probed[nearest_cells(first[i], second[i], counts, enough)] = True
                met = np.flatnonzero(probed[cells] & (ids != query_id))
                score = own[met] @ asked[i] / norms[met]
                if len(met) > k:
                    kth = np.partition(score, len(met) - k)[len(met) - k]
                    met = met[score >= kth - 1e-9 * abs(kth)]
                # Once more with the same order of additions for all, so that equal vectors tie.
                score = (own[met] * asked[i]).sum(axis=1) / (norms[met] * np.sqrt((asked[i] ** 2).sum()))
                order = np.lexsort((ids[met], -score))[:k]
                for to, values in zip(out, (np.full(len(order), query_id), ids[met][order], score[order])):
                    to.append(values)
        flat = [np.concatenate(x) if x else np.empty(0) for x in out]
        return pa.table({"query_id": pa.array(flat[0].astype(np.int64)), "vec_id": pa.array(flat[1].astype(np.int64)),
                         "score": pa.array(flat[2].astype(np.float64))})

    partial = vectors.by_blocks(entries, whole.where(is_query), search,
                                "query_id long, vec_id long, score double")
    return vectors.best(partial, k, F.col("score"))


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fiftieth embedding against all others."""
    return nearest(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id % 50 = 0")
