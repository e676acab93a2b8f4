"""Vector codes: each part of a vector becomes the number of the nearest entry of a codebook.

All arithmetic is on integers, so codes and codebooks are the same on every run and cluster.

Nearest entries are found by fixed pivots.  The distances of every part to its pivots are
computed once and stored.  In each round only the distances between pivots and codebook
entries are new; by the triangle inequality the difference of the two bounds the distance
of a part to an entry from below.  Entries are tried in the order of that bound until it
exceeds the best exact distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import table_path, written

#: Steps in one unit of a component.
SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Pivots of each part position.
PIVOTS = 4
#: Rows that are searched at once.
SLICE_ROWS = 2048
#: Components from this size on count as not finite: sums of their squares might not fit a long.
LARGEST = float(1 << 16)


def pivots_of(book: np.ndarray) -> np.ndarray:
    """Entries of each part's codebook that lie far apart, as ``parts x pivots x width``."""
    at = np.arange(len(book))
    chosen = [book[:, 0]]
    while len(chosen) < min(PIVOTS, book.shape[1]):
        nearest = np.min([((book - p[:, None]) ** 2).sum(2) for p in chosen], 0)
        chosen.append(book[at, nearest.argmax(1)])
    return np.stack(chosen, 1)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices."""
    return np.sqrt(((points[:, None].astype(float) - others[None]) ** 2).sum(2))


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each point, ties to the lower one, and the squared distance.

    ``to_pivots`` holds the distances of the points to the pivots.
    """
    bound = np.zeros((len(points), len(entries)))
    for own, other in zip(to_pivots.T, distances(pivots, entries)):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    # Roots are rounded; the bound is lowered by more than that, so that no entry is missed.
    bound = np.maximum(bound * (1 - 1e-12) - 1e-6, 0) ** 2
    index = np.zeros(len(points), np.int64)
    best = np.full(len(points), np.iinfo(np.int64).max)
    open_rows = np.arange(len(points))
    for _ in range(len(entries)):
        entry = bound.argmin(1)
        exact = ((points[open_rows] - entries[entry]) ** 2).sum(1)
        closer = (exact < best[open_rows]) | (exact == best[open_rows]) & (entry < index[open_rows])
        best[open_rows[closer]], index[open_rows[closer]] = exact[closer], entry[closer]
        bound[np.arange(len(entry)), entry] = np.inf
        still = bound.min(1) <= best[open_rows]
        open_rows, bound = open_rows[still], bound[still]
        if not len(open_rows):
            break
    return index, best


def _slices(batches: Iterator[pa.RecordBatch], book: np.ndarray) -> Iterator[tuple]:
    """Rows with their parts ``rows x parts x width`` and their distances to the pivots."""
    parts, _, width = book.shape
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(at, SLICE_ROWS)
            points = rows.column(0).flatten().to_numpy().reshape(-1, parts, width)
            yield rows, points, rows.column(1).flatten().to_numpy().reshape(len(points), parts, -1)


def _measured(rows: DataFrame, width: int, pivots: np.ndarray) -> DataFrame:
    """``v``, the distances ``to_pivots`` of all its parts, and the other columns in ``own``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                points = part.column(0).flatten().to_numpy().reshape(part.num_rows, len(pivots), width)
                found = np.stack([distances(points[:, p], pivots[p]) for p in range(len(pivots))], 1)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found[0].size)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists.cast(pa.list_(pa.float64())), part.column(1)], ["v", "to_pivots", "own"])

    return rows.select("v", "own").mapInArrow(
        work, f"v array<long>, to_pivots array<double>, own {rows.schema['own'].dataType.simpleString()}")


def _moved(rows: DataFrame, book: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebook with each entry at the mean of its parts, rounded down."""
    parts, entries, width = book.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(book.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, points, to_pivots in _slices(batches, book):
            for p in range(parts):
                index, _ = nearest(points[:, p], to_pivots[:, p], book[p], pivots[p])
                np.add.at(sums[p], index, points[:, p])
                counts[p] += np.bincount(index, minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]),
             pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))], ["entry", "n", "sums"])

    totals = (rows.select("v", "to_pivots").mapInArrow(work, "entry long, n long, sums array<long>").groupBy("entry")
              .agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)]))
    moved = book.reshape(-1, width).copy()
    # One row an entry comes here, whatever the number of vectors.
    for entry, n, *sums in totals.collect():
        moved[entry] = [s // n for s in sums]
    return moved.reshape(book.shape)


def _coded(rows: DataFrame, book: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``own``, the ``code`` (one byte a part) and the ``error`` of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points, to_pivots in _slices(batches, book):
            found = [nearest(points[:, p], to_pivots[:, p], book[p], pivots[p]) for p in range(len(book))]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(np.sum([best for _, best in found], 0)), batch.column(2)], ["code", "error", "own"])

    return rows.select("v", "to_pivots", "own").mapInArrow(
        work, f"code binary, error long, own {rows.schema['own'].dataType.simpleString()}")


def encode(table: DataFrame, keep: Sequence[str] = ("vec_id",), vec_id: str = "vec_id", vector: str = "embedding",
           parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray | None]:
    """The columns ``keep``, ``code`` and ``error`` of every vector, and the codebooks.

    Codebooks start as the parts of the vectors with the smallest ids (at most 256) and have
    the shape ``parts x entries x width``.  Rows whose vector is null or empty or holds a
    null, non-finite or huge component (from 2**16) are left out.  Repeated rows count each
    time; of equal ids the smaller vector comes first, and null ids come last.  Vectors end in
    zeros up to the longest one's length, rounded up to equal parts.  A table without usable
    vectors gives no rows and no codebooks.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE))
    fits = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    rows = table.where((F.size(vector) > 0) & fits).select(whole.alias("v"),
                                                           F.col(vec_id).alias("id"), F.struct(*keep).alias("own"))
    longest = rows.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return rows.select("own.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), None
    width = -(-longest // parts)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("v"))
    rows = rows.withColumn("v", F.concat("v", zeros))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").select("v").limit(entries).collect()
    book = np.array([r.v for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    pivots = pivots_of(book)
    rows = written(_measured(rows, width, pivots), "pivot-distances")
    for _ in range(rounds):
        book = _moved(rows, book, pivots)
    return _coded(rows, book, pivots).select("own.*", "code", "error"), book


def run_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all that share its label."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    coded, book = encode(table, keep=("vec_id", "label"))
    coded = written(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    listed = "" if book is None else ",".join(map(str, book.ravel().tolist()))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")))
