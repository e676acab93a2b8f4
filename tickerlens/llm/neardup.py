"""Near-duplicate documents by banded MinHash, checked with odd sketches and full sets.

1. Every text becomes the set of its word shingles.  Equal sets are one node from here on.
2. MinHash samples of a set are grouped into bands; nodes that share a band are candidates.
   Nodes joined by candidates form a cluster, which holds every pair worth a look.
3. Within a cluster pairs are compared by odd sketches: bitmaps in which every MinHash sample
   flips one bit, so that the bits set in the XOR of two sketches tell how many samples
   differ.  Pairs that may be similar enough are confirmed on their full sets, unless other
   links already join them.
4. Confirmed links give the groups.

Large clusters are cut into blocks and every pair of blocks is compared in a task of its
own, so a task's memory does not grow with a cluster, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import texts
from tickerlens.operators.graph import connected_components
from tickerlens.session import checkpoint_root, table_path, written

#: Words in a shingle.
WORDS = 5
#: Least similarity of linked documents, in percent: 100 * shared >= PERCENT * all shingles.
PERCENT = 80
#: MinHash samples, and how many of them make a band.  Of two sets with similarity 0.8, one
#: pair in 30,000 shares none of the 26 bands.
SAMPLES, ROWS = 130, 5
#: Bits of an odd sketch.
SKETCH_BITS = 512
#: Nodes of one cluster that are compared at once.
BLOCK_NODES = 1024

_MULTIPLIERS = np.random.default_rng(1618).integers(1, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def _chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return texts.mix(left * np.uint64(0x9FB21C651E98DF25) + right)


def shingles(data: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the texts' runs of ``n`` words, and where each text's begin."""
    low = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, stops, counts = texts.word_bounds(low, ends)
    words = texts.SubstringHash(low).at(starts, stops)
    begin = np.concatenate([[0], np.cumsum(counts)])
    runs = words.copy()
    for k in range(1, n):
        runs[:-k] = _chain(runs[:-k], words[k:])
    found = []
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        if b - a >= n:
            found.append(np.unique(runs[a:b - n + 1]))
        elif b > a:  # too short for a run: the whole sequence is one
            whole = words[a:a + 1] + np.uint64(b - a)
            for k in range(a + 1, b):
                whole = _chain(whole, words[k:k + 1])
            found.append(whole)
        else:
            found.append(words[:0])
    return np.concatenate(found) if found else words[:0], np.cumsum([0, *map(len, found)])


def samples(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash samples of each non-empty set, one row a set."""
    return np.stack([np.minimum.reduceat(hashes * a, at[:-1]) for a in _MULTIPLIERS], axis=1)


def odd_sketches(found: np.ndarray) -> np.ndarray:
    """Bitmaps of ``SKETCH_BITS`` bits in which each sample flips one bit."""
    bits = texts.mix(found + np.arange(found.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flips = np.zeros((len(found), SKETCH_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(found))[:, None], bits.astype(np.int64)), 1)
    return np.packbits(flips & 1, axis=1).view(np.uint64)


def most_bits(percent: int) -> float:
    """Bits that the XOR of two odd sketches has at most if the sets are ``percent`` similar.

    The expected number, and five standard deviations for the spread of the samples that
    differ and of the bits they meet on.
    """
    differ = 1 - percent / 100
    flips = 2 * SAMPLES * differ
    expected = SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS))
    spread = 4 * SAMPLES * differ * (1 - differ) + flips * 2 * flips / SKETCH_BITS
    return expected + 5 * np.sqrt(spread)


def set_hashes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit value for each non-empty set."""
    return texts.mix(np.add.reduceat(texts.mix(hashes), at[:-1]) + np.diff(at).astype(np.uint64)).view(np.int64)


def _signatures(rows: DataFrame, words: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in texts.slices(batches, "text"):
            hashes, at = shingles(data, ends, words)
            sizes = np.diff(at)
            some = sizes > 0
            node, bands = np.zeros(len(sizes), np.int64), np.empty((0, SAMPLES // ROWS), np.int64)
            if some.any():
                at = np.append(at[:-1][some], at[-1])
                node[some] = set_hashes(hashes, at)
                groups = samples(hashes, at).reshape(-1, SAMPLES // ROWS, ROWS)
                bands = np.arange(SAMPLES // ROWS, dtype=np.uint64)[None, :] + np.uint64(1)
                for k in range(ROWS):
                    bands = _chain(bands, groups[:, :, k])
                bands = bands.view(np.int64)
            starts = np.concatenate([[0], np.cumsum(some * bands.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(node, mask=~some),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(bands.reshape(-1)))],
                ["mark", "doc_id", "n_shingles", "node", "bands"])

    return rows.mapInArrow(work, "mark long, doc_id long, n_shingles long, node long, bands array<long>")


class _Groups:
    """Which of a few nodes are joined, as one label each."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.label[self.label == self.label[b]] = self.label[a]


def links(nodes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT,
          first: int | None = None) -> list[tuple[int, int]]:
    """Links that join all nodes which links of at least ``percent`` similarity join.

    With ``first``, only pairs between the first so many nodes and the others are compared.
    """
    n = len(nodes)
    sizes = np.array([len(s) for s in sets])
    begin = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = odd_sketches(samples(np.concatenate(sets), np.append(begin, sizes.sum())))
    limit, joined, found = most_bits(percent), _Groups(n), []
    marked = np.zeros(len(values), np.bool_)
    for i in range(n if first is None else first):
        others = np.arange(i + 1 if first is None else first, n)
        low, high = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
        others = others[(joined.label[others] != joined.label[i]) & (100 * low >= percent * high)]
        others = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1) <= limit]
        if not len(others):
            continue
        own = places[begin[i]:begin[i] + sizes[i]]
        marked[own] = True
        size = sizes[others]
        to = np.cumsum(size)
        source = np.arange(int(to[-1])) + np.repeat(begin[others] - to + size, size)
        shared = np.add.reduceat(marked[places[source]].astype(np.int64), to - size)
        marked[own] = False
        for j in others[100 * shared >= percent * (sizes[i] + size - shared)].tolist():
            if joined.label[j] != joined.label[i]:
                joined.join(i, j)
                found.append((int(nodes[i]), int(nodes[j])))
    return found


def _confirmed(texts_of_nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``src, dst`` within clusters; input ``node, cluster, part, parts, text``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in texts.slices(batches, "text"):
            hashes, at = shingles(data, ends, words)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4],
                 pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                ["node", "cluster", "part", "parts", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_task(rows: list[tuple]) -> list[tuple[int, int]]:
            rows = sorted({r[4]: r for r in rows}.values(), key=lambda r: (r[3], r[4]))
            low = sum(r[3] == r[1] for r in rows)
            if len(rows) < 2 or rows[0][1] != rows[0][2] and low in (0, len(rows)):
                return []
            return links(np.array([r[4] for r in rows]), [np.frombuffer(r[5], np.uint64) for r in rows], percent,
                         None if rows[0][1] == rows[0][2] else low)

        rows: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[:3] != rows[0][:3]:
                    found += of_task(rows)
                    rows = []
                rows.append(row)
            yield _pairs(found)
        yield _pairs(of_task(rows))

    # A node meets its own block and each other one of its cluster.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (texts_of_nodes.select("node", "cluster", "part", "parts", "text")
             .mapInArrow(sets, "node long, cluster long, part int, parts int, shingles binary")
             .withColumn("other", other)
             .select("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "node", "shingles"))
    return (dealt.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
            .mapInArrow(compare, "src long, dst long"))


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                       pa.array([b for _, b in found], pa.int64())], ["src", "dst"])


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    Words are runs of bytes other than blanks and the controls 9 to 13, with A-Z in lower
    case.  A text with fewer than ``words`` words has its whole sequence as its one shingle.
    ``component_id`` is the smallest id reachable over links; ``kept`` marks its document.

    A text that is null or without words has no shingles and is linked with nothing.  Rows
    that repeat an id and its text are one document and all carry its group; of those kept
    all are marked.  A null id is never the smallest unless its group has no other.  Other
    columns are ignored.
    """
    component = F.coalesce("component_id", "doc_id")
    return (_grouped(docs, words, percent, doc_id, text)
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each group.

    It is the one with the smallest id; a null id comes last.  Texts without words are linked
    with nothing.  Of rows that repeat an id and its text one stays.
    """
    alone = F.col("component").isNull()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "mark", "copies")
    kept = written(_grouped(docs, words, percent, doc_id, text)
                   .groupBy(alone.alias("alone"), F.coalesce("component", "mark").alias("group"), "doc_id", "mark")
                   .agg(F.count("*").alias("copies"))
                   .groupBy("alone", "group").agg(F.min(place).alias("least"))
                   .select("least.doc_id", "least.mark", "least.copies"), "kept-documents")
    # Few rows repeat as a rule; a table of their own spares the other texts a shuffle.
    repeated = written(kept.where("copies > 1"), "repeated-documents")

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = (F.col(f"d.{doc_id}").eqNullSafe(F.col("k.doc_id"))
                & (F.xxhash64(f"d.{doc_id}", f"d.{text}") == F.col("k.mark")))
        return docs.alias("d").join(chosen.alias("k"), same, "left_semi")

    single = (rows_of(repeated).groupBy(doc_id, F.xxhash64(doc_id, text))
              .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return rows_of(kept.where("copies = 1")).unionByName(single)


def _grouped(docs: DataFrame, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """Every row's ``mark, doc_id, n_shingles``, its group ``component`` and that group's smallest id."""
    checkpoint_root(docs.sparkSession)
    # The mark finds a node's text again, also where ids are null or stand for several texts.
    rows = docs.select(F.xxhash64(doc_id, text).alias("mark"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text"))
    signed = _signatures(rows, words).checkpoint()
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("mark").alias("mark"), F.first("bands").alias("bands"))
    shared = (nodes.select("node", F.explode("bands").alias("band")).groupBy("band")
              .agg(F.min("node").alias("src"), F.max("node").alias("last")).where("src != last").select("band", "src"))
    near = (nodes.select("node", F.explode("bands").alias("band")).join(shared, "band")
            .select("src", F.col("node").alias("dst")).where("src != dst").distinct())
    clusters = connected_components(near)
    parts = (F.col("size") / BLOCK_NODES).cast("int") + 1
    sized = clusters.join(clusters.groupBy("component").agg(F.count("*").alias("size")), "component")
    wanted = (sized.join(nodes.select("node", "mark"), "node")
              .select("mark", "node", F.col("component").alias("cluster"), parts.alias("parts"),
                      F.pmod(F.xxhash64("node"), parts).cast("int").alias("part")))
    confirmed = _confirmed(rows.select("mark", "text").join(wanted, "mark"), words, percent).checkpoint()
    groups = connected_components(confirmed)
    least = (nodes.select("node", "doc_id").join(groups, "node", "left")
             .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    least = least.join(least.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    return (signed.select("mark", "doc_id", "n_shingles", "node")
            .join(least.select("node", "component", "component_id"), "node", "left").drop("node"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by the similarity of their two-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=2)
