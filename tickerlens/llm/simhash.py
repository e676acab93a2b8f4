"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from a ring of segments.  If two fingerprints differ in at most three bits,
then one can go round their four segments from some start so that after each segment the
differences met so far stay within the share that the length of the way allows: none after
one segment, one after two, two after three.  So one segment is equal, and the same holds
again for four segments of the rest.  Fingerprints meet in a bucket for every such pair of
equal segments; those whose way exceeds its budget go before all bits are compared.

Equal fingerprints are one node.  Large buckets are cut into blocks, and every two blocks are
compared in a task of its own.  A task returns no more links than it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.graph import connected_components
from tickerlens.session import checkpoint_root, table_path, written

#: Words in a shingle, and the seed of its hash.
WORDS, SEED = 3, 42
#: Most bits in which linked fingerprints differ.
LIMIT = 3
SEGMENTS = LIMIT + 1
#: Bits of a segment, and of a segment of the rest.
WIDTH, INNER = 16, 12
#: Shingles hashed at once.
CHUNK = 1 << 15
#: Fingerprints of a bucket's block.
BLOCK = 2048


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The bits that more than half of the shingles' hashes have set; 0 without words.

    Only A to Z are lower-cased; words end at blanks and the controls 9 to 13.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    words = min(words, len(found))
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(words))))
    votes = np.zeros(64, np.int64)
    while (part := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, CHUNK)]):
        bits = np.array(part, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(bits, axis=1, bitorder="little").sum(0, np.int64)
    most = votes * 2 > len(found) - words + 1
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed number, of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(work, "doc_id long, print long"))


def _turned(x: np.ndarray, by: np.ndarray | int, size: int) -> np.ndarray:
    """The lowest ``size`` bits of ``x`` turned right by ``by``."""
    by = np.asarray(by, np.uint64)
    full = np.uint64((1 << size) - 1)
    return ((x >> by) | (x << (np.uint64(size) - by) % np.uint64(size))) & full


def bucket_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of all buckets of each fingerprint, one row each.

    A key holds which segment comes first, which one of the rest, and the bits of both.
    """
    keys = []
    for first in range(SEGMENTS):
        turned = _turned(prints, first * WIDTH, 64)
        low, rest = turned & np.uint64((1 << WIDTH) - 1), turned >> np.uint64(WIDTH)
        for second in range(SEGMENTS):
            inner = _turned(rest, second * INNER, 64 - WIDTH) & np.uint64((1 << INNER) - 1)
            keys.append((np.uint64(first * SEGMENTS + second) << np.uint64(WIDTH + INNER))
                        | (low << np.uint64(INNER)) | inner)
    return np.stack(keys, 1).view(np.int64)


def _within(differences: np.ndarray, width: int) -> np.ndarray:
    """Whether the way over the segments, lowest bits first, keeps to its budget throughout."""
    fits = np.ones(len(differences), np.bool_)
    for n in range(1, SEGMENTS):
        fits &= np.bitwise_count(differences & np.uint64((1 << n * width) - 1)) <= n * LIMIT // SEGMENTS
    return fits


def near(a: np.ndarray, b: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether fingerprints that share the bucket ``key`` are linked.

    Pairs that exceed a budget there are linked in another bucket, if at all.
    """
    both = key.view(np.uint64) >> np.uint64(WIDTH + INNER)
    first, second = both // np.uint64(SEGMENTS), both % np.uint64(SEGMENTS)
    turned = _turned(a ^ b, first * np.uint64(WIDTH), 64)
    found = np.flatnonzero(_within(turned, WIDTH))
    rest = _turned(turned[found] >> np.uint64(WIDTH), second[found] * np.uint64(INNER), 64 - WIDTH)
    found = found[_within(rest, INNER)]
    found = found[np.bitwise_count(turned[found]) <= LIMIT]
    out = np.zeros(len(a), np.bool_)
    out[found] = True
    return out


def links(group: np.ndarray, key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each group; rows are sorted by group.

    Fingerprints that other links join already get none of their own.
    """
    parent = np.arange(len(prints))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ends = np.searchsorted(group, group, "right")
    at, apart, found = np.arange(len(prints)), 1, []
    while len(at := at[at + apart < ends[at]]):
        other = at + apart
        new = np.flatnonzero(parent[at] != parent[other])
        new = new[near(prints[at[new]], prints[other[new]], key[at[new]])]
        for i, j in zip(at[new].tolist(), other[new].tolist()):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((i, j))
        while len(new) and (parent[parent] != parent).any():
            parent = parent[parent]
        apart += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with one ``bucket`` stay together."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            bucket = table["bucket"].to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1]))
            yield table.slice(0, last)
            held = table.slice(last)
    if held is not None:
        yield held


def _links(nodes: DataFrame) -> DataFrame:
    """``src, dst``: links that join all near fingerprints among the distinct ``print``."""

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            keys = bucket_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(prints, keys.shape[1]))],
                                             ["key", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            bucket, key, prints = (c.to_numpy() for c in table.columns)
            found = links(bucket, key, prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in found], ["src", "dst"])

    keyed = nodes.select("print").mapInArrow(key_rows, "key long, print long")
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    blocks = F.floor(F.col("n") / BLOCK).cast("int") + 1
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (keyed.join(shared, "key").select("key", "print", blocks.alias("blocks"))
            .select("key", "print", own.alias("own"), other.alias("other"))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                    "key", "print")
            .repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(compare, "src long, dst long"))


def near_copies(docs: DataFrame, words: int = WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest id among all documents that links lead to, itself
    included; it is null where none of them has an id.  Texts without words (null, empty or
    blank) have the fingerprint zero and are linked like any others.  Repeated rows stay.
    """
    checkpoint_root(docs.sparkSession)
    rows = written(fingerprints(docs, words, doc_id, text), "fingerprints")
    nodes = written(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(_links(nodes)).withColumnRenamed("node", "print")
    joined = groups.join(nodes, "print")
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = written(groups.join(smallest, "component").select("print", "component_id"), "linked-fingerprints")
    labels = (nodes.join(labels, "print", "left")
              .select("print", F.coalesce("component_id", "least").alias("component_id")))
    return (rows.join(labels, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by the fingerprints of their three-word shingles."""
    return near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
