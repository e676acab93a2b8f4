"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the longest allowed sequence,
as often as it fits, and then the powers of two that add up to the rest, longest first.
Every piece is a sequence of its own: no sequence crosses documents, none holds padding,
and training draws each batch from the bucket of one length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import texts, tokens
from tickerlens.session import table_path

#: Id appended to every document.
END_ID = 1
#: Longest sequence; a power of two.
LONGEST = 2048

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def binary_pieces(sizes: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which document each piece belongs to, where it starts in it, and its length."""
    which, starts, lengths = [], [], []
    whole = sizes // longest
    owner = np.repeat(np.arange(len(sizes)), whole)
    which.append(owner)
    starts.append((np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)) * longest)
    lengths.append(np.full(len(owner), longest))
    at, piece = whole * longest, longest // 2
    while piece:
        owner = np.flatnonzero(sizes & piece)
        which.append(owner)
        starts.append(at[owner])
        lengths.append(np.full(len(owner), piece))
        at = at + (sizes & piece)
        piece //= 2
    which, starts, lengths = map(np.concatenate, (which, starts, lengths))
    order = np.lexsort((starts, which))
    return which[order], starts[order], lengths[order]


def pack(docs: DataFrame, spec: str, end_id: int = END_ID, longest: int = LONGEST,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of all documents, one row each.

    ``spec`` is the tokenizer's JSON text.  Returns ``doc_id``, ``start`` (the document's
    ids before the piece), ``length`` (the bucket: a power of two up to ``longest``),
    ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (always 0, as a sequence holds one piece).

    A null or empty text is the end id alone.  Rows that repeat a document, or its id, are
    packed as often as they occur.  A null id stays null.  Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(spec)
        for rows, data, ends in texts.slices(batches, "text"):
            ids, at = encoder.encode(data, ends)
            # Each document's end id goes behind its own ids.
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            sizes = np.diff(at) + 1
            which, starts, lengths = binary_pieces(sizes, longest)
            # The pieces lie back to back in the order of the ids.
            offsets = np.concatenate([[0], np.cumsum(lengths)]) * 4
            yield pa.RecordBatch.from_arrays([
                rows.column(0).take(pa.array(which)), pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(which),
                                      [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]),
                pa.array(sizes[which], pa.int64()),
            ], ["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return (rows.mapInArrow(work, _SCHEMA)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, from which batches are drawn."""
    sequences.write.partitionBy("length").parquet(path)


def run_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; each sequence is listed with a checksum in place of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spec = tokens.read_spec(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack(docs, spec).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                   "doc_tokens", "sequence_id", "offset")
