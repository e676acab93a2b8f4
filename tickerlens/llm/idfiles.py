"""Token-id files: the ids of all documents in order, in word-aligned blocks.

The files are a Parquet table, so that they can lie in any store Spark reaches.  A row is a
block of whole documents in ascending order of their ids:

* ``file``, ``block``: position of the block; blocks follow each other by these two;
* ``doc_ids``, ``sizes``: the block's documents and how many ids each has;
* ``n_ids``: how many ids the block holds;
* ``id_table``: the distinct ids of the block as unsigned 32-bit little-endian numbers, the
  most frequent first;
* ``groups``: first word of every group of 256 ids, unsigned 32-bit little-endian;
* ``words``: positions in ``id_table``, packed into 64-bit little-endian words
  (see ``wordcodec``).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm import texts, tokens, wordcodec
from tickerlens.session import table_path, work_path

#: Id appended to every document.
END_ID = 0

_FILE_SCHEMA = ("file int, block int, doc_ids array<long>, sizes array<long>, n_ids long, "
                "id_table binary, groups binary, words binary")


def write_ids(docs: DataFrame, path: str, spec: str, end_id: int = END_ID,
              doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all documents and write their ids in ascending order of ``doc_id``.

    A null or empty text is the end id alone.  Repeated rows and repeated ids are all
    written, equal ids in the order of their texts.  Null ids come first.  Other columns are
    ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, block = tokens.encoder(spec), TaskContext.get().partitionId(), 0
        for rows, data, ends in texts.slices(batches, "text"):
            ids, at = encoder.encode(data, ends)
            ids = np.insert(ids, at[1:], end_id)
            table, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            words, groups = wordcodec.encode(rank[places])
            yield pa.RecordBatch.from_arrays([
                pa.array([file], pa.int32()), pa.array([block], pa.int32()),
                pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(0)),
                pa.array([np.diff(at) + 1], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
                pa.array([table[order].astype("<u4").tobytes()]),
                pa.array([groups.astype("<u4").tobytes()]), pa.array([words.astype("<u8").tobytes()]),
            ], ["file", "block", "doc_ids", "sizes", "n_ids", "id_table", "groups", "words"])
            block += 1

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(work, _FILE_SCHEMA).write.parquet(path))


def block_ids(id_table: bytes, groups: bytes, words: bytes, n_ids: int) -> np.ndarray:
    """The ids of one block."""
    places = wordcodec.decode(np.frombuffer(words, "<u8"), np.frombuffer(groups, "<u4").astype(np.int64),
                              n_ids)
    return np.frombuffer(id_table, "<u4")[places]


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents from id files: ``doc_id, file, block, before, n_tokens, ids``.

    ``before`` counts the ids of the block's earlier documents; ``ids`` are unsigned 32-bit
    little-endian numbers.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, block, doc_ids, sizes, n_ids, table, groups, words = (
                    batch.column(i)[row] for i in range(batch.num_columns))
                ids = block_ids(table.as_py(), groups.as_py(), words.as_py(), n_ids.as_py())
                ends = np.concatenate([[0], np.cumsum(sizes.values.to_numpy(zero_copy_only=False))])
                n = len(ends) - 1
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(np.full(n, file.as_py()), pa.int32()),
                    pa.array(np.full(n, block.as_py()), pa.int32()), pa.array(ends[:-1], pa.int64()),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.Array.from_buffers(pa.binary(), n, [
                        None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                ], ["doc_id", "file", "block", "before", "n_tokens", "ids"])

    columns = ["file", "block", "doc_ids", "sizes", "n_ids", "id_table", "groups", "words"]
    return (spark.read.parquet(path).select(*columns)
            .mapInArrow(work, "doc_id long, file int, block int, before long, n_tokens long, ids binary"))


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids before each block: ``file, block, block_start``.

    Blocks are summed within their file; only one row a file is summed over all files.
    """
    blocks = spark.read.parquet(path).select("file", "block", "n_ids")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.groupBy("file").agg(F.sum("n_ids").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(earlier.orderBy("file")), F.lit(0)).alias("file_start")))
    inside = F.coalesce(F.sum("n_ids").over(earlier.partitionBy("file").orderBy("block")), F.lit(0))
    return (blocks.withColumn("inside", inside).join(files, "file")
            .select("file", "block", (F.col("file_start") + F.col("inside")).alias("block_start")))


def run_id_files(spark: SparkSession, tables_dir: str, path: str | None = None,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Write the id files of all documents, then list each document as the files hold it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spec = tokens.read_spec(os.path.join(folder, "byte_bpe_50k.json"))
    path = path or work_path(spark, "token-ids")
    write_ids(spark.read.parquet(table_path(tables_dir, "documents")), path, spec)
    documents = (read_ids(spark, path)
                 .select("doc_id", "file", "block", "before", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    return (documents.join(block_starts(spark, path), ["file", "block"])
            .select("doc_id", (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
