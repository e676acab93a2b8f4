"""Greedy word-piece lengths of texts by a longest-match automaton.

The vocabulary is a trie of byte strings.  Where a node has no branch for the next byte,
its failure link leads to the node for what is left after the longest pieces are taken off;
the number of pieces taken on the way is stored, so a word's length is a sum over one walk
of its bytes and no piece is ever built.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import texts, tokens
from tickerlens.session import table_path

#: With fewer words than this still going, each is walked on its own.
_FEW = 24


def byte_pieces(spec: str) -> list[bytes]:
    """The vocabulary of a byte-level tokenizer file as byte strings.

    Such files write the bytes 33-126, 161-172 and 174-255 as the characters of the same
    numbers, and the others in their order as the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    found = json.loads(spec)["model"]["vocab"]
    return [bytes(letters[c] for c in piece) for piece in found if all(c in letters for c in piece)]


class LongestMatch:
    """Counts the pieces that greedy longest match gives for words.

    A word is matched with a blank before it, as vocabularies hold the pieces that begin a
    word.  Every single byte must be a piece, so that no word is without pieces.
    """

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = True
        if len(children[0]) < 256 or not all(is_piece[n] for n in children[0].values()):
            raise ValueError("every single byte must be in the vocabulary")
        n = len(children)
        self.step, self.popped = np.zeros((n, 256), np.int32), np.zeros((n, 256), np.uint8)
        self.rest = np.zeros(n, np.int32)  # pieces of what a node stands for
        self.step[0, list(children[0])] = list(children[0].values())
        link, taken = np.zeros(n, np.int32), np.zeros(n, np.int32)
        level = [(0, byte, node) for byte, node in children[0].items()]
        while level:
            below = []
            for parent, byte, node in level:
                if is_piece[node]:
                    taken[node] = 1
                else:
                    left = link[parent]
                    link[node] = self.step[left, byte]
                    taken[node] = taken[parent] + self.popped[left, byte]
                to = link[node]
                self.step[node], self.popped[node] = self.step[to], self.popped[to] + taken[node]
                self.rest[node] = taken[node] + self.rest[to]
                for byte_below, child in children[node].items():
                    self.step[node, byte_below], self.popped[node, byte_below] = child, 0
                    below.append((node, byte_below, child))
            level = below
        self.begin = int(self.step[0, 32])

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each word ``data[start:end]``."""
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")
        at, sizes = starts[order], sizes[order]
        state = np.full(len(order), self.begin, np.int64)
        found = np.zeros(len(order), np.int64)
        step, popped = self.step.reshape(-1), self.popped.reshape(-1)
        done, left = 0, len(order)
        while True:
            left = int(np.searchsorted(-sizes[:left], -done, "left"))  # words longer than done
            if left < _FEW:
                break
            edge = state[:left] * 256 + data[at[:left] + done]
            found[:left] += popped[edge]
            state[:left] = step[edge]
            done += 1
        for word in range(left):
            now, pieces = int(state[word]), 0
            for byte in data[at[word] + done:at[word] + sizes[word]].tolist():
                pieces += int(self.popped[now, byte])
                now = int(self.step[now, byte])
            state[word], found[word] = now, found[word] + pieces
        out = np.empty(len(order), np.int64)
        out[order] = found + self.rest[state]
        return out


@lru_cache(maxsize=1)
def automaton(spec: str) -> LongestMatch:
    """The worker process's automaton for a tokenizer given as its JSON text."""
    return LongestMatch(byte_pieces(spec))


def count_pieces(docs: DataFrame, spec: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and greedy word pieces of every text: ``doc_id, n_words, n_pieces``.

    Words are runs of bytes other than blanks and the controls 9 to 13.  A null or empty
    text has none.  Repeated rows are counted as often as they occur; other columns are
    ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(spec)
        for rows, data, ends in texts.slices(batches, "text"):
            starts, stops, words = texts.word_bounds(data, ends)
            sums = np.concatenate([[0], np.cumsum(machine.count(data, starts, stops))])
            upto = np.concatenate([[0], np.cumsum(words)])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(words, pa.int64()), pa.array(np.diff(sums[upto]), pa.int64())],
                ["doc_id", "n_words", "n_pieces"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(work, "doc_id long, n_words long, n_pieces long")


def run_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the word pieces of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spec = tokens.read_spec(os.path.join(folder, "byte_bpe_50k.json"))
    return count_pieces(spark.read.parquet(table_path(tables_dir, "documents")), spec)
