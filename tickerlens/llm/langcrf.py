"""Language identification of words by a linear-chain conditional random field.

Every word gets scores for each language from its beginnings and endings, its n-grams and
the word itself; learned transitions tie neighbouring words together.  Forward-backward
gives each word's language probabilities, so a text may switch languages midway.  A text's
language is the one with the highest mean probability over its words.

A word is a run of letters: ASCII letters (in lower case) and all bytes outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickerlens.llm import texts
from tickerlens.session import table_path

#: Returned for texts without letters.
UNKNOWN = "und"
#: Labelled documents of each language that the model is fitted on, at most about.
PER_LANGUAGE = 400
#: Feature weights are kept in this many slots, chosen by hash.
SLOTS = 1 << 16
#: Most words of the pieces that are joined to code-switched sequences for fitting.
PIECE = 16

_CHUNK = 64


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LOWER = _lower()


def words_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts and ends of the words, and the number in each text."""
    low = _LOWER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # capitals of the Latin-1 block
    lead = lead[(data[lead + 1] >= 0x80) & (data[lead + 1] <= 0x9E) & (data[lead + 1] != 0x97)]
    low[lead + 1] += 32
    letter = ((low >= 97) & (low <= 122)) | (low >= 128)
    return low, *texts.word_bounds(np.where(letter, low, np.uint8(32)), ends)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def features(low: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of all features of the words, and how many each word has."""
    hashes = texts.SubstringHash(low)
    kinds = [hashes.at(starts, stops) ^ np.uint64(1)]
    for n in (1, 2, 3):
        kinds.append(hashes.at(starts, np.minimum(starts + n, stops)) ^ np.uint64(2 + n))
        kinds.append(hashes.at(np.maximum(stops - n, starts), stops) ^ np.uint64(8 + n))
    fixed = np.stack(kinds, axis=1)
    grams = np.maximum(stops - starts - 2, 0)
    every = hashes.every(3)
    inner = every[spans(starts, grams)] if len(every) else np.empty(0, np.uint64)
    counts = fixed.shape[1] + grams
    out = np.empty(int(counts.sum()), np.uint64)
    begin = np.cumsum(counts) - counts
    out[begin[:, None] + np.arange(fixed.shape[1])] = fixed
    out[spans(begin + fixed.shape[1], grams)] = inner
    return (texts.mix(out) % np.uint64(SLOTS)).astype(np.int64), counts


@dataclass
class Model:
    """Languages, feature weights (slot, language) and transitions (from, to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, low: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Score of every language for every word, computed once for each distinct word."""
        _, first, which = np.unique(texts.SubstringHash(low).at(starts, stops), return_index=True,
                                    return_inverse=True)
        slots, counts = features(low, starts[first], stops[first])
        return np.add.reduceat(self.weights[slots], np.cumsum(counts) - counts, axis=0)[which]


def marginals(scores: np.ndarray, begins: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Language probabilities of every word by forward-backward."""
    return forward_backward(scores, begins, transitions)[0]


def forward_backward(scores: np.ndarray, begins: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word, and the expected number of each transition.

    ``scores`` are the emissions of all texts back to back, ``begins`` marks the first word
    of each text.  The words are cut into chunks that are worked on side by side: first what
    each chunk does to any state it is entered with, then the states at the chunks' borders,
    then the words within.
    """
    n, k = scores.shape
    chunks = -(-n // _CHUNK)
    pad = chunks * _CHUNK - n
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit = np.concatenate([emit, np.ones((pad, k))]).reshape(chunks, _CHUNK, k)
    fresh = np.concatenate([begins, np.ones(pad, np.bool_)]).reshape(chunks, _CHUNK)
    move = np.exp(transitions - transitions.max())

    def enter(state: np.ndarray, t: int) -> np.ndarray:
        """Step into word ``t`` of each chunk; a new text forgets what came before."""
        new = fresh[:, t].reshape(-1, *[1] * (state.ndim - 1))
        state = np.where(new, state.sum(axis=-1, keepdims=True), state @ move)
        state = state * (emit[:, t, None] if state.ndim == 3 else emit[:, t])
        return state / state.sum(axis=tuple(range(1, state.ndim)), keepdims=True)

    whole = np.broadcast_to(np.eye(k), (chunks, k, k))
    for t in range(_CHUNK):
        whole = enter(whole, t)
    before, after = np.empty((chunks, k)), np.empty((chunks, k))
    state = np.full(k, 1.0 / k)
    for c in range(chunks):
        before[c] = state
        state = state @ whole[c]
        state /= state.sum()
    state = np.full(k, 1.0 / k)
    for c in range(chunks - 1, -1, -1):
        after[c] = state
        state = whole[c] @ state
        state /= state.sum()
    forward = np.empty_like(emit)
    for t in range(_CHUNK):
        before = forward[:, t] = enter(before, t)
    backward = np.empty_like(emit)
    for t in range(_CHUNK - 1, -1, -1):
        backward[:, t] = after
        after = emit[:, t] * after
        after = np.where(fresh[:, t, None], after.sum(axis=1, keepdims=True), after @ move.T)
        after /= after.sum(axis=1, keepdims=True)
    forward, backward = forward.reshape(-1, k)[:n], backward.reshape(-1, k)[:n]
    inner = np.flatnonzero(~begins[1:])
    ahead = (emit.reshape(-1, k)[:n] * backward)[inner + 1]
    scale = np.einsum("ni,ij,nj->n", forward[inner], move, ahead)
    expected = move * ((forward[inner] / scale[:, None]).T @ ahead)
    found = forward * backward
    return found / found.sum(axis=1, keepdims=True), expected


def fit(labelled: pa.Table, epochs: int = 4, rate: float = 0.05) -> Model:
    """Fit on ``text, lang`` rows by stochastic gradient steps on the log-likelihood.

    The texts are cut into pieces, and random pieces are joined in pairs, so that the
    transitions learn from sequences that switch languages.  A short text, or what is left
    at a text's end, is a shorter piece.
    """
    languages = sorted(set(labelled["lang"].to_pylist()))
    found: list[tuple[np.ndarray, ...]] = []
    for rows, data, ends in texts.slices(labelled.to_batches(), "text"):
        low, starts, stops, counts = words_of(data, ends)
        lang = np.array([languages.index(x) for x in rows.column("lang").to_pylist()])
        if len(starts):
            slots, sizes = features(low, starts, stops)
            pieces = -(-counts // PIECE)
            lengths = np.full(int(pieces.sum()), PIECE)
            some = counts > 0
            lengths[np.cumsum(pieces)[some] - 1] = (counts - (pieces - 1) * PIECE)[some]
            found.append((slots.astype(np.int32), sizes, np.repeat(lang, pieces), lengths))
    k = len(languages)
    weights, moves = np.zeros((SLOTS, k)), np.zeros((k, k))
    if k < 2 or not found:
        return Model(languages, weights.astype(np.float32), moves)
    slots, sizes, labels, lengths = map(np.concatenate, zip(*found))
    where, first = np.cumsum(sizes) - sizes, np.cumsum(lengths) - lengths
    rng = np.random.default_rng(11)
    squares, move_squares = np.full((SLOTS, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 512):
            some = order[at:at + 512]
            word = spans(first[some], lengths[some])
            size = sizes[word]
            slot = slots[spans(where[word], size)]
            truth = np.repeat(labels[some], lengths[some])
            begins = np.zeros(len(truth), np.bool_)
            begins[(np.cumsum(lengths[some]) - lengths[some])[::2]] = True
            scores = np.add.reduceat(weights[slot], np.cumsum(size) - size, axis=0)
            chances, expected = forward_backward(scores, begins, moves)
            error = -chances
            error[np.arange(len(truth)), truth] += 1
            spread = np.repeat(error, size, axis=0)
            step = np.stack([np.bincount(slot, spread[:, j], SLOTS) for j in range(k)], axis=1) / len(truth)
            squares += step * step
            weights += rate * step / np.sqrt(squares)
            inner = ~begins[1:]
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[:-1][inner], truth[1:][inner]), 1.0)
            step = (seen - expected) / len(truth)
            move_squares += step * step
            moves += rate * step / np.sqrt(move_squares)
    return Model(languages, weights.astype(np.float32), moves)


def sample_labelled(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` rows ``text, lang`` of each language, chosen by hash."""
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # One number for each language, of which the model keeps far more.
    counts = rows.groupBy("lang").count().collect()
    part = F.lit(0.0)
    for row in counts:
        part = F.when(F.col("lang") == row["lang"], F.lit(per_language / row["count"])).otherwise(part)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < part).select("text", "lang")


def judge(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``word_score``.

    ``lang_score`` is the language's mean probability over the words.  ``word_score`` is the
    mean of each word's highest probability, whatever its language, so it stays high where a
    text switches languages.

    A null text, or one without letters, is ``und`` with scores 0.  Repeated rows are all
    judged; all other columns are passed through.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for rows, data, ends in texts.slices(batches, text):
            low, starts, stops, counts = words_of(data, ends)
            best, score = np.full(len(counts), len(names) - 1), np.zeros((2, len(counts)))
            some = np.flatnonzero(counts)
            # Without ASCII letters the rest may be signs only.
            plain = np.concatenate([[0], np.cumsum((low >= 97) & (low <= 122))])
            for i in some[plain[ends[some + 1]] == plain[ends[some]]].tolist():
                if not any(map(str.isalpha, data[ends[i]:ends[i + 1]].tobytes().decode())):
                    some = some[some != i]
            if len(starts) and len(model.languages):
                first = np.cumsum(counts) - counts
                begins = np.zeros(len(starts), np.bool_)
                begins[first[counts > 0]] = True
                found = marginals(model.emissions(low, starts, stops), begins, model.transitions)
                found = np.column_stack([found, found.max(axis=1)])
                sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])
                mean = (sums[first[some] + counts[some]] - sums[first[some]]) / counts[some][:, None]
                best[some] = mean[:, :-1].argmax(axis=1)
                score[:, some] = np.clip([mean[:, :-1].max(axis=1), mean[:, -1]], 0, 1)
            columns = dict(zip(rows.schema.names, rows.columns))
            columns |= {"lang_pred": pa.array(names[best], pa.string()), "lang_score": pa.array(score[0]),
                        "word_score": pa.array(score[1])}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    own = docs.drop("lang_pred", "lang_score", "word_score")
    return own.mapInArrow(work, StructType([*own.schema.fields, StructField("lang_pred", StringType()),
                                            StructField("lang_score", DoubleType()),
                                            StructField("word_score", DoubleType())]))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from three quarters of the labelled documents and judge all of them.

    The quarter whose ids have a checksum of remainder 2 is held out for measuring.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(sample_labelled(docs.where(~held_out)).toArrow())
    return (judge(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
