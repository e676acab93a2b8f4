"""Removing passages that repeat across documents, byte by byte.

A byte goes if it lies in a string of ``least`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one.

Comparing all texts at once is split up by content.  Each window of ``least`` bytes has an
anchor, the short substring in it with the smallest hash, so equal windows have equal
anchors.  Consecutive windows with one anchor are a piece.  Of equal pieces all but the
earliest go as a whole.  Where an anchor is left with several different pieces, or occurs
repeatedly in one, these are compared on a Burrows-Wheeler transform (see ``bwt``).

A passage that stands in very many documents leaves as many different pieces at its edges.
A transform of those would take too much memory; their windows are hashed instead, and equal
ones are found by sorting the hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import bwt, texts
from tickerlens.session import table_path, work_path

#: Bytes that must repeat.
LEAST = 100
#: Bytes of an anchor.
ANCHOR = 24
#: Bytes of pieces that are compared on one transform, which takes up to 240 times their size in
#: memory.  Pieces of one anchor stay together; more than twice as many bytes are compared by hash.
COMPARE_BYTES = 1 << 18

#: Bits below the checksum that tells apart texts with the same id in a position.
_VERSION = 40
_ORDER = ("anchor", "piece", "doc", "position")


def pieces(data: np.ndarray, ends: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and content hash of every piece of the texts.

    The last array marks pieces that may hold equal windows themselves: in those the windows
    leave an anchor behind and find the same one again.
    """
    hashes = texts.SubstringHash(data)
    each = low = hashes.every(ANCHOR)
    width, have = least - ANCHOR + 1, 1
    while have < width and len(low):
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    n = len(low)
    some = np.diff(ends) >= least
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, ends[:-1][some], 1)
    np.add.at(change, ends[1:][some] - least + 1, -1)
    inside = np.cumsum(change)[:n] > 0
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    new[ends[:-1][some]] = True
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    start, stop = np.flatnonzero(new), np.flatnonzero(last)
    again = np.concatenate([[0], np.cumsum((each[:n] == low) & inside & ~last)])
    return (start, stop - start + 1, low[start].view(np.int64), hashes.at(start, stop + least).view(np.int64),
            again[stop + 1] > again[start])


def _versions(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A checksum of every text, placed above the bits of a position."""
    raw = memoryview(np.ascontiguousarray(data))
    return np.array([zlib.crc32(raw[a:b]) & 0xFFFFF for a, b in zip(ends[:-1], ends[1:])],
                    np.int64) << _VERSION


def _new_groups(*columns: np.ndarray) -> np.ndarray:
    """Marks rows that differ from the one before in any of the columns."""
    new = np.zeros(len(columns[0]), np.bool_)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _later(anchor: np.ndarray, piece: np.ndarray, doc: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Marks pieces that have an equal one earlier; rows are sorted by the four columns."""
    first = np.maximum.accumulate(np.where(_new_groups(anchor, piece), np.arange(len(anchor)), 0))
    return (doc != doc[first]) | (position != position[first])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, enough: int = 0,
                  size: str | None = None) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with one key stay together.

    With ``size``, groups are put together until that column sums to ``enough``.
    """
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        sums = np.cumsum(batch.column(batch.schema.get_field_index(size)).to_numpy()) if size else None
        borders = np.flatnonzero(np.diff(keys, prepend=held[-1].column(key)[-1].as_py() if held else keys[0]))
        at = 0
        if sums is None:
            cuts = borders[-1:]
        else:
            cuts, last = [], -total
            for border in borders.tolist():
                if border and sums[border - 1] - last >= enough or not border and total >= enough:
                    cuts.append(border)
                    last = int(sums[border - 1]) if border else 0
            total = int(sums[-1]) - last
        for cut in cuts:
            held.append(batch.slice(at, cut - at))
            yield pa.Table.from_batches(held)
            held, at = [], int(cut)
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def _batch(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      names.split())


def _find_pieces(docs: DataFrame, least: int) -> DataFrame:
    """All pieces, with those repeated in the same slice of texts already marked as later."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in texts.slices(batches, "text"):
            start, windows, anchor, piece, inner = pieces(data, ends, least)
            text = np.searchsorted(ends, start, "right") - 1
            doc = rows.column(0).to_numpy()[text]
            position = start - ends[text] + _versions(data, ends)[text]
            order = np.lexsort((position, doc, piece, anchor))
            anchor, piece, doc, position = anchor[order], piece[order], doc[order], position[order]
            later = _later(anchor, piece, doc, position)
            # Those need no more comparing: deal them out evenly.
            anchor = np.where(later, texts.mix((doc ^ position).view(np.uint64)).view(np.int64), anchor)
            yield _batch("anchor piece doc position windows inner later", anchor, piece, doc, position,
                         windows[order].astype(np.int32), inner[order], later)

    return docs.mapInArrow(work, "anchor long, piece long, doc long, position long, windows int, "
                                 "inner boolean, later boolean")


def _settle(found: DataFrame) -> DataFrame:
    """Pieces to remove (``open`` false), and the different pieces of shared anchors (``open`` true)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "anchor"):
            anchor, piece, doc, position, windows, inner, known = (c.to_numpy() for c in table.columns)
            later = known | _later(anchor, piece, doc, position)
            group = np.cumsum(_new_groups(anchor)) - 1
            kinds = np.bincount(group, _new_groups(anchor, piece) & ~known)
            rest = ~later & ((kinds[group] > 1) | inner) & _new_groups(anchor, piece)
            keep = later | rest
            yield _batch("anchor doc position windows open", anchor[keep], doc[keep], position[keep],
                         windows[keep], rest[keep])

    return (found.repartition("anchor").sortWithinPartitions(*_ORDER)
            .mapInArrow(work, "anchor long, doc long, position long, windows int, open boolean"))


def _own(lists: pa.Array, versions: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Entries of each row's list whose position belongs to the row's text.

    Returns their rows, their positions without the version, and the entries.
    """
    entries = lists.flatten()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()) if len(lists) else 0)
    position = entries.field("position").to_numpy()
    mine = np.flatnonzero(position >> _VERSION << _VERSION == versions[row])
    return row[mine], position[mine] - versions[row[mine]], entries.take(pa.array(mine))


def _spell(docs: DataFrame, places: DataFrame, least: int) -> DataFrame:
    """The bytes of open pieces: ``anchor, doc, position, size, bytes``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in texts.slices(batches, "text"):
            versions = _versions(data, ends)
            row, start, entries = _own(rows.column(2), versions)
            size = entries.field("windows").to_numpy().astype(np.int64) + least - 1
            to = np.cumsum(size)
            source = np.arange(int(size.sum())) + np.repeat(ends[row] + start - to + size, size)
            spelt = pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer(np.concatenate([[0], to]).astype(np.int32)), pa.py_buffer(data[source])])
            yield _batch("anchor doc position size bytes", entries.field("anchor"),
                         rows.column(0).to_numpy()[row], entries.field("position"), size, spelt)

    lists = places.groupBy("doc").agg(F.collect_list(F.struct("position", "windows", "anchor")).alias("places"))
    return (docs.join(lists, "doc").select("doc", "text", "places")
            .mapInArrow(work, "anchor long, doc long, position long, size long, bytes binary"))


def _hashed(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same result as ``bwt.repeated``, with a sixth of its memory: windows compared by hash."""
    sizes = np.diff(ends)
    n = sizes - least + 1
    hashes, at = [], 0
    while at < len(n):
        to = max(int(np.searchsorted(ends, ends[at] + COMPARE_BYTES, "right")) - 1, at + 1)
        every = texts.SubstringHash(data[ends[at]:ends[to]]).every(least)
        inside = np.ones(len(every), np.bool_)
        for border in (ends[at + 1:to] - ends[at]).tolist():
            inside[border - least + 1:border] = False
        hashes.append(every[inside])
        at = to
    found = np.concatenate(hashes)
    order = np.argsort(found, kind="stable")
    found = found[order]
    new = np.ones(len(found) + 1, np.bool_)
    new[1:-1] = found[1:] != found[:-1]
    many = ~(new[:-1] & new[1:])
    kind, order = np.cumsum(new[:-1])[many], order[many]
    string = np.searchsorted(np.cumsum(n), order, "right")
    return string, order - (np.cumsum(n) - n)[string], kind


def _compare(spelt: DataFrame, least: int) -> DataFrame:
    """Runs of windows in different pieces that have an equal window earlier."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "anchor", COMPARE_BYTES, "size"):
            data, ends = texts.bytes_of(table["bytes"])
            doc, position = table["doc"].to_numpy(), table["position"].to_numpy()
            string, start, kind = (_hashed(data, ends, least) if len(data) > 2 * COMPARE_BYTES
                                   else bwt.repeated(data, np.diff(ends), least))
            doc, position = doc[string], position[string] + start
            order = np.lexsort((position, doc, kind))
            doc, position, kind = doc[order], position[order], kind[order]
            later = _later(kind, kind, doc, position)
            doc, position = doc[later], position[later]
            if not len(doc):
                continue
            order = np.lexsort((position, doc))
            doc, position = doc[order], position[order]
            new = np.ones(len(doc), np.bool_)
            new[1:] = (doc[1:] != doc[:-1]) | (position[1:] > position[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(doc)) - 1
            yield _batch("doc position windows", doc[first], position[first],
                         (position[last] - position[first] + 1).astype(np.int32))

    return (spelt.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(work, "doc long, position long, windows int"))


def _cut(docs: DataFrame, removed: DataFrame, least: int) -> DataFrame:
    """Texts without the removed windows; ``own``, the row's other columns, is passed through."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in texts.slices(batches, "text"):
            row, start, entries = _own(rows.column(3), _versions(data, ends))
            start = ends[row] + start
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + entries.field("windows").to_numpy() + least - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[ends[:-1][ends[:-1] < len(data)]] |= gone[ends[:-1][ends[:-1] < len(data)]]
            count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])
            n_removed = count(gone)
            kept = np.concatenate([[0], np.cumsum(np.diff(ends) - n_removed)])
            yield _batch("own n_bytes n_removed n_spans kept", rows.column(1), np.diff(ends), n_removed,
                         count(begins), pa.Array.from_buffers(pa.binary(), rows.num_rows, [
                             None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])]))

    lists = removed.groupBy("doc").agg(F.collect_list(F.struct("position", "windows")).alias("gone"))
    none = F.from_json(F.lit("[]"), "array<struct<position:long,windows:int>>")
    return (docs.join(lists, "doc", "left").select("doc", "own", "text", F.coalesce("gone", none).alias("gone"))
            .mapInArrow(work, f"own {docs.schema['own'].dataType.simpleString()}, n_bytes long, n_removed long, "
                              "n_spans long, kept binary"))


def remove_repeats(docs: DataFrame, least: int = LEAST, doc_id: str = "doc_id", text: str = "text",
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` holds the bytes that are left, joined together; ``n_spans`` counts the runs taken
    out.  Strings are judged on the texts as given, not on what is left of them.

    A null text is empty.  Null ids come after all others.  Different texts with one id are
    ordered by a checksum; a row repeated in full is not earlier than itself, so all copies
    keep the same bytes.  The original text is not among the columns returned.
    """
    spark, keep = docs.sparkSession, [c for c in keep if c != text]
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                       F.struct(*keep).alias("own"), F.col(text).alias("text"))
    path = work_path(spark, "repeated-pieces")
    _settle(_find_pieces(docs.select("doc", "text"), least)).write.parquet(path)
    settled = spark.read.parquet(path)
    compared = _compare(_spell(docs.select("doc", "text"), settled.where("open"), least), least)
    removed = settled.where("NOT open").select("doc", "position", "windows").unionByName(compared)
    return _cut(docs, removed, least).select("own.*", "n_bytes", "n_removed", "n_spans", "kept")


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take repeated passages out of all documents; the bytes left are listed by checksum."""
    return (remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
