"""Packing, id files and piece counts against the tokenizer and plain loops."""

from __future__ import annotations

import json
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickerlens.llm import idfiles, packing, piececount, texts, tokens, wordcodec


@lru_cache(maxsize=1)
def fresh_tokenizer(spec: str) -> Tokenizer:
    return Tokenizer.from_str(spec)


def plain_ids(spec: str, text: str | None) -> list[int]:
    return fresh_tokenizer(spec).encode(text or "", add_special_tokens=False).ids


def test_added_tokens_keep_their_ids(spec):
    """Made-up texts with an end-of-text marker at all places, also cut in two by a text's end."""
    mark = "<|endoftext|>"
    some = [f"end {mark} begin", mark, f"a  {mark}{mark}\n b", f"don'{mark}t", f"é{mark}é", "x <|endof", "text|> y",
            f"<{mark}>", f"12{mark}34  ", f"  {mark}", ""]
    data, ends = texts.utf8(pa.array(some))
    changed = json.loads(spec)
    changed["added_tokens"][0]["lstrip"] = True
    for one in (json.dumps(changed), spec):
        ids, at = tokens.encoder(one).encode(data, ends)
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [plain_ids(one, t) for t in some]
    assert ids[:at[1]].tolist().count(50256) == 1 and at[1] == 4


def test_encoder_equals_tokenizer(spec, odd_texts):
    strange = [" \nb", "a   b", " '", "''ll 'l", "a\r\nb", "<|endoftext|>", "  x", "1,2.5 $x", "É,é"]
    column = pa.array([*odd_texts, *strange])
    data, ends = texts.utf8(column)
    ids, at = tokens.encoder(spec).encode(data, ends)
    for i, text in enumerate(column.to_pylist()):
        assert ids[at[i]:at[i + 1]].tolist() == plain_ids(spec, text), text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="aB9 .,'\n\téß  日st", max_size=12), min_size=1, max_size=4))
def test_encoder_on_random_texts(spec, some):
    data, ends = texts.utf8(pa.array(some))
    ids, at = tokens.encoder(spec).encode(data, ends)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [plain_ids(spec, t) for t in some]


def test_packing_round_trip(odd_docs, odd_texts, spec):
    rows = packing.pack(odd_docs, spec, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length in {1, 2, 4, 8, 16, 32, 64} and len(r.ids) == 4 * r.length and not r.offset for r in rows)
    for i, text in enumerate(odd_texts):
        if i == 7:  # stands in the table twice
            continue
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        joined = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert joined == [*plain_ids(spec, text), packing.END_ID]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine[:-1])]).tolist()
        assert mine[0].doc_tokens == len(joined)


def test_packing_empty_table_and_bad_length(no_docs, spec):
    assert packing.pack(no_docs, spec).count() == 0
    with pytest.raises(ValueError):
        packing.pack(no_docs, spec, longest=100)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 40), max_size=700))
def test_word_codec_round_trip(values):
    words, groups = wordcodec.encode(np.array(values, np.uint64))
    assert wordcodec.decode(words, groups, len(values)).tolist() == values


def test_id_files_round_trip(spark, odd_docs, spec, tmp_path):
    path = str(tmp_path / "ids")
    idfiles.write_ids(odd_docs, path, spec)
    rows = (idfiles.read_ids(spark, path).join(idfiles.block_starts(spark, path), ["file", "block"]).collect())
    rows.sort(key=lambda r: r.block_start + r.before)
    want = sorted(((-1 if r.doc_id is None else r.doc_id), r.text or "") for r in odd_docs.collect())
    at = 0
    for row, (doc_id, text) in zip(rows, want, strict=True):
        ids = [*plain_ids(spec, text), idfiles.END_ID]
        assert (row.doc_id if row.doc_id is not None else -1) == doc_id
        assert (row.block_start + row.before, row.n_tokens) == (at, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_id_files_of_empty_table(spark, no_docs, spec, tmp_path):
    idfiles.write_ids(no_docs, str(tmp_path / "none"), spec)
    assert idfiles.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_piece_counts_equal_greedy_matching(odd_docs, odd_texts, spec):
    vocabulary = set(piececount.byte_pieces(spec))

    def greedy(word: bytes) -> int:
        word, n = b" " + word, 0
        while word:
            word = word[max(k for k in range(1, min(len(word), 70) + 1) if word[:k] in vocabulary):]
            n += 1
        return n

    found = {r.doc_id: (r.n_words, r.n_pieces) for r in piececount.count_pieces(odd_docs, spec).collect()}
    for i, text in enumerate(odd_texts):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        assert found[i] == (len(words), sum(map(greedy, words)))
