"""Ticker extraction: hand-traced titles, odd text, and agreement with plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from tickerlens.functions.text import candidate_tokens, removal_pattern, title_form

WORDS = ["I", "A", "THE", "AND", "TO", "ALL", "BUY"]

CASES = [
    ("GME to the moon", ["GME"]),
    ("$AMC, $BB!", ["AMC", "BB"]),
    ("GME GME GME", ["GME", "GME", "GME"]),
    ("gme and Amc", []),
    ("F is cheap", []),
    ("F GME", ["F", "GME"]),
    ("F  GME", ["GME"]),
    ("F AND X", ["F", "X"]),
    ("GME Is Up", ["GME"]),
    ("GMEs", ["GM"]),
    ("iPhoneXS", ["XS"]),
    ("BRK.B", ["BRK"]),
    ("TSLA420", ["TSLA"]),
    ("BUY ALL THE AMC", ["AMC"]),
    ("THEM", ["THEM"]),
]

# Odd titles: non-breaking space, full-width capitals, accents, tabs, empty text.
ODD = [
    "GME AMC rocket",
    "ＧＭＥ full width",
    "ÉTÉ GME",
    "GME\tAMC",
    "",
    "   ",
    "THE_GME",
    "AND2 GME",
    "DON'T BUY GME",
    "C++ AND U.S. GME",
    "A B C D",
]


def _tokens(spark, titles, words):
    pattern = removal_pattern(words)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    rows = df.select("i", candidate_tokens(F.col("title"), pattern).alias("t")).collect()
    return {r.i: list(r.t) for r in rows}


def test_hand_traced_titles(spark):
    got = _tokens(spark, [t for t, _ in CASES], WORDS)
    for i, (title, expected) in enumerate(CASES):
        assert got[i] == expected, title


@pytest.mark.parametrize("words", [WORDS, WORDS + ["DON", "DON'T", "C++", "U.S.", "THE_GME"], []])
def test_odd_titles_match_plain_python(spark, words):
    got = _tokens(spark, ODD + [t for t, _ in CASES], words)
    rx = brute.removal_regex(words)
    for i, title in enumerate(ODD + [t for t, _ in CASES]):
        assert got[i] == brute.tokens(title, rx), repr(title)


def test_longest_word_wins(spark):
    got = _tokens(spark, ["DON'T GME", "DONX GME"], ["DON", "DON'T"])
    assert got[0] == ["GME"]
    assert got[1] == ["DONX", "GME"]


def test_empty_removal_list_removes_nothing(spark):
    assert removal_pattern([]) is None
    assert _tokens(spark, ["THE GME"], [])[0] == ["THE", "GME"]


def test_title_form(spark):
    df = spark.createDataFrame([("  Buy  the   DIP ",)], "t string")
    assert df.select(title_form(F.col("t"))).first()[0] == "buy the dip"
