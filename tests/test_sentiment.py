"""Sentiment scoring: hand-worked cases, and agreement with a plain loop."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from tickerlens.operators import news as N
from tickerlens.operators import sentiment as S
from tickerlens.operators.lexicon import lexicon_problems, require_valid
from tickerlens.sources import tables

# An invented six-word lexicon for the hand-worked cases.
SMALL_LEXICON = [("good", 2.0), ("strong", 2.2), ("gains", 1.5), ("bad", -2.5),
                 ("weak", -1.8), ("loss", -1.4)]

HAND_WORKED = [
    ("results are flat", 0.0),
    ("results are good", 0.4588),
    ("results are very good", 0.5095),
    ("results are GOOD", 0.5766),
    ("results are not good", -0.357),
    ("results are good!!", 0.555),
    ("good sales but bad outlook", -0.5789),
]


def _lexicon(spark, pairs):
    return spark.createDataFrame([(t, v, 0.0, [0] * 10) for t, v in pairs],
                                 "token string, valence double, spread double, ratings array<int>")


def _scores(spark, texts, lexicon):
    df = spark.createDataFrame([(t,) for t in texts], "headline string")
    return {r.headline: r for r in S.score_texts(df, lexicon).collect()}


def test_hand_worked_compound_scores(spark):
    got = _scores(spark, [t for t, _ in HAND_WORKED], _lexicon(spark, SMALL_LEXICON))
    for text, compound in HAND_WORKED:
        assert got[text].compound == pytest.approx(compound, abs=1e-3), text


def test_neutral_headlines_count_in_the_daily_mean(spark):
    lex = _lexicon(spark, SMALL_LEXICON)
    rows = spark.createDataFrame(
        [("AMC", "2022-12-05", "results are flat"), ("AMC", "2022-12-05", "results are good")],
        "ticker string, news_date string, headline string").selectExpr(
        "ticker", "CAST(news_date AS DATE) AS news_date", "headline")
    daily = S.daily_sentiment(S.attach_compound(rows, S.score_texts(rows, lex))).first()
    assert daily.compound == pytest.approx(0.2294, abs=1e-4)
    assert daily.headlines == 2


# Made-up headlines exercising every rule: caps, boosters, negation, "never so",
# "least", idioms, "kind of", contrast, punctuation and emoticons.
RULE_TEXTS = [
    "", "!!!", "good", "GOOD results for all", "very very good", "not very good",
    "never so good", "never this bad", "at least good", "least good", "the very least good",
    "kind of good", "sort of bad", "good but bad", "bad but good but bad",
    "good?? really??", "good???? ok", "good!!!!!!", "the bomb", "cut the mustard good",
    "SLIGHTLY good", "slightly GOOD news", "isn't good", "without good", "x :) y", ":( ::",
    "“good” and ‘bad’", "good, bad; weak.", "EXTREMELY WEAK LOSS", "hardly strong gains",
]


def test_rules_match_plain_loop(spark):
    lex_pairs = SMALL_LEXICON + [(":)", 2.0), (":(", -1.9), ("mustard", 0.5), ("bomb", -1.0)]
    got = _scores(spark, RULE_TEXTS, _lexicon(spark, lex_pairs))
    lexicon = dict(lex_pairs)
    for text in RULE_TEXTS:
        exp = brute.polarity(text, lexicon)
        row = got[text]
        for part in ("neg", "neu", "pos", "compound"):
            assert getattr(row, part) == pytest.approx(exp[part], abs=1e-9), (text, part)


def test_real_headlines_match_plain_loop(spark, sf001):
    pages = tables.read_news_pages(spark, sf001)
    lex = tables.read_lexicon(spark, sf001)
    rows = N.page_headlines(N.with_ticker(pages).where(N.good_status()))
    got = {r.headline: r for r in S.score_texts(rows, lex).collect()}
    assert got, "expected headlines"
    lexicon = dict(pd.read_parquet(f"{sf001}/lexicon.parquet")[["token", "valence"]].values)
    for text, row in got.items():
        exp = brute.polarity(text, lexicon)
        assert -1.0 <= row.compound <= 1.0
        assert row.compound == pytest.approx(exp["compound"], abs=1e-9), text


def test_lexicon_check_flags_bad_entries(spark):
    # Made-up entries: one clean, one with nine ratings, one with a wrong mean and spread.
    df = spark.createDataFrame(
        [("fine", 1.0, 0.0, [1] * 10), ("short", 1.0, 0.0, [1] * 9),
         ("off", 3.0, 1.0, [1] * 10), ("wild", 0.0, 0.0, [9] + [0] * 9),
         ("empty", 0.0, 0.0, [])],
        "token string, valence double, spread double, ratings array<int>")
    got = {r.token: list(r.problems) for r in lexicon_problems(df).collect()}
    assert got == {"short": ["ratings"], "off": ["valence", "spread"],
                   "wild": ["ratings", "valence", "spread"], "empty": ["ratings"]}
    with pytest.raises(ValueError):
        require_valid(df)


def test_hand_worked_scores(spark):
    """Constants are written out: 1.9 for "good" and -1.2 for "no", made up for the test."""
    lexicon = spark.createDataFrame([("good", 1.9), ("no", -1.2)], "token string, valence double")
    texts = ["the news was good", "the news was sort of good", "No, thanks for that"]
    found = {r.headline: r.compound for r in S.score_texts(
        spark.createDataFrame([(t,) for t in texts], "headline string"), lexicon).collect()}
    score = lambda v: round(v / (v * v + 15) ** 0.5, 4)
    assert found[texts[0]] == score(1.9)
    assert found[texts[1]] == score(1.9 - 0.293)
    assert found[texts[2]] == score(-1.2)
