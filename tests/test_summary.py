"""The ticker-day summary agrees with the tables it combines."""

from __future__ import annotations

import pytest

from tickerlens.operators import news as N
from tickerlens.plans import analytics as A
from tickerlens.plans import mention_jobs as J
from tickerlens.plans import summary
from tickerlens.sources import tables


def test_summary_matches_its_parts(spark, sf001):
    got = {(r.symbol, r.run_date): r for r in summary.run_ticker_day_summary(spark, sf001).collect()}
    inputs = J.MentionInputs.load(spark, sf001)
    reach = {(r.symbol, r.run_date): r for r in A.mention_reach(
        J.listed_tokens(inputs, keep=("post_id", "author", "run_date"))).collect()}
    volume = {(r.ticker, r.news_date): r.headlines for r in N.headline_volume(
        N.headline_history(tables.read_news_pages(spark, sf001))).collect()}
    assert set(got) == set(reach) | set(volume)
    for key, row in got.items():
        r = reach.get(key)
        assert row.mention_count == (r.mention_count if r else 0)
        assert row.authors == (r.authors if r else 0)
        assert row.headlines == volume.get(key, 0)
        if row.headlines:
            assert -1.0 <= row.mean_compound <= 1.0
        else:
            assert row.mean_compound is None


def test_news_days_average_distinct_headlines(spark):
    import datetime as dt
    lex = spark.createDataFrame([("good", 2.0, 0.0, [0] * 10)],
                                "token string, valence double, spread double, ratings array<int>")
    day = dt.date(2022, 12, 5)
    hist = spark.createDataFrame(
        [("AMC", day, "09:00AM", "good news", dt.datetime(2022, 12, 6), 2),
         ("AMC", day, "10:00AM", "flat news", dt.datetime(2022, 12, 6), 1),
         ("AMC", None, "11:00AM", "good news", dt.datetime(2022, 12, 6), 1)],
        "ticker string, news_date date, news_time string, headline string, "
        "first_seen timestamp, snapshots bigint")
    row = summary.news_days(hist, lex).first()
    assert (row.ticker, row.news_date, row.headlines) == ("AMC", day, 2)
    assert row.mean_compound == pytest.approx((0.4588 + 0.0) / 2, abs=1e-4)


def test_sentiment_vs_mentions_handles_flat_series(spark):
    import datetime as dt
    from tickerlens.plans.sentiment_jobs import sentiment_vs_mentions
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    counts = spark.createDataFrame(
        [("A", d1, 1), ("A", d2, 2), ("A", d3, 3), ("B", d1, 5), ("B", d2, 5), ("C", d1, 1)],
        "symbol string, run_date date, mention_count bigint")
    sent = spark.createDataFrame(
        [("A", d1, 0.1, 1), ("A", d2, 0.2, 1), ("A", d3, 0.3, 1), ("B", d1, 0.1, 1),
         ("B", d2, 0.5, 1), ("C", d1, 0.3, 1)],
        "ticker string, news_date date, compound double, headlines bigint")
    got = {r.symbol: r for r in sentiment_vs_mentions(counts, sent).collect()}
    assert got["A"].correlation == pytest.approx(1.0)
    assert got["B"].correlation is None and got["C"].correlation is None
    assert got["A"].days == 3 and got["B"].mean_mentions == 5.0
