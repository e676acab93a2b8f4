"""Mention jobs over the test tables against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from tickerlens.plans import analytics as A
from tickerlens.plans import mention_jobs as J


def _frames(path):
    return (pd.read_parquet(f"{path}/posts.parquet"), pd.read_parquet(f"{path}/assets.parquet"),
            pd.read_parquet(f"{path}/common_words.parquet")["value"],
            pd.read_parquet(f"{path}/stop_words.parquet")["value"])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    path = f"{data_root}/{request.param}"
    posts, assets, common, stop = _frames(path)
    listed = brute.listed_token_rows(posts, assets, common, stop)
    return path, J.MentionInputs.load(spark, path), listed, posts, assets


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def test_calendar_counts_match_brute_force(case):
    path, inputs, listed, _, _ = case
    got = _as_set(J.calendar_counts(inputs), ["symbol", "run_date", "mention_count"])
    exp = listed.groupby(["symbol", "run_date"]).size()
    assert got == {(s, d, int(n)) for (s, d), n in exp.items()}


def test_enriched_rows_fan_out_per_listing(case):
    path, inputs, listed, _, assets = case
    rows = J.mention_rows(inputs).collect()
    listings = assets.groupby("symbol").size()
    counts = listed.groupby(["symbol", "run_date"]).size()
    assert len(rows) == sum(int(listings[s]) for (s, _d) in counts.index)


def test_mention_reach(case):
    path, inputs, listed, _, _ = case
    got = A.mention_reach(J.listed_tokens(inputs, keep=("post_id", "author", "run_date")))
    exp = listed.groupby(["symbol", "run_date"]).agg(
        n=("post_id", "size"), posts=("post_id", "nunique"), authors=("author", "nunique"))
    assert _as_set(got, ["symbol", "run_date", "mention_count", "posts", "authors"]) == {
        (s, d, int(r.n), int(r.posts), int(r.authors)) for (s, d), r in exp.iterrows()}


def test_author_concentration(case):
    path, inputs, listed, _, _ = case
    got = {r.symbol: r for r in A.author_concentration(
        J.listed_tokens(inputs, keep=("author",))).collect()}
    for sym, grp in listed.groupby("symbol"):
        valid = grp[grp.author.notna() & (grp.author != "[deleted]")]
        counts = valid.groupby("author").size()
        row = got[sym]
        assert row.mention_count == len(grp)
        if len(counts) == 0:
            assert row.top_author is None and row.top_mentions == 0
        else:
            best = max(counts.items(), key=lambda kv: (kv[1], [-ord(c) for c in kv[0]]))
            top_n = counts.max()
            first = sorted(a for a, n in counts.items() if n == top_n)[0]
            assert (row.top_author, row.top_mentions) == (first, top_n), best
            assert row.top_share == pytest.approx(top_n / len(grp))


def test_co_mentions(case):
    path, inputs, listed, _, _ = case
    got = _as_set(A.co_mentions(J.listed_tokens(inputs, keep=("post_id",))),
                  ["symbol_a", "symbol_b", "posts"])
    pairs = {}
    for _pid, grp in listed.groupby("post_id"):
        syms = sorted(set(grp.symbol))
        for i, a in enumerate(syms):
            for b in syms[i + 1:]:
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
    assert got == {(a, b, n) for (a, b), n in pairs.items()}


def _daily(listed):
    return listed.groupby(["symbol", "run_date"]).size().rename("c").reset_index()


def _span(posts):
    latest = brute.latest_posts(posts)
    days = [brute.utc_day(x) for x in latest[latest.subreddit == "wallstreetbets"].created_utc]
    return min(days), max(days)


def test_rolling_spikes_gap_fill_and_trend(case):
    path, inputs, listed, posts, _ = case
    counts = J.calendar_counts(inputs)
    first, last = _span(posts)
    daily = _daily(listed)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    grid = {(r.symbol, r.run_date): int(r.c) for r in daily.itertuples()}
    symbols = sorted(set(daily.symbol))

    def c(s, d):
        return grid.get((s, d), 0)

    rolling = _as_set(A.rolling_mentions(counts, last), ["symbol", "run_date", "rolling_count"])
    exp = set()
    for s in symbols:
        for d in days:
            total = sum(c(s, d - dt.timedelta(days=k)) for k in range(7))
            if total > 0:
                exp.add((s, d, total))
    assert rolling == exp

    spikes = {(r.symbol, r.run_date): r.trailing_mean
              for r in A.mention_spikes(counts, first, 3.0, 2).collect()}
    exp_spikes = {}
    for (s, d), n in grid.items():
        if d >= first + dt.timedelta(days=7) and n >= 2:
            mean = sum(c(s, d - dt.timedelta(days=k)) for k in range(1, 8)) / 7
            if n >= 3 * mean:
                exp_spikes[(s, d)] = mean
    assert spikes.keys() == exp_spikes.keys()
    for k, v in exp_spikes.items():
        assert spikes[k] == pytest.approx(v)

    filled = _as_set(A.gap_filled(counts, first, last), ["symbol", "run_date", "mention_count"])
    assert filled == {(s, d, c(s, d)) for s in symbols for d in days}

    fits = {r.symbol: r for r in A.trend_fit(counts, first, last).collect()}
    t = np.arange(len(days), dtype=float)
    for s in symbols:
        y = np.array([c(s, d) for d in days], dtype=float)
        if len(days) > 1:
            slope, intercept = np.polyfit(t, y, 1)
            assert fits[s].slope == pytest.approx(slope, abs=1e-9)
            assert fits[s].intercept == pytest.approx(intercept, abs=1e-9)
        if np.all(y == y[0]):
            assert fits[s].r2 is None
        else:
            r = np.corrcoef(t, y)[0, 1]
            assert fits[s].r2 == pytest.approx(r * r, abs=1e-9)


def test_share_top10_and_quantiles(case):
    path, inputs, listed, _, _ = case
    counts = J.calendar_counts(inputs)
    daily = _daily(listed)
    shares = {(r.symbol, r.run_date): r for r in A.mention_share(counts).collect()}
    totals = daily.groupby("run_date").c.sum()
    for r in daily.itertuples():
        row = shares[(r.symbol, r.run_date)]
        assert row.day_total == totals[r.run_date]
        assert row.share == pytest.approx(r.c / totals[r.run_date])
    top = A.daily_top(counts, 10).collect()
    for day, grp in daily.groupby("run_date"):
        ranked = sorted(grp.itertuples(), key=lambda r: (-r.c, r.symbol))[:10]
        got = sorted((r for r in top if r.run_date == day), key=lambda r: r.rank)
        assert [(r.symbol, r.mention_count) for r in got] == [(r.symbol, r.c) for r in ranked]
    for q in A.daily_quantiles(counts).collect():
        vals = sorted(daily[daily.run_date == q.run_date].c)
        k = len(vals)
        assert q.symbols == k
        for p, target in ((q.p50, 0.5), (q.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert any(abs(i / k - target) <= 0.01 + 1 / k for i in ranks)


def test_heavy_hitters_and_distinct_authors(case):
    path, inputs, listed, _, _ = case
    totals = listed.groupby("symbol").size()
    n_all = totals.sum()
    got = {r.symbol: r.count_estimate for r in A.heavy_hitters(J.calendar_counts(inputs)).collect()}
    for s, n in totals.items():
        if n >= 0.01 * n_all:
            assert got[s] == pytest.approx(n, abs=0.001 * n_all)
        if n < 0.005 * n_all:
            assert s not in got
    est = {r.symbol: r.authors_estimate for r in A.approx_distinct_authors(
        J.listed_tokens(inputs, keep=("author",))).collect()}
    for s, grp in listed.groupby("symbol"):
        x = grp.author.dropna().nunique()
        assert abs(est[s] - x) <= max(0.05 * x, 2)


def test_hourly_profile_in_new_york_time(case, spark):
    path, inputs, listed, posts, _ = case
    latest = brute.latest_posts(posts)
    wsb = latest[latest.subreddit == "wallstreetbets"]
    hours = pd.to_datetime(wsb.created_utc, unit="s", utc=True).dt.tz_convert("America/New_York").dt.hour
    tok_hours = pd.to_datetime(listed.created_utc, unit="s", utc=True).dt.tz_convert(
        "America/New_York").dt.hour
    got = _as_set(A.hourly_profile(J.forum_posts(inputs),
                                   J.listed_tokens(inputs, keep=("created_utc",))),
                  ["hour", "posts", "mention_count"])
    exp = {(int(h), int(n), int((tok_hours == h).sum())) for h, n in hours.value_counts().items()}
    assert got == exp


def test_legacy_layout_is_midnight_utc(spark, sf001):
    df = J.run_legacy_layout_export(spark, sf001)
    assert df.columns == ["Symbol", "Count", "RunDate", "Name", "Exchange"]
    bad = df.where(F.unix_seconds("RunDate") % 86400 != 0).count()
    assert bad == 0
