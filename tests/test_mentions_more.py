"""More mention queries against plain-Python versions, on the test tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

import brute
from tickerlens.plans import analytics as A
from tickerlens.plans import mention_jobs as J
from tickerlens.plans import news_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    path = f"{data_root}/{request.param}"
    posts = pd.read_parquet(f"{path}/posts.parquet")
    assets = pd.read_parquet(f"{path}/assets.parquet")
    common = pd.read_parquet(f"{path}/common_words.parquet")["value"]
    stop = pd.read_parquet(f"{path}/stop_words.parquet")["value"]
    return path, posts, assets, common, stop


def _set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def _enrich(counts, assets):
    out = set()
    for (sym, day), n in counts.items():
        for a in assets[assets.symbol == sym].itertuples():
            out.add((sym, int(n), day, a.name, a.exchange))
    return out


def test_legacy_job_matches_newest_first_loop(spark, case):
    path, posts, assets, common, stop = case
    rx = brute.removal_regex(brute.normalized_words(list(common)) + brute.normalized_words(list(stop)))
    listed = set(assets.symbol)
    feed = brute.latest_posts(posts)
    feed = feed[feed.subreddit == "wallstreetbets"].sort_values(
        ["created_utc", "post_id"], ascending=False)
    counts, bucket, old_day, seen = {}, [], None, 0
    for p in feed.itertuples():
        day = brute.utc_day(p.created_utc)
        bucket += [t for t in brute.tokens(p.title, rx) if t in listed]
        seen += 1
        if day != old_day and seen > 1:
            label = day + dt.timedelta(days=1)
            for t in bucket:
                counts[(t, label)] = counts.get((t, label), 0) + 1
            bucket = []
        old_day = day
    got = _set(J.run_mention_job_legacy(spark, path),
               ["symbol", "mention_count", "run_date", "name", "exchange"])
    assert got == _enrich(counts, assets)


def test_exchange_rollup(spark, case):
    path, posts, assets, common, stop = case
    rows = brute.listed_token_rows(posts, assets, common, stop)
    counts = rows.groupby(["symbol", "run_date"]).size()
    enriched = _enrich(counts, assets)
    exp = {}
    for _s, n, d, _name, ex in enriched:
        for key in (("exchange_date", ex, d), ("exchange", ex, None), ("total", None, None)):
            exp[key] = exp.get(key, 0) + n
    got = {(r.level, r.exchange, r.run_date): r.mention_count
           for r in A.run_exchange_rollup(spark, path).collect()}
    assert got == exp


def test_forum_mentions_cover_every_forum(spark, case):
    path, posts, assets, common, stop = case
    rows = brute.listed_token_rows(posts, assets, common, stop, forum=None)
    exp = {(f, s, d, int(n)) for (f, s, d), n in
           rows.groupby(["subreddit", "symbol", "run_date"]).size().items()}
    assert _set(A.run_forum_mentions(spark, path),
                ["subreddit", "symbol", "run_date", "mention_count"]) == exp


def test_new_and_inactive_symbols(spark, case):
    path, posts, assets, common, stop = case
    rows = brute.listed_token_rows(posts, assets, common, stop)
    daily = rows.groupby(["symbol", "run_date"]).size()
    known = set(pd.read_parquet(f"{path}/mention_history.parquet").symbol)
    exp_new = set()
    for sym, grp in daily.groupby(level=0):
        if sym in known:
            continue
        days = sorted(grp.index.get_level_values(1))
        exp_new.add((sym, days[0], int(grp[(sym, days[0])]), int(grp.sum())))
    assert _set(A.run_new_symbols(spark, path),
                ["symbol", "first_date", "first_count", "total"]) == exp_new
    live = set(assets[(assets.status == "active") & assets.tradable].symbol)
    totals = rows.groupby("symbol").size()
    exp_inactive = {(s, int(n)) for s, n in totals.items() if s not in live}
    assert _set(A.run_inactive_mentions(spark, path), ["symbol", "mention_count"]) == exp_inactive


def test_unlisted_tokens(spark, case):
    path, posts, assets, common, stop = case
    rx = brute.removal_regex(brute.normalized_words(list(common)) + brute.normalized_words(list(stop)))
    listed = set(assets.symbol)
    occ, holders = {}, {}
    latest = brute.latest_posts(posts)
    for p in latest[latest.subreddit == "wallstreetbets"].itertuples():
        for t in brute.tokens(p.title, rx):
            if t not in listed:
                occ[t] = occ.get(t, 0) + 1
                holders.setdefault(t, set()).add(p.post_id)
    exp = {(t, n, len(holders[t])) for t, n in occ.items()}
    assert _set(A.run_unlisted_tokens(spark, path), ["token", "occurrences", "posts"]) == exp


def test_mentions_vs_news_volume(spark, case):
    path, posts, assets, common, stop = case
    rows = brute.listed_token_rows(posts, assets, common, stop)
    daily = rows.groupby(["symbol", "run_date"]).size()
    hist = news_jobs.run_headline_volume(spark, path).collect()
    vol = {(r.ticker, r.news_date): r.headlines for r in hist}
    keys = set(daily.index) | set(vol)
    exp = {(s, d, int(daily.get((s, d), 0)), int(vol.get((s, d), 0))) for s, d in keys}
    assert _set(news_jobs.run_mentions_vs_news_volume(spark, path),
                ["symbol", "run_date", "mention_count", "headlines"]) == exp


def test_fetch_window(spark, case):
    path, posts, *_ = case
    latest = brute.latest_posts(posts)
    as_of = dt.date(2026, 4, 1)
    bound = int(dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc).timestamp())
    exp = set(latest[(latest.subreddit == "wallstreetbets") & (latest.created_utc >= bound)].post_id)
    got = {r.post_id for r in J.run_fetch_window_posts(spark, path, as_of=as_of).collect()}
    assert got == exp
