"""News queries over the landed pages against the standard library's HTML parser."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from tickerlens.operators import news as N
from tickerlens.operators.lexicon import lexicon_matches
from tickerlens.plans import news_jobs
from tickerlens.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _pages(tables_dir):
    return pd.read_parquet(f"{tables_dir}/news_pages.parquet")


def _expected_rows(pages):
    out = []
    for p in pages.itertuples():
        if not 200 <= p.status <= 299:
            continue
        ticker = p.page_key.split("_")[0]
        for idx, date_text, news_time, headline in brute.page_rows(p.html):
            out.append((ticker, p.page_key, p.fetched_at, idx,
                        brute.parse_news_date(date_text), news_time, headline))
    return out


def test_headline_rows_of_every_good_page(spark, tables_dir):
    pages = tables.read_news_pages(spark, tables_dir)
    got = N.page_headlines(N.with_ticker(pages).where(N.good_status()),
                           keep=("ticker", "page_key", "fetched_at")).collect()
    got = sorted((r.ticker, r.page_key, r.fetched_at.replace(tzinfo=None), r.row_idx,
                  r.news_date, r.news_time, r.headline) for r in got)
    exp = sorted((t, k, f.tz_convert(None).to_pydatetime() if f.tzinfo else f.to_pydatetime(),
                  i, d, tm, h) for t, k, f, i, d, tm, h in _expected_rows(_pages(tables_dir)))
    assert got == exp


def test_headline_extraction_uses_latest_good_page(spark, tables_dir):
    pages = _pages(tables_dir)
    good = pages[pages.status.between(200, 299)].copy()
    good["ticker"] = good.page_key.str.split("_").str[0]
    best = good.sort_values(["ticker", "fetched_at", "page_key"], ascending=[True, False, True]) \
        .groupby("ticker").head(1)
    exp = sorted((t, i, d, tm, h) for t, _k, _f, i, d, tm, h in _expected_rows(best))
    got = sorted(tuple(r) for r in news_jobs.run_headline_extraction(spark, tables_dir).collect())
    assert got == exp


def test_lexicon_matches(spark, tables_dir):
    rows = news_jobs.headlines_of_latest_pages(tables.read_news_pages(spark, tables_dir))
    lex = dict(pd.read_parquet(f"{tables_dir}/lexicon.parquet")[["token", "valence"]].values)
    got = {(r.ticker, r.row_idx): (r.matches, r.valence_sum)
           for r in lexicon_matches(rows, tables.read_lexicon(spark, tables_dir)).collect()}
    import regex
    for r in rows.collect():
        n, total = 0, 0.0
        for piece in r.headline.split():
            low = piece.lower()
            key = low if low in lex else regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", low)
            if key in lex:
                n += 1
                total += lex[key]
        assert got[(r.ticker, r.row_idx)][0] == n
        assert got[(r.ticker, r.row_idx)][1] == pytest.approx(total)


def test_coverage_gaps(spark, tables_dir):
    pages = _pages(tables_dir)
    pages["ticker"] = pages.page_key.str.split("_").str[0]
    tracked = set(pd.read_parquet(f"{tables_dir}/mention_history.parquet").symbol)
    exp = {}
    for sym in tracked:
        mine = pages[pages.ticker == sym]
        if mine.empty:
            exp[sym] = "no_page"
            continue
        good = mine[mine.status.between(200, 299)]
        if good.empty:
            exp[sym] = "failed"
            continue
        latest = good.sort_values(["fetched_at", "page_key"], ascending=[False, True]).iloc[0]
        parser = brute._NewsTableRows()
        parser.feed(latest.html)
        if parser.tag is None:
            exp[sym] = "no_news"
    got = {r.symbol: r.reason for r in news_jobs.run_news_coverage_gaps(spark, tables_dir).collect()}
    assert got == exp


def test_workers_hold_few_pages_at_once(spark, sf001):
    # Arrow batches would hold thousands of whole pages in a worker's memory.
    pages = tables.read_news_pages(spark, sf001)
    for rows in (N.page_headlines(N.with_ticker(pages)), N.pages_with_news(pages)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan


def test_pages_are_read_once(spark, sf001):
    for rows in (N.page_headlines(N.with_ticker(tables.read_news_pages(spark, sf001))),
                 N.headline_history(tables.read_news_pages(spark, sf001))):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("BatchEvalPython") == 1


def test_news_volume_beside_mentions_reads_pages_once(spark, sf001):
    plan = news_jobs.run_mentions_vs_news_volume(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan
