"""Streaming jobs: same answer as the batch jobs, independent of batching and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.operators import news as N
from tickerlens.plans import mention_jobs as J
from tickerlens.sources import tables
from tickerlens.streaming import headlines, mentions


def _land(df, order_col, out, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one write each."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0) \
        if parts > 1 else []
    edges = [None] + sorted(set(bounds)) + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(out)
    return out


def _bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("parts,per_batch", [(1, 1), (5, 1), (5, 2)])
def test_daily_counts_match_batch(spark, sf001, scratch, parts, per_batch):
    landing = _land(tables.read_posts(spark, sf001), "retrieved_utc", f"{scratch}/in", parts)
    got = mentions.daily_mention_counts(spark, landing, sf001, f"{scratch}/out",
                                        f"{scratch}/ckpt", files_per_batch=per_batch)
    exp = J.calendar_counts(J.MentionInputs.load(spark, sf001))
    cols = ["symbol", "run_date", "mention_count"]
    assert _bag(got, cols) == _bag(exp, cols)


def test_daily_counts_survive_restart(spark, sf001, scratch):
    posts = tables.read_posts(spark, sf001)
    landing = f"{scratch}/in"
    first_half = posts.where(F.col("retrieved_utc") <= posts.approxQuantile(
        "retrieved_utc", [0.5], 0.0)[0])
    _land(first_half, "retrieved_utc", landing, 2)
    mentions.daily_mention_counts(spark, landing, sf001, f"{scratch}/out", f"{scratch}/ckpt")
    # More files land, then the same query restarts from its checkpoint.
    _land(posts.subtract(first_half), "retrieved_utc", landing, 2)
    # A re-delivered copy of already counted posts lands too.
    first_half.limit(50).coalesce(1).write.mode("append").parquet(landing)
    got = mentions.daily_mention_counts(spark, landing, sf001, f"{scratch}/out",
                                        f"{scratch}/ckpt")
    exp = J.calendar_counts(J.MentionInputs.load(spark, sf001))
    cols = ["symbol", "run_date", "mention_count"]
    assert _bag(got, cols) == _bag(exp, cols)


def test_newer_copies_move_their_counts(spark, sf001, scratch):
    """Made-up posts: one gets another title, one moves to another day, one to another forum."""
    day, w = 86_400, "wallstreetbets"
    first, second = (r.symbol for r in tables.read_assets(spark, sf001).where(
        "length(symbol) = 4 AND NOT contains(symbol, '.')").select("symbol").distinct().orderBy("symbol").limit(2).collect())
    landings = [[(1, day, day + 1, w, "a", first, None), (2, day, day + 1, w, "a", first, None),
                 (3, 5 * day, 5 * day + 1, w, "a", second, None)],
                [(1, day, day + 9, w, "a", second, None), (2, 2 * day, 2 * day + 9, w, "a", first, None),
                 (3, 5 * day, 5 * day + 9, "stocks", "a", second, None)], [(1, day, day + 1, w, "a", first, None)]]
    for rows in landings:
        spark.createDataFrame(rows, schemas.POSTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        daily = mentions.daily_mention_counts(spark, f"{scratch}/in", sf001, f"{scratch}/d", f"{scratch}/dc")
        sliding = mentions.sliding_mention_counts(spark, f"{scratch}/in", sf001, f"{scratch}/s", f"{scratch}/sc")
    assert _bag(daily, daily.columns) == sorted([(second, dt.date(1970, 1, 2), 1), (first, dt.date(1970, 1, 3), 1)])
    assert {(r.symbol, r.mention_count) for r in sliding.collect()} == {(first, 1), (second, 1)}
    assert sliding.count() == 8


def test_sliding_windows_match_batch(spark, sf001, scratch):
    landing = _land(tables.read_posts(spark, sf001), "retrieved_utc", f"{scratch}/in", 3)
    got = mentions.sliding_mention_counts(spark, landing, sf001, f"{scratch}/out",
                                          f"{scratch}/ckpt")
    tokens = J.listed_tokens(J.MentionInputs.load(spark, sf001), keep=("created_utc",))
    exp = (tokens.groupBy(F.window(F.timestamp_seconds("created_utc"), "1 hour",
                                   "15 minutes").alias("w"), "symbol").count()
           .select(F.col("w.start"), F.col("w.end"), "symbol", "count"))
    assert _bag(got, got.columns) == _bag(exp, exp.columns)


def test_watermark_finalises_days_once(spark, sf001, scratch):
    landing = _land(tables.read_posts(spark, sf001), "retrieved_utc", f"{scratch}/in", 4)
    got = mentions.watermarked_daily_counts(spark, landing, sf001, f"{scratch}/out",
                                            f"{scratch}/ckpt")
    keys = got.groupBy("symbol", "run_date").count().where("count > 1").count()
    assert keys == 0
    exp = {(r.symbol, r.run_date): r.mention_count
           for r in J.calendar_counts(J.MentionInputs.load(spark, sf001)).collect()}
    for r in got.collect():
        assert r.mention_count <= exp[(r.symbol, r.run_date)]


@pytest.mark.parametrize("parts", [1, 4])
def test_new_headlines_emitted_once(spark, sf001, scratch, parts):
    pages = tables.read_news_pages(spark, sf001).withColumn("t", F.unix_micros("fetched_at"))
    landing = _land(pages, "t", f"{scratch}/in", parts)
    got = headlines.new_headlines(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")
    exp = N.headline_history(tables.read_news_pages(spark, sf001)).drop("snapshots")
    cols = ["ticker", "news_date", "news_time", "headline", "first_seen"]
    assert _bag(got, cols) == _bag(exp, cols)
