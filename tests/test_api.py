"""Smaller library pieces: readers, enrichment option, time zones, the pipeline switch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.functions.dates import local_date_from_epoch, numeric_count, window_start_epoch
from tickerlens.operators import mentions as M
from tickerlens.operators import news as N
from tickerlens.plans import mention_jobs as J
from tickerlens.sources import tables


def test_english_stop_words(spark):
    words = {r.value for r in tables.english_stop_words(spark).collect()}
    assert {"the", "and", "not"} <= words


def test_read_page_files(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    page = ("<table id='news-table'><tr><td>Dec-05-22 09:30PM</td>"
            "<td><a>AMC gains</a></td></tr></table>")
    with open(os.path.join(folder, "AMC_1.html"), "w") as fh:
        fh.write(page)
    pages = tables.read_page_files(spark, folder)
    assert pages.columns == [f.name for f in schemas.NEWS_PAGES.fields]
    rows = N.page_headlines(N.latest_pages(pages)).collect()
    assert [(r.ticker, r.news_date, r.headline) for r in rows] == [
        ("AMC", dt.date(2022, 12, 5), "AMC gains")]


def test_enrich_one_row_per_symbol(spark):
    counts = spark.createDataFrame([("AMC", dt.date(2021, 7, 23), 3)],
                                   "symbol string, run_date date, mention_count bigint")
    assets = spark.createDataFrame(
        [("1", "AMC", "Old name", "OTC", "us_equity", "inactive", False),
         ("2", "AMC", "AMC Ent", "NYSE", "us_equity", "active", True)], schemas.ASSETS)
    assert M.enrich(counts, assets).count() == 2
    one = M.enrich(counts, assets, one_row_per_symbol=True).collect()
    assert [(r.name, r.exchange, r.mention_count) for r in one] == [("AMC Ent", "NYSE", 3)]


def test_local_dates_and_window_start(spark):
    # 03:30 UTC on 2024-03-10 is still 2024-03-09 in New York.
    epoch = int(dt.datetime(2024, 3, 10, 3, 30, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([(epoch, dt.date(2024, 3, 10))], "e long, d date")
    row = df.select(local_date_from_epoch(F.col("e"), "America/New_York").alias("ny"),
                    local_date_from_epoch(F.col("e")).alias("utc"),
                    window_start_epoch(F.col("d")).alias("ws")).first()
    assert row.ny == dt.date(2024, 3, 9) and row.utc == dt.date(2024, 3, 10)
    assert row.ws == int(dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc).timestamp())


def test_numeric_count(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,)], "c string")
    assert [r[0] for r in df.select(numeric_count(F.col("c"))).collect()] == [12.0, None, None]


def test_pipeline_modes(spark, sf001):
    inputs = J.MentionInputs.load(spark, sf001)
    cols = ["symbol", "mention_count", "run_date", "name", "exchange"]
    legacy = J.mention_pipeline(inputs, mode="legacy").select(*cols)
    assert sorted(legacy.collect()) == sorted(J.run_mention_job_legacy(spark, sf001).collect())
    calendar = J.mention_pipeline(inputs, start="2026-03-02", end="2026-03-05")
    days = {r.run_date for r in calendar.collect()}
    assert days <= {dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)}
    with pytest.raises(ValueError):
        J.mention_pipeline(inputs, mode="weekly")


def test_combine_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([("AMC", 1)], "symbol string, mention_count int")
    assert M.combine_batches(a, a, a).count() == 3


def test_small_helpers(spark, sf001, scratch):
    from tickerlens.functions.dates import bucket_label
    from tickerlens.operators.posts import project_posts
    from tickerlens.sources.stores import read_table
    posts = project_posts(tables.read_posts(spark, sf001))
    assert posts.columns == ["post_id", "url", "author", "title", "subreddit", "created_utc"]
    df = spark.createDataFrame([(dt.date(2021, 7, 24),)], "d date")
    assert df.select(bucket_label(F.col("d"))).first()[0] == dt.date(2021, 7, 25)
    pages = spark.createDataFrame(
        [("A", 200, dt.datetime(2024, 1, 1), "<table id='news-table'></table>"),
         ("B", 200, dt.datetime(2024, 1, 1), "<p>none</p>")],
        "page_key string, status int, fetched_at timestamp, html string")
    assert [r.page_key for r in N.pages_with_news(pages).collect()] == ["A"]
    pages.write.parquet(f"{scratch}/store/pages")
    assert read_table(spark, f"{scratch}/store", "pages").count() == 2
