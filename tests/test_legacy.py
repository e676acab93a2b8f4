"""Historical day buckets against the hand-traced feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerlens.operators import mentions as M
from tickerlens.plans.mention_jobs import legacy_labels
from tickerlens.operators.posts import with_post_date


def _epoch(y, m, d, h):
    return int(dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc).timestamp())


# A made-up feed, newest first, traced by hand.
FEED = [(6, _epoch(2021, 7, 25, 9), "GME"), (5, _epoch(2021, 7, 25, 8), "GME AMC"),
        (4, _epoch(2021, 7, 24, 23), "BB"), (3, _epoch(2021, 7, 24, 10), "AMC"),
        (2, _epoch(2021, 7, 22, 20), "NOK"), (1, _epoch(2021, 7, 22, 7), "GME")]


def _counts(spark, feed, legacy):
    posts = with_post_date(spark.createDataFrame(feed, "post_id long, created_utc long, title string"))
    if legacy:
        posts = legacy_labels(posts).withColumn("run_date", F.col("label"))
    tokens = M.post_tokens(posts, None, keep=("run_date",)).withColumnRenamed("token", "symbol")
    return {(r.run_date.isoformat(), r.symbol): r.mention_count
            for r in M.daily_counts(tokens).collect()}


def test_calendar_days(spark):
    assert _counts(spark, FEED, False) == {
        ("2021-07-25", "GME"): 2, ("2021-07-25", "AMC"): 1, ("2021-07-24", "BB"): 1,
        ("2021-07-24", "AMC"): 1, ("2021-07-22", "NOK"): 1, ("2021-07-22", "GME"): 1}


def test_legacy_buckets(spark):
    assert _counts(spark, FEED, True) == {
        ("2021-07-25", "GME"): 2, ("2021-07-25", "AMC"): 1, ("2021-07-25", "BB"): 1,
        ("2021-07-23", "AMC"): 1, ("2021-07-23", "NOK"): 1}


def test_legacy_single_day_gives_nothing(spark):
    assert _counts(spark, FEED[:2], True) == {}
