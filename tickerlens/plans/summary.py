"""One row per ticker and day joining forum attention with news flow and mood.

The dashboard shows mentions, news and sentiment side by side; this table puts them on
one row: listed mentions with their distinct posts and authors, distinct headlines
seen on any good snapshot of the ticker's page, and the mean compound score of those
headlines.  Each side is aggregated to ticker-day first, so the full outer join
touches one row per ticker-day and side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import news as N
from tickerlens.operators import sentiment as S
from tickerlens.operators.lexicon import load_lexicon
from tickerlens.plans import analytics as A
from tickerlens.plans.mention_jobs import MentionInputs, listed_tokens
from tickerlens.session import written
from tickerlens.sources import tables


def news_days(history: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct dated headlines per ticker and day with their mean compound score."""
    dated = written(history.where(F.col("news_date").isNotNull()), "dated_headlines")
    scored = S.attach_compound(dated, S.score_texts(dated, lexicon))
    return scored.groupBy("ticker", "news_date").agg(
        F.count(F.lit(1)).cast("long").alias("headlines"),
        F.avg("compound").alias("mean_compound"))


def ticker_day_summary(reach: DataFrame, news: DataFrame) -> DataFrame:
    """Full outer join of mention reach and news days on ticker and day."""
    news = news.select(F.col("ticker").alias("symbol"), F.col("news_date").alias("run_date"),
                       "headlines", "mean_compound")
    joined = reach.join(news, ["symbol", "run_date"], "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "symbol", "run_date",
        F.coalesce("mention_count", zero).alias("mention_count"),
        F.coalesce("posts", zero).alias("posts"),
        F.coalesce("authors", zero).alias("authors"),
        F.coalesce("headlines", zero).alias("headlines"),
        "mean_compound")


def run_ticker_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = MentionInputs.load(spark, tables_dir)
    reach = A.mention_reach(listed_tokens(inputs, keep=("post_id", "author", "run_date")))
    history = N.headline_history(tables.read_news_pages(spark, tables_dir))
    return ticker_day_summary(reach, news_days(history, load_lexicon(spark, tables_dir)))
