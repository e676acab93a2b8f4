"""The whole refresh behind the dashboard: both stores and a summary, made current together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date
from tickerlens.operators.lexicon import load_lexicon
from tickerlens.plans.mention_jobs import MentionInputs, history_as_mentions, mention_rows, post_day_span
from tickerlens.plans.reports import DEFAULT_START
from tickerlens.plans.sentiment_jobs import sentiment_table
from tickerlens.session import work_path
from tickerlens.sources import tables
from tickerlens.sources.stores import Editions


def summary(mentions: DataFrame, sentiment: DataFrame, start=DEFAULT_START) -> DataFrame:
    """One row per symbol, name and exchange stored on or after ``start``, with its news mood.

    ``start`` limits the mentions only.  A symbol without news has 0 ``news_days``.
    """
    entry = ["symbol", "name", "exchange"]
    # Counted by day first, so distinct days need no second copy of the rows.
    days = (mentions.where(F.col("run_date") >= F.lit(as_date(start))).groupBy(*entry, "run_date")
            .agg(F.sum("mention_count").alias("n")))
    talk = days.groupBy(*entry).agg(
        F.sum("n").cast("long").alias("submission_count"), F.count(F.lit(1)).alias("mention_days"),
        F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date"))
    news = sentiment.groupBy(F.col("ticker").alias("symbol")).agg(
        F.count(F.lit(1)).alias("news_days"), F.max("news_date").alias("last_news_date"),
        F.max_by("compound", "news_date").alias("last_compound"))
    return (talk.join(news, "symbol", "left")
            .select(*entry, "submission_count", "mention_days", "first_date", "last_date",
                    F.coalesce("news_days", F.lit(0).cast("long")).alias("news_days"), "last_news_date",
                    "last_compound"))


def refresh(spark: SparkSession, tables_dir: str, editions: Editions) -> None:
    """Write the next edition of ``mentions`` and ``sentiment`` and make it current.

    The days that the posts cover are counted anew; other days are taken from the edition
    before, or from the landed history at first.  Sentiment covers all stored symbols.
    """
    stored = editions.read("mentions")
    if stored is None:
        stored = history_as_mentions(tables.read_mention_history(spark, tables_dir))
    inputs = MentionInputs.load(spark, tables_dir)
    first, last = post_day_span(inputs)
    if first is not None:
        stored = (stored.where(~F.col("run_date").between(F.lit(first), F.lit(last)))
                  .unionByName(mention_rows(inputs)))
    mentions = editions.write("mentions", stored)
    editions.write("sentiment", sentiment_table(tables.read_news_pages(spark, tables_dir),
                                                load_lexicon(spark, tables_dir), mentions))
    editions.publish()


def run_dashboard_publish(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                          path: str | None = None) -> DataFrame:
    """Refresh both stores, read them back and return the dashboard's summary."""
    editions = Editions(spark, path or work_path(spark, "dashboard"))
    refresh(spark, tables_dir, editions)
    return summary(editions.read("mentions"), editions.read("sentiment"), start)
