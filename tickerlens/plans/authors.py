"""Who talks about tickers: accounts that promote together, and authors who are early.

Both reports start from the symbol-days an author is on: days on which a post of theirs names
the symbol.  More posts or tokens of that day change nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.plans.analytics import day_span, mention_spikes
from tickerlens.plans.mention_jobs import MentionInputs, listed_tokens
from tickerlens.plans.post_reports import DELETED_AUTHOR
from tickerlens.session import work_path, written
from tickerlens.sources import tables
from tickerlens.sources.dumps import PostDumps

#: Days after a call within which a spike makes it a hit.
CALL_DAYS = 7

TRACK_RECORD = "author string, calls bigint, hits bigint, symbols bigint, hit_share double"


def _known() -> Column:
    return F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR)


def coordinated_authors(tokens: DataFrame, max_authors: int = 10, min_shared: int = 3) -> DataFrame:
    """Pairs of authors who are on at least ``min_shared`` of the same quiet symbol-days.

    A symbol-day is quiet if at most ``max_authors`` are on it.  Authors are only gathered on
    quiet days, so no list exceeds that number, however many authors a popular ticker has.
    ``overlap`` is the share of quiet symbol-days that the less active of the two has in common
    with the other.
    """
    day = ["symbol", "run_date"]
    on = written(tokens.where(_known()).select("author", *day).distinct(), "author-days")
    quiet = on.groupBy(*day).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_authors).select(*day)
    groups = written(on.join(quiet, day).groupBy(*day).agg(F.array_sort(F.collect_list("author")).alias("authors")),
                     "quiet-days")
    # Lists are sorted, so the first of a pair is the smaller by code point.
    pairs = F.flatten(F.transform("authors", lambda a, i: F.transform(
        F.slice("authors", i + 2, F.size("authors")), lambda b: F.struct(a.alias("author_a"), b.alias("author_b")))))
    shared = (groups.select("symbol", F.explode(pairs).alias("pair")).groupBy("pair", "symbol")
              .agg(F.count(F.lit(1)).alias("days")).groupBy("pair")
              .agg(F.sum("days").alias("shared"), F.count(F.lit(1)).alias("symbols"))
              .where(F.col("shared") >= min_shared).select("pair.*", "shared", "symbols"))
    active = groups.select(F.explode("authors").alias("author")).groupBy("author").agg(F.count(F.lit(1)).alias("days"))
    for side in ("a", "b"):
        shared = shared.join(active.select(F.col("author").alias(f"author_{side}"), F.col("days").alias(f"days_{side}")),
                             f"author_{side}")
    return shared.select("author_a", "author_b", "shared", "symbols",
                         (F.col("shared") / F.least("days_a", "days_b")).alias("overlap"))


def author_track_record(tokens: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """How often a mention spike followed within a week of an author naming a symbol.

    ``first`` and ``last`` are the forum's first and last days.  Calls whose following week
    holds days on which spikes cannot be known are left out.
    """
    day = ["symbol", "run_date"]
    named = written(tokens.groupBy("author", *day).agg(F.count(F.lit(1)).alias("n")), "author-days")
    spikes = mention_spikes(named.groupBy(*day).agg(F.sum("n").alias("mention_count")), first)
    before = F.sequence(F.date_sub("run_date", CALL_DAYS), F.date_sub("run_date", 1))
    followed = written(spikes.select("symbol", F.explode(before).alias("run_date")).distinct()
                       .withColumn("hit", F.lit(1)), "days-before-spikes")
    # Spikes are defined from the eighth day on, so the week after the seventh is the first that is known.
    known = F.col("run_date").between(first + _dt.timedelta(days=CALL_DAYS - 1), last - _dt.timedelta(days=CALL_DAYS))
    per_symbol = (named.where(_known() & known).join(followed, day, "left").groupBy("author", "symbol")
                  .agg(F.count(F.lit(1)).alias("calls"), F.count("hit").alias("hits")))
    return (per_symbol.groupBy("author")
            .agg(F.sum("calls").alias("calls"), F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("symbols"))
            .withColumn("hit_share", F.col("hits") / F.col("calls")))


def run_coordinated_authors(spark: SparkSession, tables_dir: str, max_authors: int = 10, min_shared: int = 3,
                            clean_posts_path: str | None = None) -> DataFrame:
    """Accounts that keep naming the same little-discussed tickers on the same days."""
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    return coordinated_authors(listed_tokens(inputs, keep=("author", "run_date")), max_authors, min_shared)


def run_author_track_record(spark: SparkSession, tables_dir: str, clean_posts_path: str | None = None) -> DataFrame:
    """Who names tickers before the crowd does."""
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    first, last = day_span(inputs).first()
    if first is None:
        return spark.createDataFrame([], TRACK_RECORD)
    return author_track_record(listed_tokens(inputs, keep=("author", "run_date")), first, last)


def run_author_erasure(spark: SparkSession, tables_dir: str, dumps_path: str | None = None) -> DataFrame:
    """Land the posts as dumps, honour deletions in all of them, and return what is stored."""
    dumps = PostDumps(spark, dumps_path or work_path(spark, "post-dumps"))
    dumps.land(tables.read_posts(spark, tables_dir))
    dumps.erase_authors(DELETED_AUTHOR)
    return dumps.read()
