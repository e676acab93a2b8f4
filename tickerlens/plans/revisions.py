"""What the mention counts were known to be on every landing date.

Posts arrive late and are fetched again, so a day's count keeps changing after the day.  A
backtest must only use what had arrived by then.  Each copy of a post holds from the day it
lands until a newer copy does; its tickers count from the first of these days on and no
longer from the second.  Summed over landing dates, these changes give every count that was
ever current, at the cost of the posts themselves, however many landing dates there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import utc_date_from_epoch
from tickerlens.operators import mentions as M
from tickerlens.operators import posts as P
from tickerlens.plans.mention_jobs import DEFAULT_FORUM, TOKEN_FIELDS, MentionInputs


def copy_intervals(posts: DataFrame, fields: tuple[str, ...] = TOKEN_FIELDS) -> DataFrame:
    """The copies of each post with the UTC days on which each became known and outdated.

    Returns ``post_id``, ``fields``, ``known_date`` and ``until_date``, null for the copy that
    still holds.  Of the copies that land on one day only the last ever holds at a day's end.
    A copy that repeats the fields of the one before prolongs it.
    """
    # Dealt out by post once, copies need no further shuffle below.
    landed = (posts.where(F.col("retrieved_utc").isNotNull()).select("post_id", "retrieved_utc", *fields)
              .repartition("post_id").withColumn("known_date", utc_date_from_epoch(F.col("retrieved_utc"))))
    by_day = (landed.groupBy("post_id", "known_date").agg(F.max(F.struct("retrieved_utc", *fields)).alias("copy"))
              .select("post_id", "known_date", F.struct(*[f"copy.{f}" for f in fields]).alias("copy")))
    order = Window.partitionBy("post_id").orderBy("known_date")
    before = F.lag("copy").over(order)
    changed = by_day.withColumn("same", F.coalesce(before.eqNullSafe(F.col("copy")), F.lit(False))).where("NOT same")
    return changed.select("post_id", "copy.*", "known_date", F.lead("known_date").over(order).alias("until_date"))


def count_revisions(inputs: MentionInputs, forum: str | None = DEFAULT_FORUM) -> DataFrame:
    """One row per symbol, day and landing date on which the day's count became another.

    ``previous_count`` is the count known the day before, ``mention_count`` the new one.
    """
    copies = P.with_post_date(P.in_forum(copy_intervals(inputs.raw_posts), forum))
    tokens = M.keep_listed(M.post_tokens(copies, inputs.pattern, keep=("run_date", "known_date", "until_date")),
                           inputs.assets)
    # A ticker in very many titles is one row for each pair of landing dates from here on.
    held = tokens.groupBy("symbol", "run_date", "known_date", "until_date").agg(F.count(F.lit(1)).alias("n"))
    events = F.explode(F.array(F.struct(F.col("known_date").alias("day"), F.col("n").alias("change")),
                               F.struct(F.col("until_date").alias("day"), (-F.col("n")).alias("change"))))
    changes = (held.select("symbol", "run_date", events.alias("e")).where("e.day IS NOT NULL")
               .groupBy("symbol", "run_date", F.col("e.day").alias("known_date"))
               .agg(F.sum("e.change").alias("change")).where("change != 0"))
    total = F.sum("change").over(Window.partitionBy("symbol", "run_date").orderBy("known_date"))
    return (changes.withColumn("mention_count", total)
            .select("symbol", "run_date", "known_date", (F.col("mention_count") - F.col("change"))
                    .alias("previous_count"), "mention_count"))


def counts_known_on(revisions: DataFrame, day) -> DataFrame:
    """The daily counts as they were known at the end of ``day``: ``symbol, run_date, mention_count``."""
    return (revisions.where(F.col("known_date") <= F.lit(day)).groupBy("symbol", "run_date")
            .agg(F.max_by("mention_count", "known_date").alias("mention_count")).where("mention_count > 0"))


def run_mention_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of every daily count since the first posts landed."""
    return count_revisions(MentionInputs.load(spark, tables_dir))
