"""Does news move the forum?  Mentions of a ticker before and after each of its headlines.

The counts around a headline are differences of running totals, so no mention is paired with
any headline.  Totals run over the seconds of one day, which keeps a ticker that holds a
third of all mentions from meeting in one task: a day has 86,400 seconds, however many
mentions it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import SECONDS_PER_DAY
from tickerlens.operators import news as N
from tickerlens.operators import posts as P
from tickerlens.plans.mention_jobs import DEFAULT_FORUM, MentionInputs, listed_tokens
from tickerlens.session import written
from tickerlens.sources import tables

#: Time zone of the times on quote pages.
EXCHANGE_ZONE = "America/New_York"

#: A time of day as quote pages give it: 09:30AM.
CLOCK_TIME = r"^(0[1-9]|1[0-2]):([0-5][0-9])(AM|PM)$"


def published_epoch(news_date: Column, news_time: Column, tz: str = EXCHANGE_ZONE) -> Column:
    """Epoch seconds of a headline's local date and time.

    Null for another form of time and for times that a clock change skips; a time that it
    repeats means the earlier instant.
    """
    hour, minute = (F.regexp_extract(news_time, CLOCK_TIME, i).try_cast("int") for i in (1, 2))
    afternoon = F.when(news_time.endswith("PM"), 12).otherwise(0)
    local = F.unix_date(news_date).cast("long") * SECONDS_PER_DAY + (hour % 12 + afternoon) * 3600 + minute * 60
    instant = F.to_utc_timestamp(F.timestamp_seconds(local), tz)
    # Skipped times are moved on by the conversion and do not come back as they were.
    return F.when(F.unix_seconds(F.from_utc_timestamp(instant, tz)) == local, F.unix_seconds(instant))


def mentions_around(points: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mentions in the day before and the day from each point of time on.

    ``points`` holds distinct ``symbol, at`` (epoch seconds), ``mentions`` one row
    ``symbol, created_utc`` per mention.  Adds ``mentions_before`` and ``mentions_after``.
    """
    def placed(epoch: Column) -> list[Column]:
        return [F.floor(epoch / SECONDS_PER_DAY).alias("day"), F.pmod(epoch, F.lit(SECONDS_PER_DAY)).alias("second")]

    seconds = (mentions.groupBy("symbol", "created_utc").agg(F.count(F.lit(1)).alias("n"))
               .select("symbol", *placed(F.col("created_utc")), "n", F.lit(None).cast("long").alias("at")))
    # The same second of the day before, of the day itself and of the next day.
    near = points.select("symbol", "at", F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)])).alias("off"))
    asked = near.select("symbol", *placed(F.col("at") + F.col("off") * SECONDS_PER_DAY), F.lit(0).cast("long").alias("n"),
                        "at", "off")
    day = Window.partitionBy("symbol", "day")
    earlier = F.coalesce(F.sum("n").over(day.orderBy("second").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = (seconds.withColumn("off", F.lit(None).cast("int")).unionByName(asked)
              .withColumn("earlier", earlier).withColumn("later", F.sum("n").over(day) - F.col("earlier"))
              .where("at IS NOT NULL"))

    def part(offset: int, column: str) -> Column:
        return F.sum(F.when(F.col("off") == offset, F.col(column)).otherwise(0))

    return totals.groupBy("symbol", "at").agg(
        (part(-1, "later") + part(0, "earlier")).alias("mentions_before"),
        (part(0, "later") + part(1, "earlier")).alias("mentions_after"))


def headline_reaction(headlines: DataFrame, mentions: DataFrame, first: int, last: int) -> DataFrame:
    """One row per headline whose day before and day after lie within ``first`` to ``last``."""
    at = published_epoch(F.col("news_date"), F.col("news_time"))
    dated = written(headlines.where("news_date IS NOT NULL").select("ticker", at.alias("at"), "headline")
                    .where(F.col("at").between(first + SECONDS_PER_DAY, last - SECONDS_PER_DAY)), "dated-headlines")
    counted = mentions_around(dated.select(F.col("ticker").alias("symbol"), "at").distinct(), mentions)
    return (dated.join(counted.withColumnRenamed("symbol", "ticker"), ["ticker", "at"])
            .select("ticker", F.timestamp_seconds("at").alias("published_at"), "headline", "mentions_before",
                    "mentions_after"))


def run_headline_reaction(spark: SparkSession, tables_dir: str, clean_posts_path: str | None = None) -> DataFrame:
    """Mentions in the 24 hours before and after every headline that any good page has shown."""
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    first, last = (P.in_forum(inputs.raw_posts, DEFAULT_FORUM)
                   .agg(F.min("created_utc"), F.max("created_utc")).first())
    headlines = N.headline_history(tables.read_news_pages(spark, tables_dir))
    # Without posts no headline has a day before and after.
    return headline_reaction(headlines, listed_tokens(inputs, keep=("created_utc",)), first or 0, last or 0)
