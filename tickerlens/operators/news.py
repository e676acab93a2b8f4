"""Landed quote pages to headline rows.

Pages are large (tens of kilobytes of HTML) while the facts needed to choose
among them are small.  Choosing each ticker's latest good page therefore
aggregates only ``page_key, status, fetched_at`` (Parquet column pruning keeps
the HTML out of that branch), writes the winners, one narrow row per ticker, and
semi-joins them back, so only the winning pages' HTML travels on and
is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.functions.dates import utc_date_of
from tickerlens.functions.html import dated_records, has_news_table, parse_news_date
from tickerlens.functions.text import ticker_of_page_key
from tickerlens.session import written
from tickerlens.sources.stores import path_exists


def good_status() -> F.Column:
    return F.col("status").between(200, 299)


def with_ticker(pages: DataFrame) -> DataFrame:
    """Add the page's ticker: its key up to the first underscore."""
    return pages.withColumn("ticker", ticker_of_page_key(F.col("page_key")))


def fetched_until(pages: DataFrame, as_of=None) -> DataFrame:
    """Pages fetched at or before ``as_of`` (no limit when ``None``)."""
    return pages if as_of is None else pages.where(F.col("fetched_at") <= F.lit(as_of))


def pages_with_news(pages: DataFrame) -> DataFrame:
    """Pages that hold an element whose id is exactly ``news-table``."""
    return pages.where(has_news_table(F.col("html")))


def latest_pages(pages: DataFrame, as_of=None, within: tuple[str, ...] = ()) -> DataFrame:
    """Each ticker's latest good page (status 200-299; ties: smallest page key).

    With ``within``, the latest among the pages that agree in those columns.  Exact
    repeated rows count as one page.  Returns the ``within`` columns and ``ticker,
    page_key, fetched_at, status, html``.
    """
    good = with_ticker(fetched_until(pages, as_of)).where(good_status())
    pick = F.min(F.struct((-F.unix_micros("fetched_at")).alias("neg_ts"), "page_key"))
    by = [*within, "ticker"]
    winners = (good.select(*by, "page_key", "fetched_at").groupBy(*by)
               .agg(pick.alias("w"))
               .select(*by, F.col("w.page_key").alias("page_key"),
                       F.timestamp_micros(-F.col("w.neg_ts")).alias("fetched_at")))
    # Written first, the choice has a known size: Spark broadcasts it if it is small and
    # never has to shuffle the pages' HTML to find out.
    chosen = good.join(written(winners, "latest_page_keys"),
                       [*by, "page_key", "fetched_at"], "left_semi")
    return (chosen.dropDuplicates(by)
            .select(*by, "page_key", "fetched_at", "status", "html"))


def page_headlines(pages: DataFrame, keep: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """One row per kept news-table row of each page.

    Columns: the ``keep`` columns, then ``row_idx, news_date, news_time, headline``.
    """
    return headline_rows(pages.select(*keep, dated_records(F.col("html")).alias("rows")), keep)


def headline_rows(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The headlines of parsed pages, whose records are in ``rows``, one row each."""
    # A plain explode makes Spark filter out empty arrays first, for which it reads each page twice.
    exploded = parsed.select(*keep, F.explode_outer("rows").alias("r")).where(F.col("r").isNotNull())
    return exploded.select(*keep, F.col("r.row_idx").cast("int").alias("row_idx"),
                           parse_news_date(F.col("r.date_text")).alias("news_date"),
                           F.col("r.news_time").alias("news_time"),
                           F.col("r.headline").alias("headline"))


SNAPSHOT = ("ticker", "page_key", "fetched_at")


def parse_new_pages(pages: DataFrame, path: str) -> DataFrame:
    """All good pages parsed, in a store that keeps each page's records once it was read.

    Only pages that the store does not hold are parsed, also if they gave no headlines.
    """
    spark = pages.sparkSession
    good = with_ticker(pages).where(good_status())
    if path_exists(spark, path):
        read = spark.read.schema(schemas.PARSED_PAGES).parquet(path).select("page_key", "fetched_at")
        good = good.join(read, ["page_key", "fetched_at"], "left_anti")
    (good.select(*SNAPSHOT, dated_records(F.col("html")).alias("rows")).write.mode("append").parquet(path))
    return spark.read.schema(schemas.PARSED_PAGES).parquet(path)


def headline_history(pages: DataFrame, store_path: str | None = None) -> DataFrame:
    """Every distinct headline on any good page, with first sighting and snapshots.

    Headline rows are extracted from every good page (no page is shuffled), then
    grouped: first per page snapshot, which folds exact repeated pages together,
    then per headline.  With ``store_path`` pages read by earlier runs are not parsed again.
    """
    if store_path:
        rows = headline_rows(parse_new_pages(pages, store_path), SNAPSHOT)
    else:
        rows = page_headlines(with_ticker(pages).where(good_status()), keep=SNAPSHOT)
    key = ["ticker", "news_date", "news_time", "headline"]
    per_snapshot = rows.groupBy(*key, "page_key", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    return per_snapshot.groupBy(*key).agg(
        F.min("fetched_at").alias("first_seen"),
        F.count(F.lit(1)).cast("long").alias("snapshots"))


def headline_volume(history: DataFrame) -> DataFrame:
    """Distinct headlines per ticker and dated day."""
    return (history.where(F.col("news_date").isNotNull())
            .groupBy("ticker", "news_date").agg(F.count(F.lit(1)).cast("long").alias("headlines")))


def coverage_gaps(tracked: DataFrame, pages: DataFrame) -> DataFrame:
    """Tracked symbols without usable news, with the reason.

    ``no_page``: never fetched.  ``failed``: no fetch succeeded.  ``no_news``: the
    latest good page (ties: smallest key) has no news table.  Fetch outcomes come from
    the narrow columns; only each ticker's latest good page is searched for the table.
    """
    outcomes = (with_ticker(pages).groupBy("ticker")
                .agg(F.max(good_status().cast("int")).alias("any_ok")))
    latest = latest_pages(pages).select("ticker", has_news_table(F.col("html")).alias("has_table"))
    facts = outcomes.join(latest, "ticker", "left")
    joined = tracked.join(facts, tracked["symbol"] == facts["ticker"], "left")
    reason = (F.when(F.col("ticker").isNull(), "no_page")
              .when(F.col("any_ok") == 0, "failed")
              .when(~F.col("has_table"), "no_news"))
    return joined.select("symbol", reason.alias("reason")).where(F.col("reason").isNotNull())


def fetch_status(pages: DataFrame) -> DataFrame:
    """Per UTC fetch day and status: distinct pages and distinct tickers."""
    snaps = (with_ticker(pages)
             .select(utc_date_of(F.col("fetched_at")).alias("fetch_date"), "status", "ticker",
                     "page_key", "fetched_at")
             .groupBy("fetch_date", "status", "ticker", "page_key", "fetched_at").count())
    per_ticker = snaps.groupBy("fetch_date", "status", "ticker").agg(
        F.count(F.lit(1)).alias("pages"))
    return per_ticker.groupBy("fetch_date", "status").agg(
        F.sum("pages").cast("long").alias("pages"),
        F.count(F.lit(1)).cast("long").alias("tickers"))
