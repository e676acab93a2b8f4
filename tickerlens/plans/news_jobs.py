"""News-page jobs: latest pages, headline tables, news flow and fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.operators import news as N
from tickerlens.operators.lexicon import lexicon_matches, load_lexicon
from tickerlens.plans.mention_jobs import MentionInputs, calendar_counts
from tickerlens.session import work_path
from tickerlens.sources import tables


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_news_pages(spark, tables_dir)


def headlines_of_latest_pages(pages: DataFrame, as_of=None) -> DataFrame:
    """Headline rows of each ticker's latest good page."""
    return N.page_headlines(N.latest_pages(pages, as_of))


def run_news_pages_latest(spark, tables_dir, as_of=None) -> DataFrame:
    """Each ticker's latest successfully fetched page."""
    return N.latest_pages(_pages(spark, tables_dir), as_of)


def run_headline_extraction(spark, tables_dir, as_of=None, out_path: str | None = None):
    """Extract dated headlines from the latest good pages and write the headline table."""
    rows = headlines_of_latest_pages(_pages(spark, tables_dir), as_of)
    path = out_path or work_path(spark, "headlines")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.HEADLINES).parquet(path)


def run_headline_history(spark, tables_dir, parsed_path: str | None = None) -> DataFrame:
    """Every distinct headline of every good snapshot, with first sighting.

    With ``parsed_path`` each page is parsed once, whatever number of runs reads it.
    """
    return N.headline_history(_pages(spark, tables_dir), parsed_path)


def run_headline_volume(spark, tables_dir, parsed_path: str | None = None) -> DataFrame:
    """Distinct headlines per ticker and day."""
    return N.headline_volume(N.headline_history(_pages(spark, tables_dir), parsed_path))


def run_news_coverage_gaps(spark, tables_dir) -> DataFrame:
    """Tracked tickers without usable news, with the reason."""
    tracked = tables.read_mention_history(spark, tables_dir).select("symbol").distinct()
    return N.coverage_gaps(tracked, _pages(spark, tables_dir))


def run_page_fetch_status(spark, tables_dir) -> DataFrame:
    """Landed pages and tickers per fetch day and HTTP status."""
    return N.fetch_status(_pages(spark, tables_dir))


def run_lexicon_matches(spark, tables_dir) -> DataFrame:
    """Lexicon coverage per headline of the latest pages."""
    rows = headlines_of_latest_pages(_pages(spark, tables_dir))
    return lexicon_matches(rows, load_lexicon(spark, tables_dir))


def mentions_vs_news_volume(counts: DataFrame, volume: DataFrame) -> DataFrame:
    """Mentions and distinct headlines side by side per ticker and day (full outer)."""
    news = volume.select(F.col("ticker").alias("symbol"), F.col("news_date").alias("run_date"),
                         "headlines")
    joined = counts.join(news, ["symbol", "run_date"], "full_outer")
    return joined.select("symbol", "run_date",
                         F.coalesce(F.col("mention_count"), F.lit(0)).cast("long")
                         .alias("mention_count"),
                         F.coalesce(F.col("headlines"), F.lit(0)).cast("long").alias("headlines"))


def run_mentions_vs_news_volume(spark, tables_dir) -> DataFrame:
    counts = calendar_counts(MentionInputs.load(spark, tables_dir))
    volume = N.headline_volume(N.headline_history(_pages(spark, tables_dir)))
    return mentions_vs_news_volume(counts, volume)


# -- reference SQL (DuckDB) over tables registered as views ---------------------------

#: Landed pages and tickers per fetch day and status.
PAGE_FETCH_STATUS_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, status,
         split_part(page_key, '_', 1) AS ticker, page_key, fetched_at
  FROM news_pages)
SELECT fetch_date, status, CAST(COUNT(*) AS BIGINT) AS pages,
       CAST(COUNT(DISTINCT ticker) AS BIGINT) AS tickers
FROM d GROUP BY fetch_date, status
"""

#: Each ticker's latest good page.
NEWS_PAGES_LATEST_SQL = """
SELECT ticker, page_key, fetched_at, status, html FROM (
  SELECT split_part(page_key, '_', 1) AS ticker, *,
         ROW_NUMBER() OVER (PARTITION BY split_part(page_key, '_', 1)
                            ORDER BY fetched_at DESC, page_key ASC) AS rn
  FROM news_pages WHERE status BETWEEN 200 AND 299) t
WHERE rn = 1
"""

#: Tracked symbols without usable news, with the reason.
NEWS_COVERAGE_GAPS_SQL = r"""
WITH p AS (
  SELECT split_part(page_key, '_', 1) AS ticker, status, fetched_at, page_key,
         regexp_matches(html, '(?s)<[A-Za-z][A-Za-z0-9]*\b[^>]*?\s(?i:id)\s*=\s*(?:"news-table"|''news-table''|news-table[\s>/])')
           AS has_table
  FROM news_pages),
tracked AS (SELECT DISTINCT symbol FROM mention_history),
per_ticker AS (SELECT ticker, bool_or(status BETWEEN 200 AND 299) AS any_ok FROM p GROUP BY ticker),
latest AS (
  SELECT ticker, has_table FROM p WHERE status BETWEEN 200 AND 299
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, page_key) = 1)
SELECT symbol, reason FROM (
  SELECT t.symbol,
         CASE WHEN g.ticker IS NULL THEN 'no_page' WHEN NOT g.any_ok THEN 'failed'
              WHEN NOT l.has_table THEN 'no_news' END AS reason
  FROM tracked t LEFT JOIN per_ticker g ON t.symbol = g.ticker
  LEFT JOIN latest l ON t.symbol = l.ticker) r
WHERE reason IS NOT NULL
"""
