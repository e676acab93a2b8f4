"""Dashboard reports over the stored mention history.

The dashboard loads the history since a start date, totals it per symbol, name and
exchange, ranks it, and draws a word cloud, a per-symbol series and a picker.
Each report here is a lazy DataFrame; the start-date filter is stated on the
stored timestamp itself, so it reaches the Parquet scan as a pushed filter.

Ranked reports number rows with a window over the totals.  The totals hold one row
per symbol and listing name, a set bounded by the asset listing rather than by
the volume of posts, so one ordered partition is enough for them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date, epoch_of_day, utc_date_of
from tickerlens.plans.mention_jobs import history_as_mentions
from tickerlens.sources import tables
from tickerlens.sources.stores import MentionStore

#: The dashboard's default start date.
DEFAULT_START = _dt.date(2021, 7, 23)

#: Base address of the quote pages the sentiment job fetches, one per ticker.
QUOTE_PAGE_BASE = "https://finviz.com/quote.ashx?t="



def rank_order() -> list:
    """Most mentioned first, then symbol, name and exchange by code point, nulls first."""
    return [F.col("submission_count").desc(), F.col("symbol").asc_nulls_first(),
            F.col("name").asc_nulls_first(), F.col("exchange").asc_nulls_first()]


def has_dates(history: DataFrame) -> bool:
    """Whether days are stored as dates (the mention store) rather than midnight timestamps."""
    return dict(history.dtypes)["run_date"] == "date"


def stored_day(history: DataFrame) -> F.Column:
    """The UTC day of a stored row in either layout."""
    return F.col("run_date") if has_dates(history) else utc_date_of(F.col("run_date"))


def since(history: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Stored rows whose ``run_date`` falls on or after ``start`` (a UTC day)."""
    if has_dates(history):
        return history.where(F.col("run_date") >= F.lit(as_date(start)))
    bound = F.timestamp_seconds(F.lit(epoch_of_day(as_date(start))))
    return history.where(F.col("run_date") >= bound)


def mention_totals(rows: DataFrame) -> DataFrame:
    """Sum ``mention_count`` per symbol, name and exchange; nulls are their own group."""
    return (rows.groupBy("symbol", "name", "exchange")
            .agg(F.sum("mention_count").cast("long").alias("submission_count")))


def rank_totals(totals: DataFrame) -> DataFrame:
    """Number the totals: most mentioned first, ties by symbol, name, exchange."""
    position = F.row_number().over(Window.orderBy(*rank_order())).cast("long")
    return totals.select(position.alias("position"), "symbol", "name", "exchange",
                         "submission_count")


def leaderboard(history: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Totals since ``start``, ranked."""
    return rank_totals(mention_totals(since(history, start)))


def top_symbols(board: DataFrame, k: int = 100, min_count: int = 1) -> DataFrame:
    """The ``k`` best-ranked rows with at least ``min_count`` mentions."""
    return board.where((F.col("position") <= k) & (F.col("submission_count") >= min_count))


def cloud_weights(top: DataFrame) -> DataFrame:
    """Word sizes (1 to 8) and colour classes (1 to 8) scaled against the largest count."""
    largest = F.max("submission_count").over(Window.partitionBy())
    share = F.col("submission_count") / largest
    return top.select("*", (F.lit(1.0) + F.lit(7.0) * share).alias("size"),
                      F.ceil(F.lit(8.0) * share).cast("int").alias("colour"))


def mention_series(history: DataFrame, symbol: str, start=DEFAULT_START) -> DataFrame:
    """One symbol's stored rows since ``start``: day and count, no summing or filling."""
    rows = since(history, start).where(F.col("symbol") == F.lit(symbol))
    return rows.select(stored_day(rows).alias("run_date"), "mention_count")


def symbol_options(history: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Distinct symbols stored since ``start``."""
    return since(history, start).select("symbol").distinct()


def leaderboard_page(board: DataFrame, search: str = "", sort: str = "submission_count",
                     descending: bool = True, offset: int = 0, n: int = 10) -> DataFrame:
    """Search, sort and page the ranked table the way the dashboard's table does.

    Every whitespace-separated search word must occur, ignoring case, in the symbol,
    name, exchange or the decimal count.  Rows are ordered by ``sort`` (ties by
    position) and rows ``offset + 1`` to ``offset + n`` are returned with their place.
    """
    fields = [F.lower(F.coalesce(F.col(c).cast("string"), F.lit("")))
              for c in ("symbol", "name", "exchange", "submission_count")]
    rows = board
    for word in search.split():
        needle = F.lit(word.lower())
        hit = fields[0].contains(needle)
        for field in fields[1:]:
            hit = hit | field.contains(needle)
        rows = rows.where(hit)
    key = F.col(sort).desc() if descending else F.col(sort).asc()
    place = F.row_number().over(Window.orderBy(key, F.col("position"))).cast("long")
    paged = rows.withColumn("page_row", place)
    return paged.where((F.col("page_row") > offset) & (F.col("page_row") <= offset + n))


def normalize_history(history: DataFrame) -> DataFrame:
    """History in the current layout with exact repeats collapsed (nulls compare equal)."""
    return history_as_mentions(history).distinct()


def history_audit(history: DataFrame) -> DataFrame:
    """Days with problems between the first and last stored day.

    ``missing``: no row that day (a failed run).  ``repeated``: some row stored more
    than once (a run appended twice).  ``rows`` counts the day's stored rows.
    """
    rows = history_as_mentions(history)
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_day = copies.groupBy("run_date").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.max("copies") > 1).alias("has_repeats"))
    span = per_day.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    days = calendar.join(per_day, "run_date", "left")
    missing = days.where(F.col("rows").isNull()).select(
        "run_date", F.lit("missing").alias("problem"), F.lit(0).cast("long").alias("rows"))
    repeated = days.where(F.col("has_repeats")).select(
        "run_date", F.lit("repeated").alias("problem"), "rows")
    return missing.unionByName(repeated)


def news_fetch_list(history: DataFrame, base: str = QUOTE_PAGE_BASE) -> DataFrame:
    """One quote-page address per symbol ever stored: ``base`` followed by the symbol."""
    symbols = history.select("symbol").distinct()
    return symbols.select("symbol", F.concat(F.lit(base), F.col("symbol")).alias("url"))


# -- entry points over a tables folder ----------------------------------------------

def _history(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The mention store at ``store_path``, or the landed history without one."""
    if store_path is None:
        return tables.read_mention_history(spark, tables_dir)
    return MentionStore(spark, store_path).read()


def run_leaderboard(spark, tables_dir, start=DEFAULT_START, store_path=None):
    return leaderboard(_history(spark, tables_dir, store_path), start)


def run_top_symbols(spark, tables_dir, start=DEFAULT_START, k=100, min_count=1):
    return top_symbols(leaderboard(_history(spark, tables_dir), start), k, min_count)


def run_cloud_weights(spark, tables_dir, start=DEFAULT_START):
    return cloud_weights(top_symbols(leaderboard(_history(spark, tables_dir), start), 100, 1))


def run_mention_series(spark, tables_dir, symbol=None, start=DEFAULT_START, store_path=None):
    """Without a symbol, the series of the most mentioned symbol since ``start``."""
    history = _history(spark, tables_dir, store_path)
    if symbol is None:
        top = leaderboard(history, start).where(F.col("position") == 1).first()
        symbol = top["symbol"] if top else ""
    return mention_series(history, symbol, start)


def run_symbol_options(spark, tables_dir, start=DEFAULT_START):
    return symbol_options(_history(spark, tables_dir), start)


def run_leaderboard_page(spark, tables_dir, start=DEFAULT_START, search="",
                         sort="submission_count", descending=True, offset=0, n=10):
    board = leaderboard(_history(spark, tables_dir), start)
    return leaderboard_page(board, search, sort, descending, offset, n)


def run_mentions_since(spark, tables_dir, start=DEFAULT_START):
    return history_as_mentions(since(_history(spark, tables_dir), start))


def run_mention_totals(spark, tables_dir):
    return mention_totals(_history(spark, tables_dir))


def run_history_normalize(spark, tables_dir):
    return normalize_history(_history(spark, tables_dir))


def run_history_audit(spark, tables_dir):
    return history_audit(_history(spark, tables_dir))


def run_news_fetch_list(spark, tables_dir, base=QUOTE_PAGE_BASE):
    return news_fetch_list(_history(spark, tables_dir), base)


# -- reference SQL (DuckDB) for the reports, over tables registered as views ----------

#: Stored rows since the dashboard's default start, in the current layout.
MENTIONS_SINCE_SQL = """
SELECT symbol, mention_count, CAST(timezone('UTC', run_date) AS DATE) AS run_date, name, exchange
FROM mention_history
WHERE CAST(timezone('UTC', run_date) AS DATE) >= DATE '2021-07-23'
"""

#: Totals per symbol, name and exchange over the whole history.
MENTION_TOTALS_SQL = """
SELECT symbol, name, exchange, CAST(SUM(mention_count) AS BIGINT) AS submission_count
FROM mention_history GROUP BY symbol, name, exchange
"""

#: The ranked dashboard table since the default start.
LEADERBOARD_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY submission_count DESC, symbol ASC NULLS FIRST,
                               name ASC NULLS FIRST, exchange ASC NULLS FIRST) AS BIGINT)
         AS position, symbol, name, exchange, submission_count
FROM (SELECT symbol, name, exchange, CAST(SUM(mention_count) AS BIGINT) AS submission_count
      FROM mention_history
      WHERE CAST(timezone('UTC', run_date) AS DATE) >= DATE '2021-07-23'
      GROUP BY symbol, name, exchange) t
"""

#: The word-cloud input: the hundred best-ranked rows with at least one mention.
TOP_SYMBOLS_SQL = f"""
SELECT * FROM ({LEADERBOARD_SQL}) b WHERE position <= 100 AND submission_count >= 1
"""

#: Word sizes and colour classes for the top symbols.
CLOUD_WEIGHTS_SQL = f"""
SELECT position, symbol, name, exchange, submission_count,
       1.0 + 7.0 * submission_count / MAX(submission_count) OVER () AS size,
       CAST(CEIL(8.0 * submission_count / MAX(submission_count) OVER ()) AS INTEGER) AS colour
FROM ({TOP_SYMBOLS_SQL}) t
"""

#: Distinct symbols stored since the default start.
SYMBOL_OPTIONS_SQL = """
SELECT DISTINCT symbol FROM mention_history
WHERE CAST(timezone('UTC', run_date) AS DATE) >= DATE '2021-07-23'
"""

#: The most mentioned symbol's stored rows since the default start.
MENTION_SERIES_SQL = f"""
SELECT CAST(timezone('UTC', run_date) AS DATE) AS run_date, mention_count
FROM mention_history
WHERE CAST(timezone('UTC', run_date) AS DATE) >= DATE '2021-07-23'
  AND symbol = (SELECT symbol FROM ({LEADERBOARD_SQL}) b WHERE position = 1)
"""

#: The first page of ten rows of the ranked table, no search.
LEADERBOARD_PAGE_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY submission_count DESC, position) AS BIGINT) AS page_row
FROM ({LEADERBOARD_SQL}) b
QUALIFY page_row <= 10
"""

#: History in the current layout with exact repeats collapsed.
HISTORY_NORMALIZE_SQL = """
SELECT DISTINCT symbol, mention_count, CAST(timezone('UTC', run_date) AS DATE) AS run_date,
       name, exchange
FROM mention_history
"""

#: Missing and repeated days between the first and last stored day.
HISTORY_AUDIT_SQL = """
WITH rows AS (
  SELECT symbol, mention_count, CAST(timezone('UTC', run_date) AS DATE) AS d, name, exchange
  FROM mention_history),
copies AS (
  SELECT d, COUNT(*) AS c FROM rows GROUP BY symbol, mention_count, d, name, exchange),
per_day AS (SELECT d, CAST(SUM(c) AS BIGINT) AS n, MAX(c) > 1 AS rep FROM copies GROUP BY d),
cal AS (
  SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM per_day)
SELECT cal.d AS run_date, 'missing' AS problem, CAST(0 AS BIGINT) AS rows
FROM cal LEFT JOIN per_day p ON cal.d = p.d WHERE p.d IS NULL
UNION ALL
SELECT d AS run_date, 'repeated' AS problem, n AS rows FROM per_day WHERE rep
"""

#: One quote-page address per symbol ever stored.
NEWS_FETCH_LIST_SQL = f"""
SELECT DISTINCT symbol, '{QUOTE_PAGE_BASE}' || symbol AS url FROM mention_history
"""
