"""The sentiment job, its dashboard views, and the daily refresh.

The sentiment job reads the tickers tracked in the mention store, picks each one's
latest good quote page, extracts headlines, scores each distinct headline once,
averages the compound score per ticker and news day and overwrites the
sentiment store (which is rebuilt whole on every run).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.functions.dates import as_date, utc_date_of
from tickerlens.operators import news as N
from tickerlens.operators import sentiment as S
from tickerlens.operators.lexicon import load_lexicon
from tickerlens.plans import reports
from tickerlens.plans.mention_jobs import (MentionInputs, calendar_counts, listed_tokens, post_day_span,
                                           seed_store, upsert_range)
from tickerlens.session import work_path, written
from tickerlens.sources import tables
from tickerlens.sources.stores import MentionStore, clear_partitions, path_exists, write_sentiment

#: Days of news that count as recent for the sentiment ranking.
RECENT_DAYS = 7


def tracked_tickers(mentions: DataFrame) -> DataFrame:
    """Distinct symbols ever stored: the tickers whose pages the job reads."""
    return mentions.select(F.col("symbol").alias("ticker")).distinct()


def latest_headlines(pages: DataFrame, as_of=None) -> DataFrame:
    """Headline rows of the latest good pages, written so that each page is parsed once
    although rows and scores both need its headlines."""
    return written(N.page_headlines(N.latest_pages(pages, as_of)), "headline_rows")


def scored_headlines(pages: DataFrame, lexicon: DataFrame, tracked: DataFrame | None = None,
                     as_of=None) -> DataFrame:
    """Headline rows of the latest good pages with ``compound`` attached.

    With ``tracked`` the landed pages are first narrowed to those tickers, so other
    tickers' pages are never shuffled or parsed.
    """
    if tracked is not None:
        pages = N.with_ticker(pages).join(tracked, "ticker", "left_semi").drop("ticker")
    rows = latest_headlines(pages, as_of)
    return S.attach_compound(rows, S.score_texts(rows, lexicon))


def sentiment_table(pages: DataFrame, lexicon: DataFrame, mentions: DataFrame,
                    as_of=None) -> DataFrame:
    """Daily mean sentiment of the tracked tickers: ``ticker, news_date, compound, headlines``."""
    scored = scored_headlines(pages, lexicon, tracked_tickers(mentions), as_of)
    return S.daily_sentiment(scored)


def _inputs(spark, tables_dir):
    return (tables.read_news_pages(spark, tables_dir), load_lexicon(spark, tables_dir),
            tables.read_mention_history(spark, tables_dir))


def run_headline_scores(spark, tables_dir) -> DataFrame:
    """Every headline of the latest pages with its neg, neu, pos and compound scores."""
    pages, lexicon, _ = _inputs(spark, tables_dir)
    rows = latest_headlines(pages)
    return rows.join(S.score_texts(rows, lexicon), "headline", "left").select(
        "ticker", "row_idx", "news_date", "news_time", "headline", "neg", "neu", "pos",
        "compound")


def run_attach_scores(spark, tables_dir) -> DataFrame:
    """Headline rows with their compound score."""
    pages, lexicon, _ = _inputs(spark, tables_dir)
    return scored_headlines(pages, lexicon).select(
        "ticker", "row_idx", "news_date", "news_time", "headline", "compound")


def run_sentiment_job(spark, tables_dir, as_of=None, store_path: str | None = None):
    """Rebuild the sentiment store for the tracked tickers and read it back."""
    pages, lexicon, history = _inputs(spark, tables_dir)
    table = sentiment_table(pages, lexicon, history, as_of)
    path = store_path or work_path(spark, "sentiment_store")
    write_sentiment(table, path)
    return spark.read.schema(schemas.SENTIMENT).parquet(path)


def sentiment_series(sentiment: DataFrame, ticker: str) -> DataFrame:
    """One ticker's daily mean sentiment, all dates (no start date applies)."""
    return (sentiment.where(F.col("ticker") == F.lit(ticker))
            .select("news_date", "compound"))


def run_sentiment_series(spark, tables_dir, ticker: str | None = None,
                         store_path: str | None = None) -> DataFrame:
    """One ticker's series, from the sentiment store where its path is given.

    Without a ticker, the series of the most mentioned stored symbol.
    """
    pages, lexicon, history = _inputs(spark, tables_dir)
    if ticker is None:
        top = reports.leaderboard(history).where(F.col("position") == 1).first()
        ticker = top["symbol"] if top else ""
    if store_path:
        return sentiment_series(spark.read.schema(schemas.SENTIMENT).parquet(store_path), ticker)
    # Only this ticker's pages are parsed and scored.
    own = history.where(F.col("symbol") == F.lit(ticker))
    return sentiment_series(sentiment_table(pages, lexicon, own), ticker)


def run_sentiment_store_history(spark, tables_dir, run_dates=None,
                                store_path: str | None = None) -> DataFrame:
    """Keep the daily sentiment of every run, so that charts reach back beyond the latest page.

    A run takes the tracked tickers' latest good pages of one UTC day; ``run_dates`` (default:
    every day with pages) chooses the runs.  Each run replaces only its own rows in the store.
    """
    pages, lexicon, history = _inputs(spark, tables_dir)
    pages = N.with_ticker(pages).withColumn("run_date", utc_date_of(F.col("fetched_at")))
    days = pages.select("run_date").distinct()
    asked = None if run_dates is None else [as_date(d) for d in run_dates]
    if asked is not None:
        pages = pages.where(F.col("run_date").isin(asked))
    pages = pages.join(tracked_tickers(history), "ticker", "left_semi")
    latest = N.latest_pages(pages, within=("run_date",))
    rows = written(N.page_headlines(latest, keep=("run_date", "ticker")), "headline_rows")
    scored = S.attach_compound(rows, S.score_texts(rows, lexicon))
    path = store_path or work_path(spark, "sentiment_runs")
    daily = written(S.daily_sentiment(scored, within=("run_date",)), "run_sentiment")
    if path_exists(spark, path):
        # Runs that find no headlines any more lose their old rows.
        ran = asked if asked is not None else [r.run_date for r in days.collect()]
        clear_partitions(spark, path, schemas.SENTIMENT_RUNS, "run_date",
                         set(ran) - {r.run_date for r in daily.select("run_date").distinct().collect()})
    (daily.hint("rebalance", "run_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(path))
    return (spark.read.schema(schemas.SENTIMENT_RUNS).parquet(path)
            .select(*schemas.SENTIMENT_RUNS.names))


def forum_sentiment(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean score of the posts' titles per symbol and day.

    ``tokens`` holds ``post_id, title, run_date, symbol``.  A post counts once for each symbol
    it names.  Posts with the same title are counted before scores are joined, so a title
    that is posted very often stays one row per symbol and day.
    """
    posts = tokens.groupBy("symbol", "run_date", "title", "post_id").agg(F.count(F.lit(1)).alias("n"))
    titles = written(posts.groupBy("symbol", "run_date", "title").agg(F.count(F.lit(1)).alias("posts")),
                     "symbol_titles")
    scored = S.attach_compound(titles, S.score_texts(titles, lexicon, "title"), "title")
    return scored.groupBy("symbol", "run_date").agg(
        F.sum("posts").cast("long").alias("posts"),
        (F.sum(F.col("compound") * F.col("posts")) / F.sum("posts")).alias("compound"))


def run_forum_sentiment(spark, tables_dir, clean_posts_path: str | None = None) -> DataFrame:
    """The forum's own mood per ticker and day, to set beside the news sentiment."""
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    tokens = listed_tokens(inputs, keep=("post_id", "title", "run_date"))
    return forum_sentiment(tokens, load_lexicon(spark, tables_dir))


def sentiment_leaderboard(sentiment: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Rank tickers by headline-weighted mean sentiment over the last ``days`` news days.

    The ranking covers one row per ticker, a set bounded by the listing.
    """
    last = sentiment.agg(F.max("news_date")).first()[0]
    if last is None:
        return sentiment.sparkSession.createDataFrame(
            [], "ticker string, mean_compound double, headlines bigint, days bigint, "
                "rank_positive bigint, rank_negative bigint")
    recent = sentiment.where(F.col("news_date") > F.lit(last - _dt.timedelta(days=days)))
    per_ticker = recent.groupBy("ticker").agg(
        (F.sum(F.col("compound") * F.col("headlines")) / F.sum("headlines")).alias("mean_compound"),
        F.sum("headlines").cast("long").alias("headlines"),
        F.count(F.lit(1)).cast("long").alias("days"))
    best = Window.orderBy(F.col("mean_compound").desc(), F.col("ticker"))
    worst = Window.orderBy(F.col("mean_compound").asc(), F.col("ticker"))
    return per_ticker.select("ticker", "mean_compound", "headlines", "days",
                             F.row_number().over(best).cast("long").alias("rank_positive"),
                             F.row_number().over(worst).cast("long").alias("rank_negative"))


def run_sentiment_leaderboard(spark, tables_dir) -> DataFrame:
    pages, lexicon, history = _inputs(spark, tables_dir)
    return sentiment_leaderboard(sentiment_table(pages, lexicon, history))


def sentiment_vs_mentions(counts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per ticker, the correlation of daily mentions with daily news sentiment.

    Days are paired where both a mention count and a sentiment value exist; the
    correlation is null with fewer than two such days or no variation.
    """
    paired = counts.join(sentiment.select(F.col("ticker").alias("symbol"),
                                          F.col("news_date").alias("run_date"), "compound"),
                         ["symbol", "run_date"])
    x, y = F.col("mention_count").cast("double"), F.col("compound")
    sums = paired.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))
    n = F.col("days").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    var_x = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_y = F.col("syy") - F.col("sy") * F.col("sy") / n
    # Pearson correlation; null when either side does not vary (or fewer than two days).
    corr = F.when((var_x > 1e-12) & (var_y > 1e-12),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_x * var_y))))
    return sums.select("symbol", "days", corr.alias("correlation"),
                       (F.col("sx") / n).alias("mean_mentions"),
                       (F.col("sy") / n).alias("mean_compound"))


def run_sentiment_vs_mentions(spark, tables_dir) -> DataFrame:
    """Over every headline that any good snapshot of a ticker's page has shown."""
    pages, lexicon, _ = _inputs(spark, tables_dir)
    headlines = written(N.headline_history(pages), "headline_history")
    scored = S.attach_compound(headlines, S.score_texts(headlines, lexicon))
    counts = calendar_counts(MentionInputs.load(spark, tables_dir))
    return sentiment_vs_mentions(counts, S.daily_sentiment(scored))


# -- refresh ----------------------------------------------------------------------------

def run_refreshed_leaderboard(spark, tables_dir, start=reports.DEFAULT_START,
                              store_path: str | None = None) -> DataFrame:
    """The dashboard table after merging the new posts' days into the stored history."""
    inputs = MentionInputs.load(spark, tables_dir)
    first, last = post_day_span(inputs)
    store = seed_store(spark, tables_dir, store_path or work_path(spark, "mention_store"))
    if first is not None:
        upsert_range(spark, store, inputs, first, last + _dt.timedelta(days=1))
    rows = store.read().where(F.col("run_date") >= F.lit(as_date(start)))
    return reports.rank_totals(reports.mention_totals(rows))


def daily_refresh(spark: SparkSession, tables_dir: str, as_of, mention_store: str,
                  sentiment_store: str, clean_posts_path: str | None = None) -> DataFrame:
    """One daily run for ``as_of``: merge the previous day's mentions into the store,
    then rebuild the sentiment store from the tracked tickers' latest pages.

    The mention store must exist (seeded from the history); rerunning the same day
    leaves both stores unchanged.  With the clean post table only that day's posts are
    read.  Returns the rebuilt sentiment store.
    """
    day = as_date(as_of) - _dt.timedelta(days=1)
    store = MentionStore(spark, mention_store)
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    upsert_range(spark, store, inputs, day, day + _dt.timedelta(days=1))
    pages, lexicon = tables.read_news_pages(spark, tables_dir), load_lexicon(spark, tables_dir)
    # The run fetches its pages on its own day, so that whole day counts.
    until = _dt.datetime.combine(as_date(as_of), _dt.time.max, tzinfo=_dt.timezone.utc)
    table = sentiment_table(pages, lexicon, store.read(), until)
    write_sentiment(table, sentiment_store)
    return spark.read.schema(schemas.SENTIMENT).parquet(sentiment_store)


def run_daily_refresh(spark, tables_dir, as_of=None) -> DataFrame:
    """A refresh for ``as_of`` (default: the day after the newest post)."""
    if as_of is None:
        _, last = post_day_span(MentionInputs.load(spark, tables_dir))
        as_of = (last or _dt.date(1970, 1, 1)) + _dt.timedelta(days=1)
    store_path = work_path(spark, "mention_store")
    seed_store(spark, tables_dir, store_path)
    return daily_refresh(spark, tables_dir, as_of, store_path, work_path(spark, "sentiment_store"))

