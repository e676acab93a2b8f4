"""Analyses built on the listed-token stream of the mention job.

All start from the same lazy plan (latest copy per post, forum filter, JVM regex
token extraction, broadcast semi join to the listed symbols).  Aggregates are
written in stages whose early stages combine map-side, so a symbol that fills a
third of all titles, or a bot author that writes a tenth of all posts, becomes
one partial row per task before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import local_hour
from tickerlens.operators import graph
from tickerlens.operators import mentions as M
from tickerlens.operators.listings import active_tradable_symbols
from tickerlens.plans import reports
from tickerlens.plans.mention_jobs import (DEFAULT_FORUM, MentionInputs, calendar_counts,
                                           forum_posts, listed_tokens, mention_rows)
from tickerlens.session import checkpoint_root
from tickerlens.sources import tables

#: Zone of the dashboard's clock.
DASHBOARD_TZ = "America/New_York"


def _load(spark: SparkSession, tables_dir: str) -> MentionInputs:
    return MentionInputs.load(spark, tables_dir)


def day_span(inputs: MentionInputs, forum: str = DEFAULT_FORUM):
    """First and last UTC day of the forum's posts, as a one-row DataFrame."""
    return forum_posts(inputs, forum, fields=()).agg(F.min("run_date").alias("first_day"),
                                          F.max("run_date").alias("last_day"))


def _span_values(inputs: MentionInputs, forum: str = DEFAULT_FORUM):
    row = day_span(inputs, forum).first()
    return row["first_day"], row["last_day"]


# -- reach and concentration ----------------------------------------------------------

def mention_reach(tokens: DataFrame) -> DataFrame:
    """Per symbol and day: occurrences, distinct posts and distinct non-null authors.

    Three aggregation levels (post, author, symbol-day) replace distinct counts, and
    each level combines map-side.  A post has one author after de-duplication.
    """
    per_post = tokens.groupBy("symbol", "run_date", "post_id", "author").agg(
        F.count(F.lit(1)).alias("n"))
    per_author = per_post.groupBy("symbol", "run_date", "author").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("posts"))
    return per_author.groupBy("symbol", "run_date").agg(
        F.sum("n").cast("long").alias("mention_count"),
        F.sum("posts").cast("long").alias("posts"),
        F.count("author").cast("long").alias("authors"))


def author_concentration(tokens: DataFrame) -> DataFrame:
    """Per symbol: total mentions and the share of its single most active author.

    The top author ignores null and ``[deleted]``; ties go to the smallest name.
    """
    per_author = tokens.groupBy("symbol", "author").agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("author").isNotNull() & (F.col("author") != F.lit("[deleted]"))
    best = F.min(F.when(valid, F.struct((-F.col("n")).alias("neg_n"), F.col("author"))))
    per_symbol = per_author.groupBy("symbol").agg(
        F.sum("n").cast("long").alias("mention_count"), best.alias("best"))
    top = F.coalesce(-F.col("best.neg_n"), F.lit(0)).cast("long")
    return per_symbol.select(
        "symbol", "mention_count", F.col("best.author").alias("top_author"),
        top.alias("top_mentions"), (top / F.col("mention_count")).alias("top_share"))


# -- daily shape ----------------------------------------------------------------------

def mention_share(counts: DataFrame) -> DataFrame:
    """Each symbol's share of the day's listed mentions."""
    day_total = F.sum("mention_count").over(Window.partitionBy("run_date")).cast("long")
    return counts.select("symbol", "run_date", F.col("mention_count").cast("long"),
                         day_total.alias("day_total")).withColumn(
        "share", F.col("mention_count") / F.col("day_total"))


def daily_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned symbols of each day (ties by symbol)."""
    order = Window.partitionBy("run_date").orderBy(F.col("mention_count").desc(),
                                                   F.col("symbol"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("run_date", F.col("rank").cast("int"), "symbol",
                    F.col("mention_count").cast("long")))


def _spread_forward(counts: DataFrame, first_offset: int, last_offset: int) -> DataFrame:
    """Each count copied to the days ``first_offset..last_offset`` after it, as ``day``."""
    offsets = F.sequence(F.lit(first_offset), F.lit(last_offset))
    days = F.transform(offsets, lambda o: F.date_add(F.col("run_date"), o))
    return counts.select("symbol", "mention_count", F.explode(days).alias("day"))


def rolling_mentions(counts: DataFrame, last_day, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` totals per symbol and day, up to ``last_day``.

    Each nonzero count is spread to the days whose window holds it, then summed;
    zero days cost nothing, so no gap-filled grid is built.
    """
    spread = _spread_forward(counts, 0, window_days - 1).where(F.col("day") <= F.lit(last_day))
    return (spread.groupBy("symbol", F.col("day").alias("run_date"))
            .agg(F.sum("mention_count").cast("long").alias("rolling_count"))
            .where(F.col("rolling_count") > 0))


def mention_spikes(counts: DataFrame, first_day, ratio: float = 3.0, min_count: int = 10,
                   window_days: int = 7) -> DataFrame:
    """Symbol-days at or above ``min_count`` and ``ratio`` times their trailing mean.

    The trailing mean covers the ``window_days`` days before the day, missing days as
    zero, and is defined from ``first_day + window_days`` on.
    """
    trailing = (_spread_forward(counts, 1, window_days)
                .groupBy("symbol", F.col("day").alias("run_date"))
                .agg((F.sum("mention_count") / F.lit(float(window_days))).alias("trailing_mean")))
    start = F.date_add(F.lit(first_day), window_days)
    busy = counts.where((F.col("mention_count") >= min_count) & (F.col("run_date") >= start))
    joined = busy.join(trailing, ["symbol", "run_date"], "left").select(
        "symbol", "run_date", F.col("mention_count").cast("long"),
        F.coalesce(F.col("trailing_mean"), F.lit(0.0)).alias("trailing_mean"))
    return joined.where(F.col("mention_count") >= F.lit(ratio) * F.col("trailing_mean"))


def gap_filled(counts: DataFrame, first_day, last_day) -> DataFrame:
    """Every day from ``first_day`` to ``last_day`` for each symbol with mentions.

    Each symbol row generates its own days (no cross join); the counts are then
    left-joined on symbol and day, missing days becoming zero.
    """
    symbols = counts.select("symbol").distinct()
    grid = symbols.select("symbol", F.explode(
        F.sequence(F.lit(first_day), F.lit(last_day))).alias("run_date"))
    return grid.join(counts, ["symbol", "run_date"], "left").select(
        "symbol", "run_date",
        F.coalesce(F.col("mention_count"), F.lit(0)).cast("long").alias("mention_count"))


def trend_fit(counts: DataFrame, first_day, last_day) -> DataFrame:
    """Least-squares line per symbol over the zero-filled daily series.

    t is whole days since ``first_day``.  The zero days add nothing to the sums of
    y, t*y and y*y, and the sums over t are closed forms, so only nonzero days are
    read.  r2 is null when the series is constant.
    """
    n = float((last_day - first_day).days + 1)
    sum_t = n * (n - 1) / 2.0
    sum_tt = (n - 1) * n * (2 * n - 1) / 6.0
    t = F.datediff(F.col("run_date"), F.lit(first_day)).cast("double")
    y = F.col("mention_count").cast("double")
    sums = counts.groupBy("symbol").agg(F.sum(y).alias("sy"), F.sum(t * y).alias("sty"),
                                        F.sum(y * y).alias("syy"))
    sxx = F.lit(n * sum_tt - sum_t * sum_t)
    sxy = F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")
    syy = F.lit(n) * F.col("syy") - F.col("sy") * F.col("sy")
    slope = F.when(sxx != 0, sxy / sxx)
    intercept = (F.col("sy") - F.coalesce(slope, F.lit(0.0)) * F.lit(sum_t)) / F.lit(n)
    r2 = F.when((syy > 0) & (sxx != 0), (sxy * sxy) / (sxx * syy))
    return sums.select("symbol", slope.alias("slope"), intercept.alias("intercept"),
                       r2.alias("r2"))


def new_symbols(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Symbols with mentions that the stored history has never seen."""
    known = history.select("symbol").distinct()
    fresh = counts.join(known, "symbol", "left_anti")
    first = F.min(F.struct("run_date", "mention_count"))
    return fresh.groupBy("symbol").agg(first.alias("first"),
                                       F.sum("mention_count").cast("long").alias("total")) \
        .select("symbol", F.col("first.run_date").alias("first_date"),
                F.col("first.mention_count").cast("long").alias("first_count"), "total")


def exchange_rollup(rows: DataFrame) -> DataFrame:
    """Mentions per exchange and day, per exchange, and in total (one rollup)."""
    rolled = rows.rollup("exchange", "run_date").agg(
        F.sum("mention_count").cast("long").alias("mention_count"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "exchange_date").when(F.col("gid") == 1, "exchange")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "exchange", "run_date", "mention_count")


def hourly_profile(posts: DataFrame, tokens: DataFrame, tz: str = DASHBOARD_TZ) -> DataFrame:
    """Posts and listed mentions per local hour of day (daylight saving applied)."""
    post_hours = posts.groupBy(local_hour(F.col("created_utc"), tz).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("posts"))
    token_hours = tokens.groupBy(local_hour(F.col("created_utc"), tz).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("mention_count"))
    return post_hours.join(token_hours, "hour", "left").select(
        "hour", "posts", F.coalesce(F.col("mention_count"), F.lit(0)).cast("long")
        .alias("mention_count"))


def co_mentions(tokens: DataFrame) -> DataFrame:
    """Unordered pairs of distinct symbols named in the same post, with post counts.

    A post's symbol set is bounded by the title length, so its pairs are too; the
    pair counts then combine map-side.  ``tokens`` arrives partitioned by post id
    from the de-duplication, so grouping by post adds no shuffle.
    """
    sets = tokens.groupBy("post_id").agg(F.array_sort(F.collect_set("symbol")).alias("s"))
    sets = sets.where(F.size("s") >= 2)
    n = F.size("s")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice("s", i + 1, n),
                              lambda b: F.struct(F.element_at("s", i).alias("symbol_a"),
                                                 b.alias("symbol_b")))))
    exploded = sets.select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.symbol_a").alias("symbol_a"),
                            F.col("p.symbol_b").alias("symbol_b")).agg(
        F.count(F.lit(1)).cast("long").alias("posts"))


def unlisted_tokens(inputs: MentionInputs, forum: str = DEFAULT_FORUM) -> DataFrame:
    """Capital tokens that match no listed symbol: occurrences and distinct posts."""
    tokens = M.post_tokens(forum_posts(inputs, forum), inputs.pattern, keep=("post_id",))
    listed = M.listed_symbols(inputs.assets).withColumnRenamed("symbol", "token")
    unlisted = tokens.join(listed, "token", "left_anti")
    per_post = unlisted.groupBy("token", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("token").agg(F.sum("n").cast("long").alias("occurrences"),
                                         F.count(F.lit(1)).cast("long").alias("posts"))


def inactive_mentions(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Total mentions of symbols without any active, tradable listing."""
    live = active_tradable_symbols(assets)
    totals = counts.groupBy("symbol").agg(F.sum("mention_count").cast("long")
                                          .alias("mention_count"))
    return totals.join(live, "symbol", "left_anti")


def approx_distinct_authors(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null authors per symbol."""
    return tokens.groupBy("symbol").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("authors_estimate"))


def heavy_hitters(counts: DataFrame, support: float = 0.01) -> DataFrame:
    """Symbols holding at least ``support`` of all listed mentions, with counts.

    The symbol set is bounded by the asset listing, so per-symbol totals after a
    map-side partial count are already bounded memory; they are exact, which is
    within any error bound.
    """
    totals = counts.groupBy("symbol").agg(F.sum("mention_count").alias("n"))
    grand = totals.agg(F.sum("n")).first()[0] or 0
    return (totals.where(F.col("n") >= F.lit(support * grand))
            .select("symbol", F.col("n").cast("double").alias("count_estimate")))


def daily_quantiles(counts: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per day: number of mentioned symbols and approximate median and 90th percentile."""
    q = F.percentile_approx("mention_count", [0.5, 0.9], accuracy)
    return counts.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("long").alias("symbols"), q.alias("q")).select(
        "run_date", "symbols", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"))


def forecast_next_day(series: DataFrame, last_day, window_days: int = 28) -> DataFrame:
    """Next-day forecast per symbol from a zero-filled daily series.

    A least-squares line over the trailing ``window_days`` days, evaluated one day
    ahead and floored at zero, next to the trailing seven-day mean as a baseline.
    """
    first = last_day - _dt.timedelta(days=window_days - 1)
    recent = series.where((F.col("run_date") >= F.lit(first)) & (F.col("mention_count") > 0))
    fit = trend_fit(recent, first, last_day)
    week = (series.where(F.col("run_date") > F.lit(last_day - _dt.timedelta(days=7)))
            .groupBy("symbol").agg((F.sum("mention_count") / F.lit(7.0)).alias("mean_7d")))
    symbols = series.select("symbol").distinct()
    ahead = float(window_days)
    pred = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.lit(ahead))
    return (symbols.join(fit, "symbol", "left").join(week, "symbol", "left")
            .select("symbol", F.lit(last_day + _dt.timedelta(days=1)).alias("forecast_date"),
                    F.coalesce(pred, F.lit(0.0)).alias("forecast"),
                    F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
                    F.coalesce(F.col("mean_7d"), F.lit(0.0)).alias("mean_7d")))


# -- entry points -----------------------------------------------------------------------

def run_mention_reach(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    return mention_reach(listed_tokens(inputs, keep=("post_id", "author", "run_date")))


def run_author_concentration(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    return author_concentration(listed_tokens(inputs, keep=("author",)))


def run_forum_mentions(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    tokens = listed_tokens(inputs, forum=None, keep=("subreddit", "run_date"))
    return M.daily_counts(tokens, keys=("subreddit", "symbol", "run_date")).select(
        "subreddit", "symbol", "run_date", F.col("mention_count").cast("long"))


def run_mention_share(spark, tables_dir):
    return mention_share(calendar_counts(_load(spark, tables_dir)))


def run_daily_top10(spark, tables_dir):
    return daily_top(calendar_counts(_load(spark, tables_dir)), 10)


def run_rolling_7day_mentions(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    _, last = _span_values(inputs)
    if last is None:
        return spark.createDataFrame([], "symbol string, run_date date, rolling_count bigint")
    return rolling_mentions(calendar_counts(inputs), last, 7)


def run_mention_spikes(spark, tables_dir, ratio=3.0, min_count=10):
    inputs = _load(spark, tables_dir)
    first, _ = _span_values(inputs)
    if first is None:
        return spark.createDataFrame(
            [], "symbol string, run_date date, mention_count bigint, trailing_mean double")
    return mention_spikes(calendar_counts(inputs), first, ratio, min_count)


def _gap_filled(inputs):
    first, last = _span_values(inputs)
    counts = calendar_counts(inputs)
    if first is None:
        return counts.select("symbol", "run_date", "mention_count").where(F.lit(False)), None, None
    return gap_filled(counts, first, last), first, last


def run_gap_filled_series(spark, tables_dir):
    return _gap_filled(_load(spark, tables_dir))[0]


def run_mention_trend_fit(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    first, last = _span_values(inputs)
    counts = calendar_counts(inputs)
    if first is None:
        return spark.createDataFrame(
            [], "symbol string, slope double, intercept double, r2 double")
    return trend_fit(counts, first, last)


def run_new_symbols(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    return new_symbols(calendar_counts(inputs), tables.read_mention_history(spark, tables_dir))


def run_exchange_rollup(spark, tables_dir):
    return exchange_rollup(mention_rows(_load(spark, tables_dir)))


def run_hourly_profile(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    posts = forum_posts(inputs, fields=())
    tokens = listed_tokens(inputs, keep=("created_utc",))
    return hourly_profile(posts, tokens)


def run_co_mentions(spark, tables_dir):
    return co_mentions(listed_tokens(_load(spark, tables_dir), keep=("post_id",)))


def run_co_mention_components(spark, tables_dir, min_posts=3):
    checkpoint_root(spark)
    pairs = co_mentions(listed_tokens(_load(spark, tables_dir), keep=("post_id",)))
    edges = pairs.where(F.col("posts") >= min_posts).select(
        F.col("symbol_a").alias("src"), F.col("symbol_b").alias("dst"))
    comps = graph.connected_components(edges)
    return comps.select(F.col("node").alias("symbol"), "component")


def run_co_mention_rank(spark, tables_dir):
    checkpoint_root(spark)
    pairs = co_mentions(listed_tokens(_load(spark, tables_dir), keep=("post_id",)))
    edges = pairs.select(F.col("symbol_a").alias("src"), F.col("symbol_b").alias("dst"),
                         F.col("posts").cast("double").alias("weight"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                                          "weight"))
    ranks = graph.weighted_pagerank(both)
    return ranks.select(F.col("node").alias("symbol"), "rank")


def run_unlisted_tokens(spark, tables_dir):
    return unlisted_tokens(_load(spark, tables_dir))


def run_inactive_mentions(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    return inactive_mentions(calendar_counts(inputs), inputs.assets)


def run_approx_distinct_authors(spark, tables_dir):
    inputs = _load(spark, tables_dir)
    return approx_distinct_authors(listed_tokens(inputs, keep=("author",)))


def run_approx_heavy_hitters(spark, tables_dir):
    return heavy_hitters(calendar_counts(_load(spark, tables_dir)))


def run_approx_daily_quantiles(spark, tables_dir):
    return daily_quantiles(calendar_counts(_load(spark, tables_dir)))


def run_posts_leaderboard(spark, tables_dir, start=reports.DEFAULT_START):
    rows = mention_rows(_load(spark, tables_dir))
    rows = rows.where(F.col("run_date") >= F.lit(start))
    return reports.rank_totals(reports.mention_totals(rows))


def run_mention_forecast(spark, tables_dir):
    """Forecast from the stored history joined to the new posts' counts.

    The history is de-duplicated (repeated appends) and reduced to one count per
    symbol and day; days covered by the new posts take the fresh counts.
    """
    inputs = _load(spark, tables_dir)
    first, last = _span_values(inputs)
    fresh = calendar_counts(inputs)
    stored = (reports.normalize_history(tables.read_mention_history(spark, tables_dir))
              .groupBy("symbol", "run_date").agg(F.max("mention_count").alias("mention_count")))
    if first is not None:
        stored = stored.where(F.col("run_date") < F.lit(first))
    series = stored.unionByName(fresh.select("symbol", "run_date", "mention_count"))
    last_day = last or series.agg(F.max("run_date")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], "symbol string, forecast_date date, forecast double, "
                                         "slope double, mean_7d double")
    return forecast_next_day(series, last_day)
