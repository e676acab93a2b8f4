"""The daily mention job and the ways its rows reach the mention store.

``calendar_counts`` is the shared core: landed posts to per-symbol counts per UTC
day.  ``mention_job_calendar`` enriches them with the listing and writes the store;
``mention_job_legacy`` labels days the way the historical job did; the store
functions append, merge by whole days, or backfill day by day with restart.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.functions.dates import as_date, bucket_label, epoch_of_day, utc_date_of
from tickerlens.operators import mentions as M
from tickerlens.operators import posts as P
from tickerlens.session import work_path, written
from tickerlens.sources import tables
from tickerlens.sources.stores import DoneDays, MentionStore, legacy_layout

DEFAULT_FORUM = "wallstreetbets"

#: Post columns ticker counting needs: the day, the forum and the title.
TOKEN_FIELDS = ("created_utc", "subreddit", "title")


@dataclass
class MentionInputs:
    """Everything ticker counting reads: posts, listing, removal regex.

    ``raw_posts`` are landed dumps, de-duplicated on use (one shuffle on
    ``post_id``).  With ``clean=True`` they are the clean post table written by the
    ingest job, already one row per post and partitioned by ``post_date``: a run over a
    day range then reads only those partitions and needs no de-duplication, so a
    daily run costs one day of posts rather than the whole history.
    """

    raw_posts: DataFrame
    assets: DataFrame
    pattern: str | None
    clean: bool = False

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "MentionInputs":
        common = tables.read_common_words(spark, tables_dir)
        stop = tables.read_stop_words(spark, tables_dir)
        return cls(raw_posts=tables.read_posts(spark, tables_dir),
                   assets=tables.read_assets(spark, tables_dir),
                   pattern=M.removal_regex(common, stop))

    @classmethod
    def from_clean_posts(cls, spark: SparkSession, clean_path: str,
                         tables_dir: str) -> "MentionInputs":
        """Inputs over the clean post table (see ``run_posts_ingest``)."""
        inputs = cls.load(spark, tables_dir)
        inputs.raw_posts = spark.read.schema(schemas.CLEAN_POSTS).parquet(clean_path)
        inputs.clean = True
        return inputs

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str,
             clean_posts_path: str | None = None) -> "MentionInputs":
        """Posts from the clean table where a path is given, else from the landed dumps."""
        if clean_posts_path:
            return cls.from_clean_posts(spark, clean_posts_path, tables_dir)
        return cls.load(spark, tables_dir)

    def posts(self, fields=TOKEN_FIELDS) -> DataFrame:
        """Latest copy of every post, carrying only ``fields`` through the shuffle."""
        fields = list(dict.fromkeys(fields))
        if self.clean:
            return self.raw_posts.select("post_id", *fields)
        return P.latest_copies(self.raw_posts, fields)


def forum_posts(inputs: MentionInputs, forum: str | None = DEFAULT_FORUM,
                start=None, end=None, fields=TOKEN_FIELDS, tz: str = "UTC") -> DataFrame:
    """Latest copies of a forum's posts with their day (UTC unless ``tz``), within
    ``[start, end)``."""
    raw = inputs.raw_posts
    if inputs.clean and tz == "UTC" and (start is not None or end is not None):
        # Partition pruning on the clean table's day folders.
        inputs = MentionInputs(P.in_date_range(raw, start, end, column="post_date"),
                               inputs.assets, inputs.pattern, clean=True)
    posts = inputs.posts(("created_utc", "subreddit", *fields))
    return P.in_date_range(P.with_post_date(P.in_forum(posts, forum), tz=tz), start, end)


def listed_tokens(inputs: MentionInputs, forum: str | None = DEFAULT_FORUM,
                  start=None, end=None,
                  keep: tuple[str, ...] = ("post_id", "created_utc", "run_date"),
                  tz: str = "UTC") -> DataFrame:
    """One row per listed-token occurrence, with the named post columns."""
    extra = tuple(k for k in keep if k in P.POST_FIELDS)
    posts = forum_posts(inputs, forum, start, end, TOKEN_FIELDS + extra, tz)
    tokens = M.post_tokens(posts, inputs.pattern, keep)
    return M.keep_listed(tokens, inputs.assets)


def calendar_counts(inputs: MentionInputs, forum: str | None = DEFAULT_FORUM,
                    start=None, end=None, tz: str = "UTC") -> DataFrame:
    """c(symbol, run_date): listed-token occurrences per symbol and day (UTC by default)."""
    return M.daily_counts(listed_tokens(inputs, forum, start, end, keep=("run_date",), tz=tz))


def mention_rows(inputs: MentionInputs, forum: str | None = DEFAULT_FORUM,
                 start=None, end=None, tz: str = "UTC",
                 one_row_per_symbol: bool = False) -> DataFrame:
    """Enriched daily rows: one per symbol, day and listing of the symbol."""
    return M.enrich(calendar_counts(inputs, forum, start, end, tz), inputs.assets,
                    one_row_per_symbol)


def _range(start, end):
    return (None if start is None else as_date(start), None if end is None else as_date(end))


def run_mention_job_calendar(spark: SparkSession, tables_dir: str,
                             forum: str = DEFAULT_FORUM, start=None, end=None,
                             store_path: str | None = None,
                             clean_posts_path: str | None = None) -> DataFrame:
    """Daily job: count a forum's mentions per UTC day and write them to the store.

    Only the days computed are replaced in the store (dynamic partition overwrite).
    With ``clean_posts_path`` the posts come from the clean post table, so only the
    range's day partitions are read.  Returns the rows as stored for ``[start, end)``.
    """
    return store_counts(spark, MentionInputs.open(spark, tables_dir, clean_posts_path), forum, start, end, store_path)


def store_counts(spark: SparkSession, inputs: MentionInputs, forum: str = DEFAULT_FORUM, start=None, end=None,
                 store_path: str | None = None) -> DataFrame:
    """Write the daily counts of ``[start, end)`` to the store and return them as stored.

    Without a range all days that the posts cover are replaced.
    """
    start, end = _range(start, end)
    store = MentionStore(spark, store_path or work_path(spark, "mention_store"))
    # Days that have lost all their mentions are emptied, too.
    days = _days(*_default_range(inputs, start, end, forum)) if store.exists() else ()
    store.replace_days(mention_rows(inputs, forum, start, end), days)
    return P.in_date_range(store.read(), start, end)


# -- historical day labels ------------------------------------------------------------

def legacy_labels(posts: DataFrame) -> DataFrame:
    """Label posts with the historical job's shifted day buckets.

    The historical job read the feed newest first, closed a bucket whenever the day
    changed and labelled it with the older day plus one.  As a rule over days D:
    the newest post (by ``created_utc, post_id``) of day d gets d + 1 when D has a
    later day; every other post gets p + 1 for p the latest earlier day in D, and is
    dropped when there is none.  The rule only needs a small table of days, built
    with one aggregate and a window over days, then joined back to the posts.
    """
    days = (posts.groupBy("run_date")
            .agg(F.max(F.struct("created_utc", "post_id")).alias("newest")))
    order = Window.orderBy("run_date")
    days = days.select("run_date", F.col("newest.created_utc").alias("newest_utc"),
                       F.col("newest.post_id").alias("newest_id"),
                       F.lag("run_date").over(order).alias("prev_day"),
                       F.lead("run_date").over(order).alias("next_day"))
    joined = posts.join(written(days, "post_days"), "run_date")
    is_newest = ((F.col("created_utc") == F.col("newest_utc"))
                 & (F.col("post_id") == F.col("newest_id")))
    label = (F.when(is_newest & F.col("next_day").isNotNull(), bucket_label(F.col("run_date")))
             .otherwise(bucket_label(F.col("prev_day"))))
    return (joined.withColumn("label", label).where(F.col("label").isNotNull())
            .drop("newest_utc", "newest_id", "prev_day", "next_day"))


def legacy_mention_rows(inputs: MentionInputs, start_epoch: int = 0,
                        forum: str = DEFAULT_FORUM) -> DataFrame:
    """Enriched counts under the historical day labels, over posts created at or
    after ``start_epoch`` (no upper bound)."""
    posts = P.with_post_date(P.created_since(P.in_forum(inputs.posts(), forum), start_epoch))
    labelled = legacy_labels(posts).select("post_id", "title",
                                           F.col("label").alias("run_date"))
    tokens = M.keep_listed(M.post_tokens(labelled, inputs.pattern, keep=("run_date",)),
                           inputs.assets)
    return M.enrich(M.daily_counts(tokens), inputs.assets)


def mention_pipeline(inputs: MentionInputs, mode: str = "calendar",
                     forum: str = DEFAULT_FORUM, start=None, end=None, start_epoch: int = 0,
                     tz: str = "UTC", one_row_per_symbol: bool = False) -> DataFrame:
    """Posts to enriched daily counts as one lazy plan.

    ``mode='calendar'`` counts by calendar day in ``tz`` over ``[start, end)``;
    ``mode='legacy'`` reproduces the historical shifted day labels over posts created
    at or after ``start_epoch``.
    """
    if mode == "legacy":
        return legacy_mention_rows(inputs, start_epoch, forum)
    if mode != "calendar":
        raise ValueError(f"unknown mode {mode!r}; use 'calendar' or 'legacy'")
    start, end = _range(start, end)
    return mention_rows(inputs, forum, start, end, tz, one_row_per_symbol)


def run_mention_job_legacy(spark: SparkSession, tables_dir: str, start_epoch: int = 0,
                           forum: str = DEFAULT_FORUM) -> DataFrame:
    """The historical bucketing over posts created at or after ``start_epoch``."""
    return legacy_mention_rows(MentionInputs.load(spark, tables_dir), start_epoch, forum)


# -- store maintenance --------------------------------------------------------------

def history_as_mentions(history: DataFrame) -> DataFrame:
    """Stored history rows in the current layout: the day as its UTC date."""
    return history.select("symbol", "mention_count",
                          utc_date_of(F.col("run_date")).alias("run_date"),
                          "name", "exchange")


def seed_store(spark: SparkSession, tables_dir: str, store_path: str) -> MentionStore:
    """Copy the landed mention history into a new store in the current layout.

    A store whose first write has finished already holds the history and is left as it is.
    One that was stopped before is written again, day by day over what it left.
    """
    store = MentionStore(spark, store_path)
    if not store.complete():
        store.write_day(history_as_mentions(tables.read_mention_history(spark, tables_dir)))
    return store


def post_day_span(inputs: MentionInputs, forum: str = DEFAULT_FORUM):
    """First and last UTC day of the forum's posts (``None`` when there are none)."""
    row = (forum_posts(inputs, forum, fields=())
           .agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
           .first())
    return row["first"], row["last"]


def _days(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days)]


def run_mention_history_append(spark: SparkSession, tables_dir: str, start=None, end=None,
                               repeat: int = 1, store_path: str | None = None) -> DataFrame:
    """Append a run's rows to the stored history ``repeat`` times (never rewriting)."""
    start, end = _range(start, end)
    store = seed_store(spark, tables_dir, store_path or work_path(spark, "mention_store"))
    rows = mention_rows(MentionInputs.load(spark, tables_dir), DEFAULT_FORUM, start, end)
    staged = work_path(spark, "mention_run")
    rows.write.parquet(staged)
    for _ in range(repeat):
        store.append(spark.read.schema(schemas.MENTIONS).parquet(staged))
    return store.read()


def upsert_range(spark: SparkSession, store: MentionStore, inputs: MentionInputs,
                 start: _dt.date, end: _dt.date) -> None:
    """Replace the store's days in ``[start, end)`` with freshly computed rows."""
    rows = mention_rows(inputs, DEFAULT_FORUM, start, end)
    store.replace_days(rows, _days(start, end))


def run_mention_history_upsert(spark: SparkSession, tables_dir: str, start=None, end=None,
                               store_path: str | None = None,
                               clean_posts_path: str | None = None) -> DataFrame:
    """Merge a run into the stored history by replacing whole days of ``[start, end)``.

    Without a range, the range runs from the first to the last day of the posts.
    """
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    start, end = _default_range(inputs, start, end)
    store = seed_store(spark, tables_dir, store_path or work_path(spark, "mention_store"))
    upsert_range(spark, store, inputs, start, end)
    return store.read()


def _default_range(inputs: MentionInputs, start, end, forum: str = DEFAULT_FORUM):
    start, end = _range(start, end)
    if start is None or end is None:
        first, last = post_day_span(inputs, forum)
        start = start or first or _dt.date(1970, 1, 1)
        end = end or ((last + _dt.timedelta(days=1)) if last else start)
    return start, end


def backfill(spark: SparkSession, inputs: MentionInputs, store: MentionStore,
             done: DoneDays, start: _dt.date, end: _dt.date,
             max_days: int | None = None) -> list[_dt.date]:
    """Fill the store day by day over ``[start, end)``, skipping recorded days.

    The counts of all missing days are computed in one pass and written to the
    work folder (cutting the lineage back to the posts); each day is then written
    with a dynamic partition overwrite and recorded as done.  A stop between the
    write and the record only makes the restart write that day again, which
    replaces it, so no day is ever doubled or left partial.  ``max_days`` bounds
    the days handled by this call.  Returns the days written.
    """
    recorded = done.days()
    todo = [d for d in _days(start, end) if d not in recorded]
    if max_days is not None:
        todo = todo[:max_days]
    if not todo:
        return []
    staged_path = work_path(spark, "backfill_rows")
    (mention_rows(inputs, DEFAULT_FORUM, todo[0], todo[-1] + _dt.timedelta(days=1))
     .where(F.col("run_date").isin(todo))
     .write.partitionBy("run_date").parquet(staged_path))
    staged = spark.read.schema(schemas.MENTIONS).parquet(staged_path)
    with_rows = {r.run_date for r in staged.select("run_date").distinct().collect()}
    for day in todo:
        if day in with_rows:
            store.write_day(staged.where(F.col("run_date") == F.lit(day)), by_day=False)
        else:
            store.clear_days([day])
        done.mark(day)
    return todo


def run_mention_backfill_restart(spark: SparkSession, tables_dir: str, start=None, end=None,
                                 store_path: str | None = None) -> DataFrame:
    """Backfill an empty store over ``[start, end)`` (default: every day of the posts)."""
    inputs = MentionInputs.load(spark, tables_dir)
    start, end = _default_range(inputs, start, end)
    path = store_path or work_path(spark, "mention_store")
    store = MentionStore(spark, path)
    backfill(spark, inputs, store, DoneDays(spark, path.rstrip("/") + "_done_days"), start, end)
    return store.read()


def run_legacy_layout_export(spark: SparkSession, tables_dir: str,
                             forum: str = DEFAULT_FORUM, start=None, end=None,
                             out_path: str | None = None) -> DataFrame:
    """Write the day's enriched counts in the historical stored layout and read it back."""
    start, end = _range(start, end)
    rows = legacy_layout(mention_rows(MentionInputs.load(spark, tables_dir), forum, start, end))
    path = out_path or work_path(spark, "mentions_legacy_layout")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_fetch_window_posts(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1,
                           forum: str = DEFAULT_FORUM) -> DataFrame:
    """The posts a daily run fetches: one forum, created since midnight UTC of
    ``as_of - days``, with no upper bound.  Without ``as_of`` every post is kept."""
    posts = P.in_forum(P.latest_copies(tables.read_posts(spark, tables_dir)), forum)
    if as_of is not None:
        posts = P.created_since(posts, epoch_of_day(as_date(as_of) - _dt.timedelta(days=days)))
    return posts.select("post_id", "created_utc", "subreddit", "author", "title", "url")


#: Every post of the forum, latest copy (no as-of date: no lower bound).
FETCH_WINDOW_POSTS_SQL = """
SELECT post_id, created_utc, subreddit, author, title, url FROM posts
QUALIFY ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY retrieved_utc DESC) = 1
  AND subreddit = 'wallstreetbets'
"""
