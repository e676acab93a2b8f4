"""Post-level steps: one row per post, forum and time filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.dates import local_date_from_epoch

POST_FIELDS = ["created_utc", "subreddit", "author", "title", "url"]


def latest_copies(posts: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per ``post_id``: the copy with the greatest ``retrieved_utc``.

    Copies sharing ``post_id`` and ``retrieved_utc`` are identical, so the maximum of
    ``struct(retrieved_utc, ...)`` picks one copy deterministically.  The aggregate
    combines map-side, so re-fetched posts shrink before the shuffle on ``post_id``.
    Only the named ``fields`` travel through the shuffle.
    """
    keep = [f for f in (fields or POST_FIELDS) if f != "retrieved_utc"]
    latest = F.max(F.struct("retrieved_utc", *keep)).alias("_latest")
    return (posts.groupBy("post_id").agg(latest)
            .select("post_id", "_latest.retrieved_utc",
                    *[F.col(f"_latest.{f}").alias(f) for f in keep]))


def in_forum(posts: DataFrame, forum: str | None) -> DataFrame:
    """Posts of one forum (exact name); ``None`` keeps every forum."""
    return posts if forum is None else posts.where(F.col("subreddit") == F.lit(forum))


def created_since(posts: DataFrame, start_epoch: int) -> DataFrame:
    """Posts created at or after an epoch-seconds bound, with no upper bound."""
    return posts.where(F.col("created_utc") >= F.lit(start_epoch))


def with_post_date(posts: DataFrame, name: str = "run_date", tz: str = "UTC") -> DataFrame:
    """Add the calendar day of ``created_utc`` in a time zone (UTC by default)."""
    return posts.withColumn(name, local_date_from_epoch(F.col("created_utc"), tz))


def in_date_range(posts: DataFrame, start=None, end=None, column: str = "run_date") -> DataFrame:
    """Keep rows whose day lies in ``[start, end)``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return posts.where(cond)


def project_posts(posts: DataFrame) -> DataFrame:
    """The post fields the jobs use: id, link, author, title, forum and creation time."""
    return posts.select("post_id", "url", "author", "title", "subreddit", "created_utc")
