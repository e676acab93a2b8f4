"""Mention counting over a stream of landed posts.

Posts arrive as files in landing order (by ``retrieved_utc``) and are read with
``readStream`` and a declared schema.  A post can land several times, with another title or
forum, and long after it was written.  So counts have to be corrected, not only added to:

* the daily and the sliding counts keep the latest copy of every post, by day.  Each batch
  replaces the copies that it brings newer ones of and counts only the days anew that this
  touches;
* the touched days are recorded under the batch before anything changes, so a batch that is
  replayed after a stop counts the same days again;
* the watermarked variant keeps only open days in streaming state.  It finalises each day once
  the event-time watermark passes it, and drops posts that arrive later than allowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens import schemas
from tickerlens.functions.dates import utc_date_from_epoch, utc_date_of
from tickerlens.functions.text import candidate_tokens
from tickerlens.operators import mentions as M
from tickerlens.operators import posts as P
from tickerlens.session import written
from tickerlens.sources import tables
from tickerlens.sources.stores import LatestPosts, clear_partitions, path_exists

DEFAULT_FORUM = "wallstreetbets"


def read_post_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed post files as a stream, oldest landing first, declared schema."""
    return (spark.readStream.schema(schemas.POSTS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def _static_inputs(spark: SparkSession, tables_dir: str):
    common = tables.read_common_words(spark, tables_dir)
    stop = tables.read_stop_words(spark, tables_dir)
    assets = tables.read_assets(spark, tables_dir)
    listed = M.listed_symbols(assets).withColumnRenamed("symbol", "token")
    return M.removal_regex(common, stop), listed


def stream_tokens(posts: DataFrame, pattern: str | None, listed: DataFrame,
                  forum: str | None = DEFAULT_FORUM) -> DataFrame:
    """Listed-token occurrences of a post stream: ``post_id, created_at, run_date, symbol``."""
    rows = posts if forum is None else posts.where(F.col("subreddit") == F.lit(forum))
    tokens = rows.select(
        "post_id", F.timestamp_seconds("created_utc").alias("created_at"),
        utc_date_from_epoch(F.col("created_utc")).alias("run_date"),
        F.explode(candidate_tokens(F.col("title"), pattern)).alias("token"))
    return tokens.join(listed, "token", "left_semi").withColumnRenamed("token", "symbol")


#: Copies of posts as the stream keeps them, partitioned by their UTC day.
KEPT_POSTS = T.StructType([f for f in schemas.POSTS.fields if f.name in (
    "post_id", "retrieved_utc", "created_utc", "subreddit", "title")] + [T.StructField("run_date", T.DateType())])


def _recount_sink(spark: SparkSession, out_path: str, counts: Callable[[DataFrame], DataFrame], schema: T.StructType):
    """Keep the latest copies and the ``counts`` of the days they lie on.

    ``counts`` turns posts into rows of ``schema``, which has the posts' ``run_date``.
    """
    posts = LatestPosts(spark, f"{out_path}_posts", KEPT_POSTS, "run_date")
    touched_path = f"{out_path}_touched"

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = P.with_post_date(P.latest_copies(batch, ["created_utc", "subreddit", "title"]))
        found, days = posts.changes(landed)
        if path_exists(spark, touched_path):
            before = spark.read.schema("day date, batch_id long").parquet(touched_path)
            days |= {r.day for r in before.where(F.col("batch_id") == batch_id).collect()}
        if not days:
            return
        (spark.createDataFrame([(day, batch_id) for day in days], "day date, batch_id long").coalesce(1)
         .write.mode("append").parquet(touched_path))
        posts.apply(found, days)
        rows = written(counts(posts.read().where(F.col("run_date").isin(list(days)))), "recounted_days")
        clear_partitions(spark, out_path, schema, "run_date",
                         days - {r.run_date for r in rows.select("run_date").distinct().collect()})
        (rows.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(out_path))

    return write


def _run(posts: DataFrame, sink, checkpoint: str) -> None:
    """Process all landed files that the checkpoint does not know yet."""
    (posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
     .trigger(availableNow=True).start().awaitTermination())


DAILY = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("mention_count", T.LongType()),
                      T.StructField("run_date", T.DateType())])

#: Counts of a window, by the day of the posts in it.
SLIDING = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                        *DAILY.fields])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _append_by_batch_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def daily_mention_counts(spark: SparkSession, landing_dir: str, tables_dir: str,
                         out_path: str, checkpoint: str, forum: str = DEFAULT_FORUM,
                         files_per_batch: int = 1) -> DataFrame:
    """Keep per-symbol daily counts current over the post stream; run until the
    landed files are consumed, then return the result table."""
    pattern, listed = _static_inputs(spark, tables_dir)

    def counts(posts: DataFrame) -> DataFrame:
        return M.daily_counts(stream_tokens(posts, pattern, listed, forum)).select(*DAILY.names)

    _run(read_post_stream(spark, landing_dir, files_per_batch), _recount_sink(spark, out_path, counts, DAILY), checkpoint)
    return _stored(spark, out_path, DAILY).select("symbol", "run_date", "mention_count")


def watermarked_daily_counts(spark: SparkSession, landing_dir: str, tables_dir: str,
                             out_path: str, checkpoint: str, lateness: str = "2 days",
                             forum: str = DEFAULT_FORUM, files_per_batch: int = 1) -> DataFrame:
    """Daily counts finalised by an event-time watermark.

    A day is emitted once, when the watermark (latest creation time seen minus
    ``lateness``) passes its end; posts created before the watermark when they land
    are dropped.  State stays bounded by the open days.
    """
    pattern, listed = _static_inputs(spark, tables_dir)
    posts = (read_post_stream(spark, landing_dir, files_per_batch)
             .withColumn("created_at", F.timestamp_seconds("created_utc"))
             .withWatermark("created_at", lateness)
             .dropDuplicatesWithinWatermark(["post_id"]))
    rows = posts if forum is None else posts.where(F.col("subreddit") == F.lit(forum))
    tokens = rows.select("created_at", F.explode(candidate_tokens(F.col("title"), pattern))
                         .alias("token")).join(listed, "token", "left_semi")
    counts = (tokens.groupBy(F.window("created_at", "1 day").alias("day"),
                             F.col("token").alias("symbol"))
              .agg(F.count(F.lit(1)).alias("mention_count"))
              .select("symbol", utc_date_of(F.col("day.start")).alias("run_date"),
                      "mention_count"))
    query = (counts.writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_append_by_batch_sink(out_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_path).select(
        "symbol", "run_date", F.col("mention_count").cast("long"))


def sliding_mention_counts(spark: SparkSession, landing_dir: str, tables_dir: str,
                           out_path: str, checkpoint: str, width: str = "1 hour",
                           slide: str = "15 minutes", forum: str = DEFAULT_FORUM,
                           files_per_batch: int = 1) -> DataFrame:
    """Per-symbol mentions in sliding windows of post creation time.

    Windows are ``[s, s + width)`` for every ``s`` a multiple of ``slide`` since the
    epoch; a token counts in every window holding its post's creation time.
    """
    pattern, listed = _static_inputs(spark, tables_dir)

    def counts(posts: DataFrame) -> DataFrame:
        tokens = stream_tokens(posts, pattern, listed, forum)
        return (tokens.groupBy(F.window("created_at", width, slide).alias("w"), "symbol", "run_date")
                .agg(F.count(F.lit(1)).alias("mention_count"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "symbol", "mention_count", "run_date"))

    _run(read_post_stream(spark, landing_dir, files_per_batch), _recount_sink(spark, out_path, counts, SLIDING),
         checkpoint)
    # A window around midnight has posts of two days.
    return (_stored(spark, out_path, SLIDING).groupBy("window_start", "window_end", "symbol")
            .agg(F.sum("mention_count").alias("mention_count")))
