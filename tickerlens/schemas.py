"""Declared schemas of the landed inputs and of the stored outputs.

Every read names its schema, so a changed or corrupt dump fails loudly instead of
being re-inferred, and Parquet scans read only the declared columns.
"""

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_utc", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
])

#: Layout of the clean post table: the landed columns plus creation time and UTC day.
CLEAN_POSTS = T.StructType(POSTS.fields + [
    T.StructField("created_at", T.TimestampType()), T.StructField("post_date", T.DateType())])

ASSETS = T.StructType([
    T.StructField("asset_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tradable", T.BooleanType()),
])

WORDS = T.StructType([T.StructField("value", T.StringType())])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("ratings", T.ArrayType(T.IntegerType())),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_key", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

#: The mention history as stored by earlier runs: the day is a midnight timestamp.
MENTION_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("mention_count", T.LongType()),
    T.StructField("run_date", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

#: The current mention store layout: one row per symbol, day and listing.
MENTIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("mention_count", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

MENTION_COLUMNS = [f.name for f in MENTIONS.fields]

#: The sentiment store: mean compound score per ticker and news day.
SENTIMENT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("news_date", T.DateType()),
    T.StructField("compound", T.DoubleType()),
    T.StructField("headlines", T.LongType()),
])

#: The sentiment of every run, partitioned by the run's day.
SENTIMENT_RUNS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("news_date", T.DateType()),
    T.StructField("headlines", T.LongType()),
    T.StructField("compound", T.DoubleType()),
])

HEADLINES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("news_date", T.DateType()),
    T.StructField("news_time", T.StringType()),
    T.StructField("headline", T.StringType()),
])

#: Pages as parsed, one row each: the records of their news tables.
PARSED_PAGES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("page_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("news_time", T.StringType()),
        T.StructField("headline", T.StringType()),
    ]))),
])
