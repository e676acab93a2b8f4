"""Declared-schema readers for the landed input tables.

Each reader takes the folder that holds the tables (``<name>.parquet`` each) and
returns a lazy DataFrame; filters and projections applied later reach the Parquet
scan, so only needed columns and row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.session import table_path


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Landed records in Parquet or JSON lines, read with a declared schema."""
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forum submissions as landed from dumps (copies and re-fetches included)."""
    return _read(spark, tables_dir, "posts", schemas.POSTS)


def read_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker's asset listing: one row per listing, a symbol may repeat."""
    return _read(spark, tables_dir, "assets", schemas.ASSETS)


def read_common_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the hand-kept common-word file."""
    return _read(spark, tables_dir, "common_words", schemas.WORDS)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English stop words."""
    return _read(spark, tables_dir, "stop_words", schemas.WORDS)


def read_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment lexicon: token, mean valence, spread and raw ratings."""
    return _read(spark, tables_dir, "lexicon", schemas.LEXICON)


def read_news_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed quote pages, one row per fetch."""
    return _read(spark, tables_dir, "news_pages", schemas.NEWS_PAGES)


def read_mention_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts stored by earlier runs, with the day as a midnight timestamp."""
    return _read(spark, tables_dir, "mention_history", schemas.MENTION_HISTORY)


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A plain text word file, one word per line, as a ``value`` column."""
    return spark.read.text(path)


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Spark ML's English stop-word list as a ``value`` column.

    The list is fixed and small, so it is built from the driver-side list.
    """
    from pyspark.ml.feature import StopWordsRemover
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(w,) for w in words], schemas.WORDS)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Quote pages landed as one HTML file each, in the landed-pages layout.

    The file name (without extension) is the page key, the file's modification time
    the fetch time, and a landed file counts as a successful fetch (status 200).
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("html"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))
    return files.select(F.regexp_replace("file_name", r"\.[^.]*$", "").alias("page_key"),
                        F.lit(200).alias("status"), "fetched_at", "html")
