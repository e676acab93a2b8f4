"""Listing and removal-word tables derived from the asset listing and word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.mentions import removal_words

LISTING_COLUMNS = ["symbol", "asset_id", "name", "exchange", "status", "tradable"]


def listing_dimension(assets: DataFrame) -> DataFrame:
    """One row per symbol, so enrichment cannot fan out.

    Preference among a symbol's rows: active status, then tradable, then a name that
    is neither null nor blank, then the smallest ``asset_id``.  The chosen row's
    columns are copied unaltered.  ``min`` over a struct whose leading fields are
    "is worse" flags picks it in one partial-aggregated pass.
    """
    blank_name = F.col("name").isNull() | F.regexp_like(F.col("name"), F.lit(r"^(?U)\s*$"))
    choice = F.struct(
        (F.col("status") != F.lit("active")).alias("not_active"),
        (~F.coalesce(F.col("tradable"), F.lit(False))).alias("not_tradable"),
        blank_name.alias("blank_name"),
        "asset_id", "name", "exchange", "status", "tradable")
    best = assets.groupBy("symbol").agg(F.min(choice).alias("best"))
    return best.select("symbol", *[F.col(f"best.{c}").alias(c) for c in LISTING_COLUMNS[1:]])


def duplicate_listings(assets: DataFrame) -> DataFrame:
    """Symbols listed more than once, with their distinct names and exchanges."""
    grouped = assets.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("exchange")).alias("exchanges"))
    return grouped.where(F.col("listings") >= 2).select(
        "symbol", F.col("listings").cast("long"), "names", "exchanges")


def removal_word_symbols(assets: DataFrame, common_words: DataFrame,
                         stop_words: DataFrame) -> DataFrame:
    """Listed symbols that equal a removal word and so are never counted alone."""
    words = removal_words(common_words, stop_words).withColumnRenamed("word", "symbol")
    symbols = assets.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return symbols.join(words, "symbol").select("symbol", "in_common", "in_stop")


def active_tradable_symbols(assets: DataFrame) -> DataFrame:
    """Symbols with at least one active and tradable listing."""
    return (assets.where((F.col("status") == "active") & F.col("tradable"))
            .select("symbol").distinct())
