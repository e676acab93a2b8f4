"""Mention counting: titles to listed tokens to daily counts to enriched rows.

The plan for a daily count is: scan posts, keep each post's latest copy (one
shuffle on ``post_id``), filter forum and days, extract tokens with JVM regexes,
explode, semi-join the broadcast listed symbols, count per symbol and day with a
map-side partial count (so a ticker in a third of all titles costs one row per
task before the shuffle), then left-join the broadcast listing for name and
exchange.  The join comes after the count, so it touches one row per symbol-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import candidate_tokens, normalize_word, removal_pattern



def removal_words(common_words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per normalised removal word, with the lists that hold it.

    Lines are trimmed of spaces and tabs and upper-cased; blank lines are dropped.
    """
    def norm(df: DataFrame, flag: str) -> DataFrame:
        return (df.select(normalize_word(F.col("value")).alias("word"))
                .where(F.col("word") != "")
                .select("word", F.lit(True).alias(flag)))

    both = norm(common_words, "in_common").unionByName(
        norm(stop_words, "in_stop"), allowMissingColumns=True)
    return both.groupBy("word").agg(
        F.coalesce(F.max("in_common"), F.lit(False)).alias("in_common"),
        F.coalesce(F.max("in_stop"), F.lit(False)).alias("in_stop"))


def removal_regex(common_words: DataFrame, stop_words: DataFrame) -> str | None:
    """The removal pattern built from the distinct words of both lists."""
    lines = common_words.select("value").unionByName(stop_words.select("value"))
    words = lines.select(normalize_word(F.col("value")).alias("word")).where(F.col("word") != "")
    return removal_pattern(r.word for r in words.distinct().collect())


def listed_symbols(assets: DataFrame) -> DataFrame:
    """Distinct listed symbols, compared exactly, whatever the listing status."""
    return assets.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def post_tokens(posts: DataFrame, pattern: str | None,
                keep: tuple[str, ...] = ("post_id", "created_utc", "run_date")) -> DataFrame:
    """Explode each post's candidate tokens, one row per occurrence, as ``token``."""
    return (posts.select(*keep, F.explode(candidate_tokens(F.col("title"), pattern))
                         .alias("token")))


def keep_listed(tokens: DataFrame, assets: DataFrame) -> DataFrame:
    """Tokens equal to a listed symbol, renamed ``symbol`` (broadcast semi join)."""
    # A semi join needs no distinct build side, so Spark broadcasts the small listing as it is.
    listed = assets.select(F.col("symbol").alias("token")).where(F.col("token").isNotNull())
    return tokens.join(listed, "token", "left_semi").withColumnRenamed("token", "symbol")


def daily_counts(listed: DataFrame, keys: tuple[str, ...] = ("symbol", "run_date")) -> DataFrame:
    """Occurrences per key; every token counts, repeats within a title included."""
    return listed.groupBy(*keys).agg(F.count(F.lit(1)).alias("mention_count"))


def enrich(counts: DataFrame, assets: DataFrame, one_row_per_symbol: bool = False) -> DataFrame:
    """Left join name and exchange; a symbol with two listings yields two rows.

    With ``one_row_per_symbol`` the listing is first reduced to its preferred row per
    symbol (see :func:`tickerlens.operators.listings.listing_dimension`), so counts
    cannot fan out.
    """
    if one_row_per_symbol:
        # Imported here: the listings module builds on this one.
        from tickerlens.operators.listings import listing_dimension
        assets = listing_dimension(assets)
    listing = assets.select("symbol", "name", "exchange").where(F.col("symbol").isNotNull())
    return (counts.join(listing, "symbol", "left")
            .select("symbol", F.col("mention_count").cast("long").alias("mention_count"),
                    "run_date", "name", "exchange"))


def combine_batches(*counts: DataFrame) -> DataFrame:
    """Union of several count tables with the same columns (duplicates kept)."""
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
