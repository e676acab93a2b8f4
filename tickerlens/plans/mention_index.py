"""Which posts are behind a count?  An index from each symbol and day to the posts that name it.

The index is stored in shelves, folders that each hold a share of the symbols, and sorted by
symbol within them.  Looking a symbol up opens one shelf and, by the files' own statistics,
only the parts of it that can hold the symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.binding import let
from tickerlens.functions.text import candidate_tokens
from tickerlens.operators import mentions as M
from tickerlens.plans.mention_jobs import DEFAULT_FORUM, TOKEN_FIELDS, MentionInputs, forum_posts
from tickerlens.session import work_path

#: Folders of the index.  A stored index must be read with the number it was written with.
SHELVES = 64

COLUMNS = ["symbol", "post_id", "run_date", "mention_count", "author", "title", "url"]


def _shelf(symbol: Column) -> Column:
    return F.pmod(F.crc32(symbol.cast("binary")), F.lit(SHELVES)).cast("int")


def mention_posts(inputs: MentionInputs, forum: str | None = DEFAULT_FORUM, start=None, end=None) -> DataFrame:
    """One row per listed symbol and post that names it, with the symbol's tokens in the title.

    Tokens are counted within their title, so no post is shuffled after its copies were compared.
    """
    posts = forum_posts(inputs, forum, start, end, fields=(*TOKEN_FIELDS, "author", "url"))
    named = let(candidate_tokens(F.col("title"), inputs.pattern), lambda tokens: F.transform(
        F.array_distinct(tokens), lambda token: F.struct(
            token.alias("token"), F.size(F.filter(tokens, lambda other: other == token)).alias("n"))))
    rows = posts.select("post_id", "run_date", "author", "title", "url", F.explode(named).alias("named"))
    tokens = rows.select("*", F.col("named.token").alias("token"), F.col("named.n").cast("long").alias("mention_count"))
    return M.keep_listed(tokens, inputs.assets).select(*COLUMNS)


def write_index(rows: DataFrame, path: str) -> None:
    """Store the rows of :func:`mention_posts`; a symbol with very many posts gets several files."""
    (rows.withColumn("shelf", _shelf(F.col("symbol"))).hint("rebalance", "shelf")
     .sortWithinPartitions("shelf", "symbol").write.partitionBy("shelf").parquet(path))


def posts_naming(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """The posts that name one symbol, without reading the whole index."""
    found = (F.col("shelf") == _shelf(F.lit(symbol))) & (F.col("symbol") == symbol)
    return spark.read.parquet(path).where(found).select(*COLUMNS)


def run_mention_posts(spark: SparkSession, tables_dir: str, index_path: str | None = None,
                      clean_posts_path: str | None = None) -> DataFrame:
    """Write the index of a forum's posts and return it whole."""
    path = index_path or work_path(spark, "mention-posts")
    write_index(mention_posts(MentionInputs.open(spark, tables_dir, clean_posts_path)), path)
    return spark.read.parquet(path).select(*COLUMNS)
