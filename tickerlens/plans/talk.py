"""What is said about tickers: typical words, companies called by name, headlines that name them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.text import candidate_tokens
from tickerlens.operators import mentions as M
from tickerlens.operators import news as N
from tickerlens.plans.mention_jobs import MentionInputs, forum_posts
from tickerlens.session import written
from tickerlens.sources import tables

#: Letters and decimal digits of any script.
NAME_WORD = r"[\p{L}\p{Nd}]+"

#: A shorter start of a company's name says too little.
MIN_NAME_CHARS = 5

#: Fewest posts that make a word typical, and fewest letters of a word.
MIN_POSTS, MIN_LETTERS = 3, 3


def _removal_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.removal_words(tables.read_common_words(spark, tables_dir),
                           tables.read_stop_words(spark, tables_dir)).select("word")


# -- typical words ----------------------------------------------------------------------

def title_words(title: Column) -> Column:
    """The distinct words of a title: runs of letters, lower-cased."""
    runs = F.filter(F.regexp_extract_all(title, F.lit(r"\p{L}+"), F.lit(0)), lambda run: F.length(run) >= MIN_LETTERS)
    return F.array_distinct(F.transform(runs, lambda run: F.lower(run)))


def talk_words(posts: DataFrame, inputs: MentionInputs, removal: DataFrame, top: int = 10) -> DataFrame:
    """The words most typical of the posts that name a symbol, against all ``posts``.

    A word's score is the number of posts with word and symbol, times the logarithm of how much
    more often the word stands in the symbol's posts than in all.  Removal words and symbols
    are no words here.
    """
    rows = written(posts.select(title_words(F.col("title")).alias("words"), F.array_distinct(
        candidate_tokens(F.col("title"), inputs.pattern)).alias("tokens")), "title-words")
    total = rows.count()
    named = M.keep_listed(rows.select("words", F.explode("tokens").alias("token")), inputs.assets)
    by_symbol = named.groupBy("symbol").agg(F.count(F.lit(1)).alias("naming"))
    left_out = removal.select("word").union(M.listed_symbols(inputs.assets)).select(F.col("word").alias("upper"))
    by_word = (rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
               .where(F.col("holding") >= MIN_POSTS).join(left_out, F.upper("word") == F.col("upper"), "left_anti"))
    both = (named.select("symbol", F.explode("words").alias("word")).groupBy("symbol", "word")
            .agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= MIN_POSTS))

    def product(a: Column, b: Column) -> Column:
        # Counts of a long history multiply beyond 64 bits.
        return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")

    seen, expected = product(F.col("posts"), F.lit(total)), product(F.col("naming"), F.col("holding"))
    scored = (both.join(by_symbol, "symbol").join(by_word, "word").where(seen > expected)
              .withColumn("score", F.col("posts") * F.ln(seen.cast("double") / expected.cast("double"))))
    order = Window.partitionBy("symbol").orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("symbol", "rank", "word", "posts", "score"))


def run_ticker_talk_words(spark: SparkSession, tables_dir: str, clean_posts_path: str | None = None) -> DataFrame:
    """Why is a ticker talked about?  Its ten most typical title words."""
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    return talk_words(forum_posts(inputs), inputs, _removal_words(spark, tables_dir))


# -- companies called by name -------------------------------------------------------------

def name_words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased, in their order."""
    return F.transform(F.regexp_extract_all(text, F.lit(NAME_WORD), F.lit(0)), lambda word: F.lower(word))


def short_names(assets: DataFrame, removal: DataFrame) -> DataFrame:
    """``symbol, length, short``: the fewest leading words that tell a company's name from all others.

    They have five characters or more and are not a removal word alone.  Names without such a
    start, such as those that two symbols share, are left out.
    """
    names = (assets.where(F.col("symbol").isNotNull()).select("symbol", name_words(F.col("name")).alias("words"))
             .where(F.size("words") > 0).distinct())
    starts = F.transform("words", lambda word, i: F.struct(
        (i + 1).alias("length"), F.array_join(F.slice("words", F.lit(1), i + 1), " ").alias("short")))
    starts = names.select("symbol", "words", F.explode(starts).alias("start")).select("symbol", "words", "start.*")
    own = (starts.groupBy("short").agg(F.min("symbol").alias("least"), F.max("symbol").alias("greatest"))
           .where("least = greatest").select("short"))
    alone = (F.col("length") == 1) & (F.upper("short") == F.col("word"))
    return (starts.where(F.length(F.replace("short", F.lit(" "), F.lit(""))) >= MIN_NAME_CHARS)
            .join(removal, alone, "left_anti").join(own, "short")
            .groupBy("symbol", "words").agg(F.min(F.struct("length", "short")).alias("found"))
            .select("symbol", "found.*").distinct())


def company_name_mentions(posts: DataFrame, inputs: MentionInputs, removal: DataFrame) -> DataFrame:
    """Posts per symbol and day that call the company by name, and how many of them lack the ticker.

    Each title word is looked up among the names' first words; only where one begins are
    as many words compared as such names have.
    """
    names = written(short_names(inputs.assets, removal), "short-names")
    first = names.groupBy(F.substring_index("short", " ", 1).alias("word")).agg(F.collect_set("length").alias("lengths"))
    words = posts.select("post_id", "run_date", "title", name_words(F.col("title")).alias("words"))
    begun = words.select("*", F.posexplode("words").alias("at", "word")).join(first, "word")
    said = begun.select("post_id", "run_date", "title", "words", "at", F.explode("lengths").alias("length")).select(
        "post_id", "run_date", "title", F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ").alias("short"))
    with_ticker = F.array_contains(candidate_tokens(F.col("title"), inputs.pattern), F.col("symbol"))
    each = (said.join(names.select("symbol", "short"), "short").groupBy("post_id", "run_date", "symbol")
            .agg(F.first("title").alias("title"))
            .select("symbol", "run_date", with_ticker.alias("with_ticker")))
    return each.groupBy("symbol", "run_date").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(~F.col("with_ticker")).alias("without_ticker"))


def run_company_name_mentions(spark: SparkSession, tables_dir: str, clean_posts_path: str | None = None) -> DataFrame:
    """Attention that the ticker search misses: companies named by their name."""
    inputs = MentionInputs.open(spark, tables_dir, clean_posts_path)
    return company_name_mentions(forum_posts(inputs), inputs, _removal_words(spark, tables_dir))


# -- tickers in headlines -------------------------------------------------------------------

def headline_tickers(history: DataFrame, inputs: MentionInputs) -> DataFrame:
    """Every listed symbol that a headline names, whichever ticker's page it stood on.

    ``history`` holds the rows of ``headline_history``.  A headline is searched once for all
    pages and times of a day that show it; its set of pages is bounded by the tickers there are.
    """
    texts = history.groupBy("news_date", "headline").agg(
        F.min("first_seen").alias("first_seen"), F.collect_set("ticker").alias("pages"))
    tokens = texts.select("*", F.explode(F.array_distinct(candidate_tokens(F.col("headline"), inputs.pattern)))
                          .alias("token"))
    return M.keep_listed(tokens, inputs.assets).select(
        "symbol", "news_date", "headline", "first_seen", F.size("pages").cast("long").alias("page_tickers"),
        F.array_contains("pages", F.col("symbol")).alias("own_page"))


def run_headline_tickers(spark: SparkSession, tables_dir: str, parsed_path: str | None = None) -> DataFrame:
    """News for tickers without a page of their own; ``parsed_path`` keeps parsed pages across runs."""
    history = N.headline_history(tables.read_news_pages(spark, tables_dir), parsed_path)
    return headline_tickers(history, MentionInputs.load(spark, tables_dir))
