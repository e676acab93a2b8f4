"""Scoring headlines with the lexicon-and-rules method.

Identical headlines are scored once: the distinct texts are split into words
(exploded with their position), joined to the lexicon on the lower-cased
word, regrouped per text in word order, and scored with the rule expressions of
:mod:`tickerlens.functions.sentiment`.  Scores then join back to headline rows on
the text, which cannot fan out because each text has one score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import sentiment as S


def lexicon_valences(lexicon: DataFrame) -> DataFrame:
    """``lw, v``: the lexicon keyed by its token (tokens are lower case)."""
    return lexicon.select(F.col("token").alias("lw"), F.col("valence").alias("v"))


_RULE_COLUMNS: dict = {}


def _rule_columns(spark, column: str):
    """The valence and polarity expressions over ``ws``, ``caps`` and ``column``.

    They are large expression trees, so they are built once per Spark application
    and reused by every scoring plan.
    """
    key = (spark.sparkContext.applicationId, column)
    if key not in _RULE_COLUMNS:
        cap_diff = (F.col("caps") > 0) & (F.col("caps") < F.size("ws"))
        _RULE_COLUMNS[key] = (
            S.word_valences(F.col("ws"), cap_diff).alias("vals"),
            S.contrast(F.col("vals"), F.col("ws")).alias("vals"),
            S.polarity(F.col("vals"), F.col(column)).alias("p"))
    return _RULE_COLUMNS[key]


def score_texts(texts: DataFrame, lexicon: DataFrame, column: str = "headline") -> DataFrame:
    """Polarity of every distinct value of ``column``: ``column, neg, neu, pos, compound``."""
    # Repeats go before the shuffle as far as they share a task, so a common headline is no burden.
    distinct = texts.select(column).where(F.col(column).isNotNull()).distinct()
    tokens = distinct.select(column, F.posexplode(S.words(F.col(column))).alias("pos", "w"))
    tokens = tokens.withColumn("lw", F.lower("w")).withColumn("up", S.is_all_caps(F.col("w")))
    tokens = tokens.join(lexicon_valences(lexicon), "lw", "left")
    grouped = tokens.groupBy(column).agg(
        F.sort_array(F.collect_list(F.struct("pos", "w", "lw", "v", "up"))).alias("ws"))
    with_caps = grouped.withColumn(
        "caps", F.aggregate("ws", F.lit(0), lambda a, x: a + x["up"].cast("int")))
    valences, contrasted, scores = _rule_columns(texts.sparkSession, column)
    valued = with_caps.select(column, "ws", valences)
    scored = valued.select(column, contrasted).select(column, scores)
    empty = F.struct(F.lit(0.0).alias("neg"), F.lit(0.0).alias("neu"),
                     F.lit(0.0).alias("pos"), F.lit(0.0).alias("compound"))
    return (distinct.join(scored, column, "left")
            .select(column, F.coalesce(F.col("p"), empty).alias("p"))
            .select(column, "p.neg", "p.neu", "p.pos", "p.compound"))


def attach_compound(rows: DataFrame, scores: DataFrame, column: str = "headline") -> DataFrame:
    """Headline rows with their compound score (the other parts are dropped)."""
    return rows.join(scores.select(column, "compound"), column, "left")


def daily_sentiment(scored: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean compound per ticker and dated day (and per ``within`` columns);
    every headline row counts."""
    return (scored.where(F.col("news_date").isNotNull())
            .groupBy(*within, "ticker", "news_date")
            .agg(F.avg("compound").alias("compound"),
                 F.count(F.lit(1)).cast("long").alias("headlines")))
