"""Lexicon validation and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.sources import tables

VALENCE_TOLERANCE = 0.05
SPREAD_TOLERANCE = 0.0001
RATINGS_PER_ENTRY = 10
RATING_RANGE = (-4, 4)


def lexicon_problems(lexicon: DataFrame) -> DataFrame:
    """Entries whose ratings, valence or spread are inconsistent: ``token, problems``.

    ``ratings``: not exactly ten ratings each within -4..4.  ``valence``: more than
    0.05 from the ratings' mean.  ``spread``: more than 0.0001 from their population
    standard deviation.  The last two are checked only when there are ratings.
    """
    r = F.col("ratings")
    lo, hi = RATING_RANGE
    in_range = F.forall(r, lambda x: x.isNotNull() & x.between(lo, hi))
    bad_ratings = r.isNull() | (F.size(r) != RATINGS_PER_ENTRY) | ~in_range
    values = F.filter(r, lambda x: x.isNotNull())
    n = F.size(values).cast("double")
    mean = F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / n
    has = r.isNotNull() & (F.size(values) > 0)
    sq = F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x) / n
    std = F.sqrt(F.greatest(sq - mean * mean, F.lit(0.0)))
    bad_valence = has & (F.abs(F.col("valence") - mean) > VALENCE_TOLERANCE)
    bad_spread = has & (F.abs(F.col("spread") - std) > SPREAD_TOLERANCE)
    problems = F.filter(F.array(
        F.when(bad_ratings, F.lit("ratings")),
        F.when(F.coalesce(bad_valence, F.lit(True)), F.lit("valence")),
        F.when(F.coalesce(bad_spread, F.lit(True)) & has, F.lit("spread"))),
        lambda p: p.isNotNull())
    return (lexicon.select("token", problems.alias("problems"))
            .where(F.size("problems") > 0))


def require_valid(lexicon: DataFrame) -> DataFrame:
    """Fail the load if any entry is inconsistent; otherwise return the lexicon."""
    # A few offending entries are enough for the error message.
    bad = lexicon_problems(lexicon).take(20)
    if bad:
        listed = ", ".join(f"{b.token}: {'/'.join(b.problems)}" for b in bad)
        raise ValueError(f"lexicon has inconsistent entries: {listed}")
    return lexicon


def lexicon_matches(rows: DataFrame, lexicon: DataFrame,
                    keys: tuple[str, ...] = ("ticker", "row_idx")) -> DataFrame:
    """Per headline row: words the lexicon knows and their summed valence.

    A whitespace-separated piece matches on its lower-case form, or else on that
    form stripped of leading and trailing characters that are not letters or digits.
    """
    pieces = rows.select(*keys, F.explode_outer(
        F.filter(F.split(F.col("headline"), r"(?U)\s+"), lambda p: p != "")).alias("piece"))
    lower = F.lower(F.col("piece"))
    stripped = F.regexp_replace(lower, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    lex = lexicon.select("token", "valence")
    exact = lex.select(F.col("token").alias("lw"), F.col("valence").alias("v_exact"))
    loose = lex.select(F.col("token").alias("sw"), F.col("valence").alias("v_loose"))
    looked = (pieces.withColumn("lw", lower).withColumn("sw", stripped)
              .join(exact, "lw", "left").join(loose, "sw", "left"))
    v = F.coalesce(F.col("v_exact"), F.col("v_loose"))
    return looked.groupBy(*keys).agg(
        F.count(v).cast("int").alias("matches"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("valence_sum"))


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lexicon; an entry that disagrees with its own ratings fails the load."""
    return require_valid(tables.read_lexicon(spark, tables_dir))
