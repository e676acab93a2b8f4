"""Listing and word-list queries: the lookup tables that ticker extraction relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerlens.operators import listings as L
from tickerlens.operators.lexicon import lexicon_problems
from tickerlens.operators import mentions as M
from tickerlens.sources import tables


def run_listed_symbols(spark, tables_dir) -> DataFrame:
    """Distinct listed symbols, whatever the listing's status."""
    return M.listed_symbols(tables.read_assets(spark, tables_dir))


def run_listing_dimension(spark, tables_dir) -> DataFrame:
    """One preferred listing row per symbol."""
    return L.listing_dimension(tables.read_assets(spark, tables_dir))


def run_duplicate_listings(spark, tables_dir) -> DataFrame:
    """Symbols with two or more listings."""
    return L.duplicate_listings(tables.read_assets(spark, tables_dir))


def run_removal_words_load(spark, tables_dir) -> DataFrame:
    """The combined removal-word table with the list each word came from."""
    return M.removal_words(tables.read_common_words(spark, tables_dir),
                           tables.read_stop_words(spark, tables_dir))


def run_removal_word_symbols(spark, tables_dir) -> DataFrame:
    """Listed symbols that are removal words."""
    return L.removal_word_symbols(tables.read_assets(spark, tables_dir),
                                  tables.read_common_words(spark, tables_dir),
                                  tables.read_stop_words(spark, tables_dir))


def run_lexicon_check(spark, tables_dir) -> DataFrame:
    """Lexicon entries whose valence or spread disagrees with their raw ratings."""
    return lexicon_problems(tables.read_lexicon(spark, tables_dir))



# -- reference SQL (DuckDB) over tables registered as views ---------------------------

#: Distinct listed symbols.
LISTED_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM assets WHERE symbol IS NOT NULL"

#: The preferred listing row per symbol.
LISTING_DIMENSION_SQL = """
SELECT symbol, asset_id, name, exchange, status, tradable FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY symbol
    ORDER BY status <> 'active', NOT tradable,
             (name IS NULL OR regexp_matches(name, '^\\s*$')), asset_id) AS rn
  FROM assets) t
WHERE rn = 1
"""

#: Symbols listed more than once.
DUPLICATE_LISTINGS_SQL = """
SELECT symbol, CAST(COUNT(*) AS BIGINT) AS listings,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
       list_sort(list_distinct(list(exchange) FILTER (WHERE exchange IS NOT NULL))) AS exchanges
FROM assets GROUP BY symbol HAVING COUNT(*) >= 2
"""

#: Normalised removal words with the lists holding them.
REMOVAL_WORDS_SQL = """
WITH w AS (
  SELECT upper(trim(value, ' ' || chr(9))) AS word, true AS c, false AS s FROM common_words
  UNION ALL
  SELECT upper(trim(value, ' ' || chr(9))) AS word, false AS c, true AS s FROM stop_words)
SELECT word, bool_or(c) AS in_common, bool_or(s) AS in_stop FROM w
WHERE word <> '' GROUP BY word
"""

#: Listed symbols that are removal words.
REMOVAL_WORD_SYMBOLS_SQL = f"""
SELECT DISTINCT a.symbol, w.in_common, w.in_stop
FROM assets a JOIN ({REMOVAL_WORDS_SQL}) w ON a.symbol = w.word
"""

#: Inconsistent lexicon entries.
LEXICON_CHECK_SQL = """
WITH s AS (
  SELECT token, valence, spread, ratings,
         list_avg(ratings) AS m,
         sqrt(list_avg(list_transform(ratings, lambda x: x * x)) - list_avg(ratings) ^ 2) AS sd,
         ratings IS NULL OR len(ratings) <> 10
           OR NOT list_bool_and(list_transform(ratings, lambda x: x IS NOT NULL AND x BETWEEN -4 AND 4))
           AS bad_ratings
  FROM lexicon)
SELECT token, list_filter([CASE WHEN bad_ratings THEN 'ratings' END,
                           CASE WHEN len(ratings) > 0 AND abs(valence - m) > 0.05 THEN 'valence' END,
                           CASE WHEN len(ratings) > 0 AND abs(spread - sd) > 0.0001 THEN 'spread' END],
                          lambda p: p IS NOT NULL) AS problems
FROM s
WHERE bad_ratings OR (len(ratings) > 0 AND (abs(valence - m) > 0.05 OR abs(spread - sd) > 0.0001))
"""
