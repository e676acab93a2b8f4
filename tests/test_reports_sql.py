"""Reports and listing queries against their reference SQL, run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tickerlens.plans import catalog, reports

TABLES = ["posts", "assets", "common_words", "stop_words", "lexicon", "mention_history",
          "news_pages"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_leaderboard_page_search_and_sort(spark, tables_dir):
    board = reports.leaderboard(reports._history(spark, tables_dir))
    rows = board.collect()
    page = reports.leaderboard_page(board, search="NAS  inc", sort="symbol",
                                    descending=False, offset=1, n=3).collect()
    match = [r for r in rows if all(any(w.lower() in str(f or "").lower()
                                        for f in (r.symbol, r.name, r.exchange,
                                                  r.submission_count))
                                    for w in ["NAS", "inc"])]
    match.sort(key=lambda r: (r.symbol, r.position))
    assert [(r.position, r.page_row) for r in page] == \
        [(r.position, i + 2) for i, r in enumerate(match[1:4])]
