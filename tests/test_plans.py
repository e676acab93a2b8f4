"""Physical plan shape: broadcast dimensions, pushed filters, pruned scans, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tickerlens.plans import analytics, mention_jobs, reports, sentiment_jobs
from tickerlens.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


@pytest.fixture(scope="module")
def calendar_plan(spark, sf001):
    rows = mention_jobs.mention_rows(mention_jobs.MentionInputs.load(spark, sf001))
    return _plan(rows)


def test_dimensions_are_broadcast(calendar_plan):
    assert "BroadcastHashJoin" in calendar_plan
    assert "SortMergeJoin" not in calendar_plan


def test_no_python_in_mention_or_sentiment_plans(spark, sf001, calendar_plan):
    scored = sentiment_jobs.run_headline_scores(spark, sf001)
    for plan in (calendar_plan, _plan(scored)):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_posts_scan_reads_only_needed_columns(spark, sf001):
    board = analytics.run_posts_leaderboard(spark, sf001)
    plan = _plan(board)
    scan = [line for line in plan.splitlines() if "posts.parquet" in line][0]
    assert "url" not in scan.split("ReadSchema:")[1]


def test_start_date_reaches_the_scan(spark, sf001):
    plan = _plan(reports.leaderboard(tables.read_mention_history(spark, sf001)))
    assert "PushedFilters: [IsNotNull(run_date), GreaterThanOrEqual(run_date" in plan


def test_counting_combines_map_side(calendar_plan):
    assert "partial_count" in calendar_plan
