"""Results do not depend on the session time zone of the caller."""

from __future__ import annotations

import pytest

from tickerlens.plans import analytics, news_jobs, reports


QUERIES = [analytics.run_mention_share, analytics.run_hourly_profile, reports.run_leaderboard,
           reports.run_history_audit, reports.run_mention_series,
           news_jobs.run_page_fetch_status, news_jobs.run_headline_extraction]


def _rows(df):
    # Collected timestamps are instants shown in the process's zone, so rows compare
    # directly across session zones.
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_session_zone(spark, sf001, query):
    utc = _rows(query(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _rows(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
