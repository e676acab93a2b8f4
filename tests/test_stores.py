"""Mention store writes: append, whole-day merge, and restartable backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.plans import mention_jobs as J
from tickerlens.sources.stores import DoneDays, MentionStore

# Made-up store rows on three days.
D1, D2, D3 = dt.date(2021, 7, 22), dt.date(2021, 7, 23), dt.date(2021, 7, 24)


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.MENTIONS)


def _bag(df):
    return sorted(tuple(r) for r in df.select(*schemas.MENTION_COLUMNS).collect())


def test_append_twice_doubles(spark, scratch):
    store = MentionStore(spark, f"{scratch}/store")
    batch = _rows(spark, [("AMC", 3, D1, "AMC Ent", "NYSE"), ("BB", 1, D2, None, "NYSE")])
    store.append(batch)
    store.append(batch)
    assert _bag(store.read()) == sorted(_bag(batch) * 2)


def test_replace_days_is_idempotent_and_clears_empty_days(spark, scratch):
    store = MentionStore(spark, f"{scratch}/store")
    store.append(_rows(spark, [("AMC", 3, D1, "n", "X"), ("AMC", 3, D1, "n", "X"),
                               ("BB", 1, D2, "b", "Y"), ("GME", 7, D3, "g", "Z")]))
    fresh = _rows(spark, [("AMC", 5, D1, "n", "X")])
    for _ in range(2):
        store.replace_days(fresh, [D1, D2])
        assert _bag(store.read()) == [("AMC", 5, D1, "n", "X"), ("GME", 7, D3, "g", "Z")]


def test_backfill_restart_equals_one_run(spark, scratch, sf001):
    inputs = J.MentionInputs.load(spark, sf001)
    start, end = J.post_day_span(inputs)
    end = end + dt.timedelta(days=1)
    expected = _bag(J.mention_rows(inputs, J.DEFAULT_FORUM, start, end))

    store, done = MentionStore(spark, f"{scratch}/store"), DoneDays(spark, f"{scratch}/done")
    written = J.backfill(spark, inputs, store, done, start, end, max_days=3)
    assert len(written) == 3
    # Stopped after writing the fourth day but before recording it: the restart writes
    # that day again, which replaces it rather than doubling it.
    fourth = start + dt.timedelta(days=3)
    store.append(J.mention_rows(inputs, J.DEFAULT_FORUM, fourth, fourth + dt.timedelta(days=1)))
    later = J.backfill(spark, inputs, store, done, start, end)
    assert not set(later) & set(written)
    assert _bag(store.read()) == expected
    assert J.backfill(spark, inputs, store, done, start, end) == []


def test_backfill_skips_recorded_days(spark, scratch, sf001):
    inputs = J.MentionInputs.load(spark, sf001)
    start, _ = J.post_day_span(inputs)
    end = start + dt.timedelta(days=4)
    store, done = MentionStore(spark, f"{scratch}/s"), DoneDays(spark, f"{scratch}/d")
    done.mark(start)
    assert J.backfill(spark, inputs, store, done, start, end) == \
        [start + dt.timedelta(days=i) for i in range(1, 4)]
    assert store.read().where(F.col("run_date") == F.lit(start)).count() == 0


def test_upsert_matches_rule(spark, sf001):
    got = _bag(J.run_mention_history_upsert(spark, sf001))
    inputs = J.MentionInputs.load(spark, sf001)
    first, last = J.post_day_span(inputs)
    history = J.history_as_mentions(
        spark.read.schema(schemas.MENTION_HISTORY).parquet(f"{sf001}/mention_history.parquet"))
    kept = history.where((F.col("run_date") < F.lit(first)) | (F.col("run_date") > F.lit(last)))
    assert got == sorted(_bag(kept) + _bag(J.mention_rows(inputs)))


@pytest.mark.parametrize("repeat", [1, 2])
def test_history_append_repeats(spark, sf001, repeat):
    got = _bag(J.run_mention_history_append(spark, sf001, repeat=repeat))
    history = J.history_as_mentions(
        spark.read.schema(schemas.MENTION_HISTORY).parquet(f"{sf001}/mention_history.parquet"))
    new = _bag(J.mention_rows(J.MentionInputs.load(spark, sf001)))
    assert got == sorted(_bag(history) + new * repeat)


def test_merge_into_the_same_store_twice(spark, sf001, scratch):
    from tickerlens.plans.mention_jobs import run_mention_history_upsert

    path = f"{scratch}/merged"
    rows = lambda: sorted(map(str, run_mention_history_upsert(spark, sf001, "2026-03-02", "2026-03-04", path).collect()))
    assert rows() == rows()


def test_clearing_days(spark, scratch):
    """An empty store has nothing to clear; a day that loses its rows is emptied, others stay."""
    store, day = MentionStore(spark, f"{scratch}/cleared"), dt.date(2026, 3, 2)
    store.clear_days([day])
    rows = spark.createDataFrame([("A", 1, day, "a", "X"), ("B", 2, day + dt.timedelta(1), "b", "X")],
                                 "symbol string, mention_count long, run_date date, name string, exchange string")
    store.append(rows)
    store.replace_days(rows.limit(0), [day, day + dt.timedelta(7)])
    assert [r.symbol for r in store.read().collect()] == ["B"]
