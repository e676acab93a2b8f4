"""Raw files, compaction, stopped first writes, and tables published together."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickerlens import schemas
from tickerlens.plans import dashboard, mention_jobs, raw_files
from tickerlens.plans.mention_jobs import MentionInputs
from tickerlens.sources import tables
from tickerlens.sources.stores import Editions, MentionStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_raw_files(spark, scratch):
    """Made-up records, some deliberately damaged: cut short, of a wrong type, or no record at all."""
    post = {"post_id": 1, "created_utc": 90000, "retrieved_utc": 90001, "subreddit": "wallstreetbets",
            "title": 'AMC "to the" \\ moon 🚀 é', "author": None}
    good = [post, {**post, "post_id": 2, "title": "AMC GME"}, {**post, "post_id": 3, "url": None, "title": "GME  "}]
    lines = [json.dumps(good[0], ensure_ascii=False), json.dumps(good[1]), "", json.dumps(good[2]),
             json.dumps({**post, "post_id": 4})[:-1], json.dumps({**post, "post_id": 5})[:40],
             json.dumps({**post, "post_id": 6, "created_utc": "soon"}), "null", "AMC"]
    files = {"posts": lines, "assets": [json.dumps({"symbol": s, "name": n}) for s, n in [("AMC", "A"), ("GME", None)]],
             "common_words": ["", " ", "the\t"], "stop_words": ["moon"]}
    for name, content in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(content) + "\n")
    for _ in range(2):
        got = raw_files.mention_job_raw_files(spark, scratch, store_path=f"{scratch}/store",
                                              quarantine_path=f"{scratch}/damaged")
        day = dt.date(1970, 1, 2)
        assert _rows(got) == [("AMC", 2, day, "A", None), ("GME", 2, day, None, None)]
        damaged = spark.read.parquet(f"{scratch}/damaged").select("table", "line").collect()
        assert sorted(map(tuple, damaged)) == sorted(("posts", line) for line in lines[4:])


def _stored(n: int, day: int):
    return [("A", n, dt.date(2026, 1, day), None, "NYSE"), ("B", n, dt.date(2026, 1, day), "", "NYSE")]


def test_compaction(spark, scratch):
    store = MentionStore(spark, f"{scratch}/store")
    assert store.compact() == []
    for rows in (_stored(1, 1) + _stored(1, 2), _stored(1, 1), _stored(2, 1) + _stored(1, 3)):
        store.append(spark.createDataFrame(rows, schemas.MENTIONS))
    before = _rows(store.read())
    assert store.files() == {dt.date(2026, 1, 1): 3, dt.date(2026, 1, 2): 1, dt.date(2026, 1, 3): 1}
    assert store.compact() == [dt.date(2026, 1, 1)]
    assert set(store.files().values()) == {1} and _rows(store.read()) == before
    assert store.compact() == [] and _rows(store.read()) == before


def test_stopped_compaction_loses_no_row(spark, scratch):
    store = MentionStore(spark, f"{scratch}/store")
    for _ in range(2):
        store.append(spark.createDataFrame(_stored(1, 1) + _stored(1, 2), schemas.MENTIONS))
    before = _rows(store.read())
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    store.stage(days)
    assert _rows(store.read()) == before
    # As if the stop came after one day's old files had gone.
    store._replace(spark.createDataFrame(_stored(9, 1)[:1], schemas.MENTIONS))
    assert _rows(store.read()) == before
    store.append(spark.createDataFrame(_stored(5, 2), schemas.MENTIONS))
    assert _rows(store.read()) == sorted(before + _stored(5, 2), key=repr)
    assert store.compact() == [dt.date(2026, 1, 2)]
    assert _rows(store.read()) == sorted(before + _stored(5, 2), key=repr)


def test_stopped_first_write_is_repeated(spark, sf001, scratch):
    """Half of the history is there, without the marker of a finished write."""
    history = mention_jobs.history_as_mentions(tables.read_mention_history(spark, sf001))
    (history.where("day(run_date) % 2 = 0").write.partitionBy("run_date")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/store"))
    store = mention_jobs.seed_store(spark, sf001, f"{scratch}/store")
    assert _rows(store.read()) == _rows(history)
    store.append(spark.createDataFrame(_stored(1, 1), schemas.MENTIONS))
    assert mention_jobs.seed_store(spark, sf001, f"{scratch}/store").read().count() == history.count() + 2


def test_days_without_mentions_any_more_are_emptied(spark, scratch):
    """A made-up post that no longer names a ticker, without a date range; older days stay."""
    assets = spark.createDataFrame([("1", "AMC", None, "NYSE", "us_equity", "active", True)], schemas.ASSETS)
    store = MentionStore(spark, f"{scratch}/store")
    for title, days in (("AMC", [2, 3]), ("nothing", [3])):
        posts = [(1, 90000, 90001, "wallstreetbets", "a", title, None), (2, 180000, 180001, "wallstreetbets", "a", "AMC", None)]
        inputs = MentionInputs(spark.createDataFrame(posts, schemas.POSTS), assets, None)
        mention_jobs.store_counts(spark, inputs, store_path=store.path)
        assert sorted(r.run_date.day for r in store.read().collect() if r.run_date.year == 1970) == days
        store.append(spark.createDataFrame(_stored(1, 1), schemas.MENTIONS))
    assert store.read().count() == 5


def test_dashboard_summary(spark, sf001, scratch):
    rows = {(r.symbol, r.name, r.exchange): r for r in
            dashboard.run_dashboard_publish(spark, sf001, path=f"{scratch}/board").collect()}
    editions = Editions(spark, f"{scratch}/board")
    mentions = [r for r in editions.read("mentions").collect() if r.run_date >= dt.date(2021, 7, 23)]
    news: dict = {}
    for r in editions.read("sentiment").collect():
        news.setdefault(r.ticker, []).append((r.news_date, r.compound))
    assert rows.keys() == {(r.symbol, r.name, r.exchange) for r in mentions}
    for key, row in rows.items():
        own = [r for r in mentions if (r.symbol, r.name, r.exchange) == key]
        days = [r.run_date for r in own]
        seen = sorted(news.get(key[0], []))
        assert tuple(row)[3:] == (sum(r.mention_count for r in own), len(set(days)), min(days), max(days), len(seen),
                                  *(seen[-1] if seen else (None, None)))
    board = _rows(mention_jobs.run_mention_history_upsert(spark, sf001))
    assert _rows(editions.read("mentions").select(*schemas.MENTION_COLUMNS)) == board


def test_a_stop_between_writes_leaves_the_old_pair(spark, scratch):
    editions = Editions(spark, scratch)
    assert editions.read("a") is None
    for value in (1, 2):
        for name in "ab":
            editions.write(name, spark.range(value))
        editions.publish()
        editions.write("a", spark.range(7))  # and then the refresh stops
        editions = Editions(spark, scratch)
        assert [editions.read(name).count() for name in "ab"] == [value, value]
    with pytest.raises(Exception):
        editions.write("a", spark.range(3).selectExpr("raise_error('stop') AS x"))
    assert Editions(spark, scratch).read("a").count() == 2
