"""Accounts that promote together, early authors, and the erasure of names, against plain loops."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests import brute
from tickerlens import schemas
from tickerlens.plans import analytics, authors
from tickerlens.sources import tables
from tickerlens.sources.dumps import PostDumps

DAY = 86_400


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_root):
    """A folder of tables and who is on which symbol-day, found by a plain loop."""
    folder = os.path.join(data_root, request.param)
    posts, assets, common, stop = (t.toPandas() for t in (
        tables.read_posts(spark, folder), tables.read_assets(spark, folder), tables.read_common_words(spark, folder),
        tables.read_stop_words(spark, folder)))
    rows = brute.listed_token_rows(posts, assets, common.value, stop.value).itertuples()
    on = {(r.author, r.symbol, r.run_date) for r in rows if isinstance(r.author, str) and r.author != "[deleted]"}
    return folder, on


@pytest.mark.parametrize("max_authors, min_shared", [(10, 3), (3, 1)])
def test_pairs_equal_a_plain_loop(spark, landed, max_authors, min_shared):
    folder, on = landed
    there = defaultdict(set)
    for author, symbol, day in on:
        there[symbol, day].add(author)
    quiet = {key: names for key, names in there.items() if len(names) <= max_authors}
    active = Counter(a for names in quiet.values() for a in names)
    shared = defaultdict(list)
    for (symbol, _), names in quiet.items():
        for pair in combinations(sorted(names), 2):
            shared[pair].append(symbol)
    want = [(*pair, len(s), len(set(s)), len(s) / min(active[a] for a in pair))
            for pair, s in shared.items() if len(s) >= min_shared]
    got = authors.run_coordinated_authors(spark, folder, max_authors, min_shared).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_track_records_equal_a_plain_loop(spark, landed):
    folder, on = landed
    spikes = {(r.symbol, r.run_date) for r in analytics.run_mention_spikes(spark, folder).collect()}
    days = [brute.utc_day(r.created_utc) for r in brute.latest_posts(tables.read_posts(spark, folder).toPandas())
            .query("subreddit == 'wallstreetbets'").itertuples()]
    calls = defaultdict(list)
    for author, symbol, day in on:
        if min(days) + dt.timedelta(6) <= day <= max(days) - dt.timedelta(7):
            calls[author].append((symbol, any((symbol, day + dt.timedelta(i)) in spikes for i in range(1, 8))))
    want = [(a, len(c), sum(hit for _, hit in c), len({s for s, _ in c}), sum(hit for _, hit in c) / len(c))
            for a, c in calls.items()]
    assert sorted(map(tuple, authors.run_author_track_record(spark, folder).collect())) == sorted(want)


def test_calls_around_a_spike(spark):
    """Made-up mentions: one spike, called on its own day, the days before and too early."""
    first = dt.date(2026, 1, 1)
    spike = first + dt.timedelta(20)
    rows = [("crowd", "AMC", spike)] * 30 + [(None, "AMC", spike), ("[deleted]", "AMC", spike - dt.timedelta(1))]
    rows += [("early", "AMC", spike - dt.timedelta(i)) for i in (1, 7, 8)] + [("early", "GME", spike - dt.timedelta(2))]
    rows += [("outside", "AMC", first + dt.timedelta(5)), ("edge", "AMC", first + dt.timedelta(6))]
    tokens = spark.createDataFrame(rows, "author string, symbol string, run_date date")
    got = authors.author_track_record(tokens, first, spike + dt.timedelta(7)).collect()
    assert sorted(map(tuple, got)) == [("crowd", 1, 0, 1, 0.0), ("early", 4, 2, 2, 0.5), ("edge", 1, 0, 1, 0.0)]


def _erased(rows):
    latest = {}
    for r in sorted(rows, key=lambda r: r[2]):
        latest[r[0]] = r[4]
    return sorted(((*r[:4], "[deleted]", *r[5:]) if latest[r[0]] == "[deleted]" and r[4] is not None else r
                   for r in rows), key=repr)


def _stored(dumps):
    return sorted(map(tuple, dumps.read().collect()), key=repr)


def _names_in_files(path):
    """Authors in every data file of the dumps and of the tables beside them."""
    files = [f for f in glob.glob(f"{path}*/**/*.parquet", recursive=True) if "_moves" not in f]
    return {a for f in files for a in pq.ParquetFile(f).read(["author"])["author"].to_pylist()}


#: Made-up posts: deleted later, deleted and restored, never deleted, a null author, exact repeats.
POSTS = [(1, 0, 5, "wallstreetbets", "ann", "by ann", "/ann"), (1, 0, 5, "wallstreetbets", "ann", "by ann", "/ann"),
         (1, 0, DAY, "wallstreetbets", None, "by ann", None), (1, 0, 3 * DAY, "stocks", "[deleted]", "by ann", None),
         (2, 0, DAY, "stocks", "[deleted]", "x", None), (2, 0, 2 * DAY, "stocks", "bob", "x", None),
         (3, 0, 4 * DAY, "stocks", "bob", "y", None), (4, 0, 5, "stocks", "cat", "z", None)]


def test_erasure_rewrites_only_days_with_names(spark, scratch):
    dumps = PostDumps(spark, f"{scratch}/dumps")
    dumps.land(spark.createDataFrame(POSTS, schemas.POSTS))
    before = set(spark.read.parquet(dumps.path).inputFiles())
    assert dumps.erase_authors("[deleted]") == [dt.date(1970, 1, 1)]
    assert _stored(dumps) == _erased(POSTS)
    after = set(spark.read.parquet(dumps.path).inputFiles())
    assert {f.split("landed_date=")[1][:10] for f in before ^ after} == {"1970-01-01"}
    assert _names_in_files(dumps.path) == {None, "[deleted]", "bob", "cat"}
    assert dumps.erase_authors("[deleted]") == []
    assert set(spark.read.parquet(dumps.path).inputFiles()) == after
    # A name that stood in an earlier rewrite is gone from all files, too.
    dumps.land(spark.createDataFrame([(4, 0, 9 * DAY, "stocks", "[deleted]", "z", None)], schemas.POSTS))
    dumps.erase_authors("[deleted]")
    assert _names_in_files(dumps.path) == {None, "[deleted]", "bob"}


@pytest.mark.parametrize("step", ["_stage", "_record_step", "_put_in_place"])
@pytest.mark.parametrize("done", [False, True])
def test_a_stop_loses_and_repeats_nothing(spark, scratch, monkeypatch, step, done):
    path = f"{scratch}/dumps"
    PostDumps(spark, path).land(spark.createDataFrame(POSTS, schemas.POSTS))
    run = getattr(PostDumps, step)

    def stopped(self, *args):
        if done:
            run(self, *args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(PostDumps, step, stopped)
        with pytest.raises(InterruptedError):
            PostDumps(spark, path).erase_authors("[deleted]")
    assert _stored(PostDumps(spark, path)) in (sorted(POSTS, key=repr), _erased(POSTS))
    PostDumps(spark, path).erase_authors("[deleted]")
    assert _stored(PostDumps(spark, path)) == _erased(POSTS)
    assert "ann" not in _names_in_files(path)


def test_erasure_of_landed_posts(spark, landed):
    folder, _ = landed
    rows = [tuple(r) for r in tables.read_posts(spark, folder).collect()]
    got = sorted(map(tuple, authors.run_author_erasure(spark, folder).collect()), key=repr)
    assert got == _erased(rows)


def test_no_posts(spark, scratch):
    dumps = PostDumps(spark, f"{scratch}/dumps")
    dumps.land(spark.createDataFrame([], schemas.POSTS))
    assert dumps.erase_authors("[deleted]") == [] and dumps.read().isEmpty()
    tokens = spark.createDataFrame([], "author string, symbol string, run_date date")
    assert authors.coordinated_authors(tokens).isEmpty()
