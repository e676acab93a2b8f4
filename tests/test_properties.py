"""Property tests: random titles and texts, many per Spark job."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from tickerlens import schemas
from tickerlens.functions.text import candidate_tokens, removal_pattern
from tickerlens.operators import sentiment as S
from tickerlens.plans import mention_jobs as J

# Titles drawn from capitals, lower case, digits, punctuation and several kinds of space.
PIECES = st.sampled_from(["A", "B", "GME", "AMC", "THE", "AND", "s", "x", "Is", "1", ".", ",",
                          "$", "'", " ", "  ", " ", "\t", "É", "ß", "Ｇ", "_", "DON'T"])
TITLES = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=20, max_size=60)
WORDS = st.lists(st.sampled_from(["THE", "AND", "A", "DON'T", "DON", "GME", "B_C", "ß"]),
                 max_size=5)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(titles=TITLES, words=WORDS)
def test_tokens_follow_the_rules(spark, titles, words):
    words = [w.upper() for w in words]
    df = spark.createDataFrame(list(enumerate(titles)), "i int, title string")
    got = {r.i: list(r.t) for r in df.select(
        "i", candidate_tokens(F.col("title"), removal_pattern(words)).alias("t")).collect()}
    rx = brute.removal_regex(words)
    for i, title in enumerate(titles):
        assert got[i] == brute.tokens(title, rx), repr(title)


TEXT_PIECES = st.sampled_from(["good", "GOOD", "bad", "not", "very", "but", "never", "so",
                               "least", "at", "kind", "of", "!", "?", ":)", "x", "the", " "])
TEXTS = st.lists(st.lists(TEXT_PIECES, max_size=10).map(" ".join), min_size=20, max_size=40)


@SETTINGS
@given(texts=TEXTS)
def test_compound_is_bounded_and_matches_loop(spark, texts):
    lex_pairs = [("good", 3.1), ("bad", -2.5), (":)", 2.0)]
    lexicon = spark.createDataFrame([(t, v, 0.0, [0] * 10) for t, v in lex_pairs],
                                    "token string, valence double, spread double, "
                                    "ratings array<int>")
    df = spark.createDataFrame([(t,) for t in texts], "headline string")
    got = {r.headline: r.compound for r in S.score_texts(df, lexicon).collect()}
    for text in set(texts):
        assert -1.0 <= got[text] <= 1.0
        assert abs(got[text] - brute.polarity(text, dict(lex_pairs))["compound"]) < 1e-9


def test_counts_ignore_input_order_and_partitioning(spark, sf001):
    inputs = J.MentionInputs.load(spark, sf001)
    base = sorted(J.calendar_counts(inputs).collect())
    shuffled = J.MentionInputs(inputs.raw_posts.repartition(7).orderBy(F.rand(3)),
                               inputs.assets.repartition(3), inputs.pattern)
    assert sorted(J.calendar_counts(shuffled).collect()) == base
    tokens = J.listed_tokens(inputs, keep=("run_date",)).count()
    assert sum(r.mention_count for r in base) == tokens


def test_repeated_refresh_changes_nothing(spark, sf001, scratch):
    from tickerlens.plans import sentiment_jobs as SJ
    mention_path, sentiment_path = f"{scratch}/m", f"{scratch}/s"
    J.seed_store(spark, sf001, mention_path)
    _, last = J.post_day_span(J.MentionInputs.load(spark, sf001))
    as_of = last + dt.timedelta(days=1)
    first = SJ.daily_refresh(spark, sf001, as_of, mention_path, sentiment_path)
    stores = (sorted(spark.read.schema(schemas.MENTIONS).parquet(mention_path).collect()),
              sorted(first.collect()))
    second = SJ.daily_refresh(spark, sf001, as_of, mention_path, sentiment_path)
    assert (sorted(spark.read.schema(schemas.MENTIONS).parquet(mention_path).collect()),
            sorted(second.collect())) == stores
    assert len(stores[1]) > 0


# Made-up news-table rows for random pages: cells with dates, times, blanks and
# entities, links with nested tags, rows without a link.
CELLS = st.sampled_from(["Dec-05-22 09:30PM&nbsp;", "08:00AM", "Today 07:15AM", "  ",
                         "Jan-31-24 11:59PM", "Feb-30-24 01:00AM", "10:00AM&nbsp;&nbsp;",
                         "Mar-01-26", "x y z"])
LINKS = st.sampled_from(["AMC <b>gains</b>", "Q&amp;A &#39;day&#39;", "&quot;Big&quot; move",
                         "plain", "caf&eacute; &lt;tag&gt;", "", "A&#x2019;s"])
ROWS = st.lists(st.tuples(CELLS, st.one_of(st.none(), LINKS)), min_size=0, max_size=8)


def _page(rows):
    body = "".join(
        f"<tr><td class='c'>{cell}</td><td>{'' if link is None else f'<a href=x>{link}</a>'}"
        f"<span>(src)</span></td></tr>" for cell, link in rows)
    return ("<html><table id='other'><tr><td>Jan-01-20 01:00AM</td><td><a>no</a></td></tr>"
            f"</table><table class=n id=\"news-table\">{body}</table></html>")


@SETTINGS
@given(pages=st.lists(ROWS, min_size=5, max_size=15))
def test_random_pages_match_the_html_parser(spark, pages):
    import datetime as _dt
    from tickerlens.operators import news as N
    landed = [(f"T{i}", 200, _dt.datetime(2024, 1, 1), _page(rows)) for i, rows in enumerate(pages)]
    df = spark.createDataFrame(landed, schemas.NEWS_PAGES)
    got = sorted(tuple(r) for r in N.page_headlines(N.with_ticker(df)).collect())
    exp = sorted((key, idx, brute.parse_news_date(date_text), news_time, headline)
                 for key, _s, _t, html in landed
                 for idx, date_text, news_time, headline in brute.page_rows(html))
    assert got == exp


SEARCH_WORDS = st.lists(st.sampled_from(["k", "NAS", "inc", "corp", "1", "OTC", "zz", "e"]),
                        max_size=3)


@SETTINGS
@given(words=SEARCH_WORDS, sort=st.sampled_from(["submission_count", "symbol", "exchange"]),
       descending=st.booleans(), offset=st.integers(0, 12), n=st.integers(1, 15))
def test_leaderboard_page_matches_plain_python(spark, sf001, words, sort, descending, offset, n):
    from tickerlens.plans import reports
    from tickerlens.sources import tables
    board = reports.leaderboard(tables.read_mention_history(spark, sf001))
    rows = board.collect()
    got = [(r.position, r.page_row) for r in reports.leaderboard_page(
        board, " ".join(words), sort, descending, offset, n).collect()]

    def hit(r, w):
        return any(w.lower() in str(v).lower() for v in
                   (r.symbol, r.name, r.exchange, r.submission_count) if v is not None)

    match = [r for r in rows if all(hit(r, w) for w in words)]
    # Sort by the column (stable), ties by position; nulls first ascending, last descending.
    present = [r for r in match if getattr(r, sort) is not None]
    missing = sorted((r for r in match if getattr(r, sort) is None), key=lambda r: r.position)
    if descending:
        ordered = sorted(present, key=lambda r: (_neg(getattr(r, sort)), r.position)) + missing
    else:
        ordered = missing + sorted(present, key=lambda r: (getattr(r, sort), r.position))
    exp = [(r.position, i + 1) for i, r in enumerate(ordered)][offset:offset + n]
    assert sorted(got, key=lambda x: x[1]) == exp


def _neg(value):
    if isinstance(value, str):
        return tuple(-ord(c) for c in value) + (1,)
    return -value
