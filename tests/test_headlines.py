"""Headline extraction from quote pages: a hand-traced page and odd pages."""

from __future__ import annotations

import datetime as dt

from tickerlens.operators import news as N

# A made-up quote page, traced by hand: an earlier table with its own links, a
# sponsored row without a link, and rows that give only a time.
PAGE = """<html><body>
<table id="other"><tr><td>Jan-01-20 01:00AM</td><td><a>Ignored</a></td></tr></table>
<table class="x" id="news-table">
<tr><td>Dec-05-22 09:30PM&nbsp;</td><td><a href="#">AMC <b>gains</b></a><a>Second link</a></td></tr>
<tr><td>08:00AM</td><td><a href="#">Q&amp;A goes well</a></td></tr>
<tr><td>Dec-04-22 11:00PM</td><td>advert with no link</td></tr>
<tr><td>07:00AM</td><td><a href="#">AMC loss widens</a></td></tr>
<tr><td>Dec-03-22 06:15PM</td><td><a href="#">AMC files report</a></td></tr>
</table></body></html>"""

# A page that opens with a time-only row, has an empty date cell, a "Today" cell,
# entities of several kinds and a row without closing tags.
ODD_PAGE = """<div id='news-table'><table>
<tr><td>10:00AM</td><td><a>First &#39;quoted&#39; &quot;news&quot;</a></td></tr>
<tr><td>  </td><td><a>No date cell text</a></td></tr>
<tr><td>Today 09:00AM</td><td><a>Today&#x2019;s &lt;big&gt; move &amp; more</a></td></tr>
<tr><td>08:00AM</td><td><a>Still today</a></td></tr>
<tr><td>Feb-29-24 07:00AM extra</td><td><a>Leap &apos;day&apos;</a></td></tr>
<tr><td>06:00AM<td><a>Unclosed row</a>
</table></div>"""


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_key string, status int, fetched_at timestamp, html string")


def _extract(spark, rows):
    got = N.page_headlines(N.latest_pages(_pages(spark, rows))).collect()
    return sorted((r.ticker, r.row_idx, r.news_date, r.news_time, r.headline) for r in got)


def test_hand_traced_page(spark):
    t = dt.datetime(2022, 12, 6, 12)
    assert _extract(spark, [("AMC_1", 200, t, PAGE)]) == [
        ("AMC", 0, dt.date(2022, 12, 5), "09:30PM", "AMC gains"),
        ("AMC", 1, dt.date(2022, 12, 5), "08:00AM", "Q&A goes well"),
        ("AMC", 3, dt.date(2022, 12, 5), "07:00AM", "AMC loss widens"),
        ("AMC", 4, dt.date(2022, 12, 3), "06:15PM", "AMC files report"),
    ]


def test_odd_page(spark):
    t = dt.datetime(2024, 3, 1, 12)
    assert _extract(spark, [("ODD", 200, t, ODD_PAGE)]) == [
        ("ODD", 0, None, "10:00AM", "First 'quoted' \"news\""),
        ("ODD", 2, None, "09:00AM", "Today’s <big> move & more"),
        ("ODD", 3, None, "08:00AM", "Still today"),
        ("ODD", 4, dt.date(2024, 2, 29), "07:00AM", "Leap 'day'"),
        ("ODD", 5, dt.date(2024, 2, 29), "06:00AM", "Unclosed row"),
    ]


# A made-up page with an upper-case id, a commented-out table and a table named in a script and in
# an attribute before the real one, which holds a nested table and tags with ">" in their attributes.
TRICKY_PAGE = """<table id="NEWS-TABLE"><tr><td>01:00AM</td><td><a>Wrong case</a></td></tr></table>
<!-- <table id="news-table"><tr><td>01:00AM</td><td><a>Commented</a></td></tr></table> -->
<script>if (a<b) x = '<table id="news-table"><tr><td>01:00AM</td><td><a>Script</a></td></tr></table>'</script>
<p title='<div id="news-table">'>text</p>
<TABLE data-x="1 > 0" ID='news-table' class=wide>
<tr><td>Dec-05-22 09:30PM</td><td><a title="up > down">Bid &gt ask &amp more&excl;</a></td></tr>
<tr><td>09:00PM<table><i>live</i></table></td><td><a href=x?a=1>It&#146;s &#x1F600; &amp;#146; AT&T</a></td></tr>
<tr><td>08:00PM</td><td><a>1 < 2 &notit; &unknown; &#0;</a></td></tr>
</TABLE><table><tr><td>07:00PM</td><td><a>After the table</a></td></tr></table>"""


def test_tricky_page(spark):
    day = dt.date(2022, 12, 5)
    assert _extract(spark, [("TR", 200, dt.datetime(2022, 12, 6), TRICKY_PAGE)]) == [
        ("TR", 0, day, "09:30PM", "Bid > ask & more!"),
        ("TR", 1, day, "09:00PMlive", "It’s \U0001F600 &#146; AT&T"),
        ("TR", 2, day, "08:00PM", "1 < 2 ¬it; &unknown; �"),
    ]


# A made-up page whose first cell holds a small table with a row, a cell and, in the last, a link of its own.
NESTED_PAGE = """<table id="news-table">
<tr><td><table><tr><td>Dec-05-22</td></tr></table> 09:30PM</td><td><a>Outer</a></td></tr>
<tr><td>08:00PM</td><td><a>Same day</a><table><tr><td>x</td></tr></table></td></tr>
<tr><td>07:00PM<table><tr><td>y z<td><a>In <i>both</i></a></table></td><td><a>Second</a></td></tr>
</table>"""


def test_tables_inside_rows(spark):
    day = dt.date(2022, 12, 5)
    assert _extract(spark, [("N", 200, dt.datetime(2022, 12, 6), NESTED_PAGE)]) == [
        ("N", 0, day, "09:30PM", "Outer"), ("N", 2, day, "08:00PM", "Same day"),
        ("N", 4, None, "zIn", "In both"), ("N", 5, None, "z", "In both")]


def test_pages_are_parsed_once(spark, scratch):
    """The second run gets the first page with other made-up content, which it must not read."""
    t1, t2 = dt.datetime(2022, 12, 5), dt.datetime(2022, 12, 6)
    first = _pages(spark, [("AMC", 200, t1, PAGE), ("BB", 200, t1, "no table"), ("GME", 404, t1, PAGE)])
    second = _pages(spark, [("AMC", 200, t1, PAGE.replace("loss", "gain")), ("BB", 200, t1, PAGE), ("AMC", 200, t2, PAGE)])
    assert N.headline_history(first, f"{scratch}/parsed").count() == 4
    found = {(r.ticker, r.headline): r.snapshots for r in N.headline_history(second, f"{scratch}/parsed").collect()}
    assert found == {("AMC", h): 2 for h in ("AMC gains", "Q&A goes well", "AMC loss widens", "AMC files report")}
    assert spark.read.parquet(f"{scratch}/parsed").count() == 3


def test_upper_case_id_is_no_news_table(spark):
    page = TRICKY_PAGE.split("<!--")[0]
    assert _extract(spark, [("TR", 200, dt.datetime(2022, 12, 6), page)]) == []


def test_long_pages_with_many_attributes(spark):
    """Neither long scripts nor thousands of attributes exhaust the pattern matcher."""
    noise = "<p " + "a='x' " * 3000 + ">" + "i<n && b=='c' " * 20000
    page = noise + TRICKY_PAGE
    assert len(_extract(spark, [("TR", 200, dt.datetime(2022, 12, 6), page)])) == 3


def test_failed_and_tableless_pages_give_no_rows(spark):
    t = dt.datetime(2022, 12, 6)
    rows = [("AMC", 404, t, "<html>Error 404</html>"),
            ("BB", 200, t, "<html><table id='news-tables'><tr><td>08:00AM</td>"
                           "<td><a>x</a></td></tr></table></html>")]
    assert _extract(spark, rows) == []


def test_latest_good_page_wins(spark):
    older = dt.datetime(2022, 12, 5)
    newer = dt.datetime(2022, 12, 6)
    table = '<table id="news-table"><tr><td>Dec-0{d}-22 01:00PM</td><td><a>{h}</a></td></tr></table>'
    rows = [("AMC", 200, older, table.format(d=4, h="old")),
            ("AMC_2", 200, newer, table.format(d=5, h="new b")),
            ("AMC_1", 200, newer, table.format(d=5, h="new a")),
            ("AMC_1", 200, newer, table.format(d=5, h="new a")),
            ("AMC", 503, dt.datetime(2022, 12, 7), "busy")]
    latest = N.latest_pages(_pages(spark, rows)).collect()
    assert [(r.ticker, r.page_key) for r in latest] == [("AMC", "AMC_1")]
    assert [r[4] for r in _extract(spark, rows)] == ["new a"]


def test_history_counts_snapshots_once(spark):
    t1, t2 = dt.datetime(2022, 12, 5), dt.datetime(2022, 12, 6)
    pages = _pages(spark, [("AMC", 200, t1, PAGE), ("AMC", 200, t1, PAGE),
                           ("AMC_1", 200, t2, PAGE), ("AMC", 404, t2, "x")])
    hist = {r.headline: r for r in N.headline_history(pages).collect()}
    assert hist["AMC gains"].snapshots == 2
    assert hist["AMC gains"].first_seen == t1
    vol = {(r.ticker, r.news_date): r.headlines for r in N.headline_volume(
        N.headline_history(pages)).collect()}
    assert vol == {("AMC", dt.date(2022, 12, 5)): 3, ("AMC", dt.date(2022, 12, 3)): 1}


def test_coverage_gaps(spark):
    t1, t2 = dt.datetime(2022, 12, 5), dt.datetime(2022, 12, 6)
    pages = _pages(spark, [("AMC", 200, t1, PAGE), ("BB_1", 404, t1, "x"),
                           ("GME", 200, t1, PAGE), ("GME_2", 200, t2, "<p>no table</p>")])
    tracked = spark.createDataFrame([("AMC",), ("BB",), ("GME",), ("NOK",)], "symbol string")
    got = {r.symbol: r.reason for r in N.coverage_gaps(tracked, pages).collect()}
    assert got == {"BB": "failed", "GME": "no_news", "NOK": "no_page"}
