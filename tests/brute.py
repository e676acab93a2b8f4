"""Plain-Python versions of the mention rules, used to check the Spark jobs.

They follow the written rules line by line with Python's ``re`` module and pandas,
on small inputs only.
"""

from __future__ import annotations

import re

import pandas as pd

SPACES_TABS = " \t"


def normalized_words(values) -> list[str]:
    out = []
    for v in values:
        if v is None:
            continue
        w = v.strip(SPACES_TABS).upper()
        if w:
            out.append(w)
    return out


def removal_regex(words):
    alts = sorted(set(words), key=lambda w: (-len(w), w))
    if not alts:
        return None
    return re.compile(r"(?<!\w)(?:" + "|".join(re.escape(w) for w in alts) + r")(?!\w)\s*")


def tokens(title: str, rx) -> list[str]:
    text = rx.sub("", title) if rx is not None else title
    text = re.sub(r"[A-Z](?=[a-z])", "#", text)
    runs = re.findall(r"[A-Z](?:\s?[A-Z])+", text)
    return [t for run in runs for t in run.split()]


def latest_posts(posts: pd.DataFrame) -> pd.DataFrame:
    ordered = posts.sort_values(["post_id", "retrieved_utc"])
    return ordered.groupby("post_id", as_index=False).tail(1)


def utc_day(epoch):
    return pd.to_datetime(epoch, unit="s", utc=True).date()


def listed_token_rows(posts, assets, common, stop, forum="wallstreetbets"):
    rx = removal_regex(normalized_words(list(common)) + normalized_words(list(stop)))
    listed = set(s for s in assets["symbol"] if s is not None)
    rows = []
    for p in latest_posts(posts).itertuples():
        if forum is not None and p.subreddit != forum:
            continue
        for tok in tokens(p.title, rx):
            if tok in listed:
                rows.append((p.post_id, p.created_utc, utc_day(p.created_utc), p.author,
                             p.subreddit, tok))
    return pd.DataFrame(rows, columns=["post_id", "created_utc", "run_date", "author",
                                       "subreddit", "symbol"])


def calendar_counts(posts, assets, common, stop, forum="wallstreetbets"):
    rows = listed_token_rows(posts, assets, common, stop, forum)
    return (rows.groupby(["symbol", "run_date"]).size()
            .rename("mention_count").reset_index())


# -- lexicon-and-rules sentiment, written out as a plain loop ---------------------------

import math
import string

from tickerlens.functions import sentiment as rules


def _words(text):
    out = []
    for tok in text.split():
        stripped = tok.strip(string.punctuation)
        word = tok if len(stripped) <= 1 else stripped
        if len(word) > 1:
            out.append(word)
    return out


def _negated(word):
    w = word.lower()
    return w in rules.NEGATIONS or "n't" in w


def polarity(text, lexicon):
    boosters = {w: rules.BOOSTER_INCREMENT for w in rules.BOOSTERS_UP}
    boosters.update({w: rules.BOOSTER_DECREMENT for w in rules.BOOSTERS_DOWN})
    words = _words(text)
    caps = sum(1 for w in words if w.isupper())
    cap_diff = 0 < caps < len(words)
    sentiments = []
    for i, item in enumerate(words):
        low = item.lower()
        if low in boosters or (low == "kind" and i + 1 < len(words)
                               and words[i + 1].lower() == "of") or low not in lexicon:
            sentiments.append(0.0)
            continue
        valence = lexicon[low]
        if item.isupper() and cap_diff:
            valence += rules.CAPS_INCREMENT if valence > 0 else -rules.CAPS_INCREMENT
        for start in range(3):
            if i > start and words[i - (start + 1)].lower() not in lexicon:
                prev = words[i - (start + 1)]
                s = 0.0
                if prev.lower() in boosters:
                    s = boosters[prev.lower()]
                    if valence < 0:
                        s = -s
                    if prev.isupper() and cap_diff:
                        s += rules.CAPS_INCREMENT if valence > 0 else -rules.CAPS_INCREMENT
                s *= (1.0, 0.95, 0.9)[start]
                valence += s
                if start == 0 and _negated(words[i - 1]):
                    valence *= rules.NEGATION_SCALAR
                elif start == 1:
                    if words[i - 2] == "never" and words[i - 1] in ("so", "this"):
                        valence *= 1.5
                    elif _negated(words[i - 2]):
                        valence *= rules.NEGATION_SCALAR
                elif start == 2:
                    if (words[i - 3] == "never" and words[i - 2] in ("so", "this")) or \
                            words[i - 1] in ("so", "this"):
                        valence *= 1.25
                    elif _negated(words[i - 3]):
                        valence *= rules.NEGATION_SCALAR
                    seqs = [f"{words[i-1]} {item}", f"{words[i-2]} {words[i-1]} {item}",
                            f"{words[i-2]} {words[i-1]}", f"{words[i-3]} {words[i-2]} {words[i-1]}",
                            f"{words[i-3]} {words[i-2]}"]
                    for seq in seqs:
                        if seq in rules.IDIOMS:
                            valence = rules.IDIOMS[seq]
                            break
                    if len(words) - 1 > i and f"{item} {words[i+1]}" in rules.IDIOMS:
                        valence = rules.IDIOMS[f"{item} {words[i+1]}"]
                    if len(words) - 1 > i + 1 and f"{item} {words[i+1]} {words[i+2]}" in rules.IDIOMS:
                        valence = rules.IDIOMS[f"{item} {words[i+1]} {words[i+2]}"]
                    if seqs[4] in boosters or seqs[2] in boosters:
                        valence += -0.293
        if i > 1 and words[i - 1].lower() not in lexicon and words[i - 1].lower() == "least":
            if words[i - 2].lower() not in ("at", "very"):
                valence *= rules.NEGATION_SCALAR
        elif i > 0 and words[i - 1].lower() not in lexicon and words[i - 1].lower() == "least":
            valence *= rules.NEGATION_SCALAR
        sentiments.append(valence)
    lowered = [w.lower() for w in words]
    if "but" in lowered:
        bi = lowered.index("but")
        sentiments = [s * 0.5 if j < bi else (s * 1.5 if j > bi else s)
                      for j, s in enumerate(sentiments)]
    if not sentiments:
        return {"neg": 0.0, "neu": 0.0, "pos": 0.0, "compound": 0.0}
    total = sum(sentiments)
    ep = min(text.count("!"), 4) * 0.292
    qm = text.count("?")
    qa = (qm * 0.18 if qm <= 3 else 0.96) if qm > 1 else 0.0
    amp = ep + qa
    if total > 0:
        total += amp
    elif total < 0:
        total -= amp
    compound = max(-1.0, min(1.0, total / math.sqrt(total * total + 15)))
    pos = sum(s + 1 for s in sentiments if s > 0)
    neg = sum(s - 1 for s in sentiments if s < 0)
    neu = sum(1 for s in sentiments if s == 0)
    if pos > abs(neg):
        pos += amp
    elif pos < abs(neg):
        neg -= amp
    denom = pos + abs(neg) + neu
    return {"neg": round(abs(neg / denom), 3) if denom else 0.0,
            "neu": round(abs(neu / denom), 3) if denom else 0.0,
            "pos": round(abs(pos / denom), 3) if denom else 0.0,
            "compound": round(compound, 4)}


# -- news pages, parsed with the standard library's HTML parser --------------------------

from html.parser import HTMLParser


class _NewsTableRows(HTMLParser):
    """Rows of the first element whose id is exactly news-table: (has_a, a_text, has_td, td_text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag = None
        self.depth = 0
        self.done = False
        self.rows = []
        self.row = None
        self.in_a = 0
        self.in_td = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.tag is None:
            if dict(attrs).get("id") == "news-table":
                self.tag, self.depth = tag, 1
            return
        if tag == self.tag:
            self.depth += 1
        if tag == "tr":
            self.row = {"a": None, "td": None}
            self.rows.append(self.row)
            self.in_a, self.in_td = 0, False
        elif self.row is not None and tag == "td" and self.row["td"] is None:
            self.row["td"] = ""
            self.in_td = True
        elif self.row is not None and tag == "a" and self.row["a"] is None:
            self.row["a"] = ""
            self.in_a = 1

    def handle_endtag(self, tag):
        if self.tag is None or self.done:
            return
        if tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.done = True
                return
        if tag == "a":
            self.in_a = 0
        elif tag == "td":
            self.in_td = False
        elif tag == "tr":
            self.in_a, self.in_td = 0, False

    def handle_data(self, data):
        if self.row is None or self.done or self.tag is None:
            return
        if self.in_a:
            self.row["a"] += data
        if self.in_td:
            self.row["td"] += data


def page_rows(html):
    """(row_idx, date_text, news_time, headline) of one page, before date carrying."""
    parser = _NewsTableRows()
    parser.feed(html)
    out = []
    for idx, row in enumerate(parser.rows):
        if row["a"] is None or row["td"] is None:
            continue
        pieces = row["td"].split()
        if not pieces:
            continue
        date_text = pieces[0] if len(pieces) >= 2 else None
        news_time = pieces[1] if len(pieces) >= 2 else pieces[0]
        out.append((idx, date_text, news_time, row["a"]))
    carried, last = [], None
    for idx, date_text, news_time, headline in out:
        last = date_text if date_text is not None else last
        carried.append((idx, date_text if date_text is not None else last, news_time, headline))
    return carried


def parse_news_date(text):
    import datetime as _dt
    if text is None:
        return None
    try:
        parsed = _dt.datetime.strptime(text, "%b-%d-%y")
    except ValueError:
        return None
    return parsed.date().replace(year=2000 + parsed.year % 100)
