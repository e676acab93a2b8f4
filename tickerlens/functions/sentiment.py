"""Lexicon-and-rules sentiment (the VADER method), as Spark Column expressions.

The method is Hutto and Gilbert's "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014).  A headline is split into
words; each word found in the lexicon scores its valence, adjusted by the rules
below; the adjusted valences are summed, amplified by ``!`` and ``?`` and
normalised into a compound score in [-1, 1].

Rules applied to a lexicon word:

* emphasis: an all-caps word gains ``CAPS_INCREMENT`` in magnitude when the text
  mixes all-caps and other words;
* boosters: each of the three preceding words that is not itself in the lexicon
  and is a booster adds or removes ``BOOSTER_INCREMENT`` of magnitude, scaled by
  1, 0.95 and 0.9 with distance;
* negation: a negating word among those three multiplies by ``NEGATION_SCALAR``;
  "never so" and "never this" amplify instead; "least" negates unless preceded by
  "at" or "very";
* idioms: a few fixed phrases replace the valence;
* contrast: valences before the first "but" are halved, those after it grow by
  half.

The per-headline arithmetic runs over an array of ``struct(w, lw, v, up)``
(word, lower-cased word, lexicon valence or null, all-caps flag) with
``transform`` and ``aggregate``; lexicon valences are attached beforehand with a
broadcast hash join (see :mod:`tickerlens.operators.sentiment`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlens.functions.binding import let

#: Rule constants of the method.
BOOSTER_INCREMENT = 0.293
BOOSTER_DECREMENT = -0.293
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
NORMALIZATION_ALPHA = 15.0
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_INCREMENT = 0.18
QUESTION_CAP = 0.96

#: Negating words of the method.
NEGATIONS = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
]

#: Words that raise the intensity of the following sentiment word.
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly",
    "deeply", "effing", "enormously", "entirely", "especially", "exceptionally",
    "extremely", "fabulously", "flipping", "flippin", "fricking", "frickin",
    "frigging", "friggin", "fully", "fucking", "greatly", "hella", "highly", "hugely",
    "incredibly", "intensely", "majorly", "more", "most", "particularly", "purely",
    "quite", "really", "remarkably", "so", "substantially", "thoroughly", "totally",
    "tremendously", "uber", "unbelievably", "unusually", "utterly", "very",
]

#: Words and phrases that lower the intensity of the following sentiment word.
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "just enough", "kind of", "kinda", "kindof",
    "kind-of", "less", "little", "marginally", "occasionally", "partly", "scarcely",
    "slightly", "somewhat", "sort of", "sorta", "sortof", "sort-of",
]

#: Fixed phrases whose valence replaces the word's own.
IDIOMS = {
    "the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "yeah right": -2.0,
    "cut the mustard": 2.0, "kiss of death": -1.5, "hand to mouth": -2.0,
}

#: Punctuation stripped from the edges of words (ASCII punctuation).
EDGE_PUNCTUATION = r"""!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~"""


def _booster_map() -> Column:
    pairs = [(w, BOOSTER_INCREMENT) for w in BOOSTERS_UP] + \
            [(w, BOOSTER_DECREMENT) for w in BOOSTERS_DOWN]
    return F.create_map(*[c for w, v in pairs for c in (F.lit(w), F.lit(v))])


def _idiom_map() -> Column:
    return F.create_map(*[c for k, v in IDIOMS.items() for c in (F.lit(k), F.lit(v))])


def _negation_array() -> Column:
    return F.array(*[F.lit(w) for w in NEGATIONS])


def words(text: Column) -> Column:
    """Array of the text's words.

    Split on whitespace; a word loses its edge punctuation unless that would leave
    at most one character (so emoticons such as ``:)`` survive); one-character
    words are dropped.
    """
    pieces = F.filter(F.split(text, r"(?U)\s+"), lambda p: p != "")
    edge = f"^[{EDGE_PUNCTUATION}]+|[{EDGE_PUNCTUATION}]+$"
    stripped = F.transform(pieces, lambda p: F.when(
        F.length(F.regexp_replace(p, F.lit(edge), F.lit(""))) <= 1, p)
        .otherwise(F.regexp_replace(p, F.lit(edge), F.lit(""))))
    return F.filter(stripped, lambda p: F.length(p) > 1)


def is_all_caps(word: Column) -> Column:
    """Python's ``str.isupper``: has a cased letter and no lower-case one."""
    return (F.upper(word) == word) & (F.lower(word) != word)


def _at(ws: Column, idx: Column) -> Column:
    """Element at 0-based ``idx`` or null outside the array."""
    return F.when((idx >= 0) & (idx < F.size(ws)), F.element_at(ws, idx + 1))


def _negated(word: Column) -> Column:
    return F.coalesce(F.array_contains(_negation_array(), word) | word.contains("n't"),
                      F.lit(False))


def _in(word: Column, options: tuple[str, ...]) -> Column:
    return F.coalesce(word.isin(*options), F.lit(False))


def word_valences(ws: Column, cap_diff: Column) -> Column:
    """Adjusted valence of every word of ``ws`` (an array column reference)."""
    boosters = _booster_map()
    idioms = _idiom_map()

    def booster_value(lw: Column) -> Column:
        return F.coalesce(F.try_element_at(boosters, lw), F.lit(0.0))

    def valence(x, i):
        nxt = _at(ws, i + 1)
        skip = (F.map_contains_key(boosters, x["lw"])
                | ((x["lw"] == "kind") & F.coalesce(nxt["lw"] == "of", F.lit(False)))
                | x["v"].isNull())
        emphasized = let(x["v"], lambda base: F.when(
            x["up"] & cap_diff, F.when(base > 0, base + CAPS_INCREMENT)
            .otherwise(base - CAPS_INCREMENT)).otherwise(base))
        w1, w2, w3 = _at(ws, i - 1)["w"], _at(ws, i - 2)["w"], _at(ws, i - 3)["w"]

        def step(acc, k):
            def with_prev(prev):
                def boost(b):
                    signed = F.when(acc < 0, -b).otherwise(b)
                    capped = let(signed, lambda sg: F.when(
                        (b != 0) & prev["up"] & cap_diff,
                        F.when(acc > 0, sg + CAPS_INCREMENT).otherwise(sg - CAPS_INCREMENT))
                        .otherwise(sg))
                    scale = F.when(k == 2, F.lit(0.95)).when(k == 3, F.lit(0.9)).otherwise(1.0)
                    return acc + capped * scale

                never_near = ((k == 2) & F.coalesce(w2 == "never", F.lit(False))
                              & _in(w1, ("so", "this")))
                never_far = ((k == 3) & ((F.coalesce(w3 == "never", F.lit(False))
                                          & _in(w2, ("so", "this")))
                                         | _in(w1, ("so", "this"))))
                factor = (F.when(never_near, F.lit(1.5)).when(never_far, F.lit(1.25))
                          .when(_negated(prev["lw"]), F.lit(NEGATION_SCALAR)).otherwise(1.0))
                negated = let(boost(booster_value(prev["lw"])), lambda bo: bo * factor)
                adjusted = let(negated, lambda ng: F.when(
                    k == 3, _idioms(ng, ws, i, x, idioms, boosters)).otherwise(ng))
                return F.when((i >= k) & prev["v"].isNull(), adjusted).otherwise(acc)

            return let(_at(ws, i - k), with_prev)

        folded = F.aggregate(F.sequence(F.lit(1), F.lit(3)), emphasized, step)
        p1, p2 = _at(ws, i - 1), _at(ws, i - 2)
        least_1 = (i > 0) & p1["v"].isNull() & F.coalesce(p1["lw"] == "least", F.lit(False))
        not_at_least = ~((i > 1) & _in(p2["lw"], ("at", "very")))
        factor = F.when(least_1 & not_at_least, F.lit(NEGATION_SCALAR)).otherwise(1.0)
        return F.when(skip, F.lit(0.0)).otherwise(folded * factor)

    return F.transform(ws, valence)


def _idioms(acc: Column, ws: Column, i: Column, x, idioms: Column, boosters: Column) -> Column:
    """Idioms around a word replace its valence; "sort of" and "kind of" before it lower it."""
    w = x["w"]
    w1, w2, w3 = _at(ws, i - 1)["w"], _at(ws, i - 2)["w"], _at(ws, i - 3)["w"]
    n1, n2 = _at(ws, i + 1)["w"], _at(ws, i + 2)["w"]
    sequences = [F.concat_ws(" ", w1, w), F.concat_ws(" ", w2, w1, w),
                 F.concat_ws(" ", w2, w1), F.concat_ws(" ", w3, w2, w1),
                 F.concat_ws(" ", w3, w2)]
    idiom = F.coalesce(*[F.try_element_at(idioms, s) for s in sequences])
    zero_one = F.when(n1.isNotNull(), F.try_element_at(idioms, F.concat_ws(" ", w, n1)))
    zero_one_two = F.when(n2.isNotNull(),
                          F.try_element_at(idioms, F.concat_ws(" ", w, n1, n2)))
    dampened = (F.map_contains_key(boosters, F.concat_ws(" ", w3, w2))
                | F.map_contains_key(boosters, F.concat_ws(" ", w2, w1)))
    return F.coalesce(zero_one_two, zero_one, idiom, acc) + F.when(dampened, F.lit(BOOSTER_DECREMENT)).otherwise(0.0)


def contrast(valences: Column, ws: Column) -> Column:
    """Halve valences before the first "but", raise those after it by half."""
    but = F.array_position(F.transform(ws, lambda x: x["lw"]), "but")
    return F.transform(valences, lambda s, j: F.when((but > 0) & (j + 1 < but), s * 0.5)
                       .when((but > 0) & (j + 1 > but), s * 1.5).otherwise(s))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def punctuation_amplifier(text: Column) -> Column:
    """Emphasis from ``!`` (up to four) and from two or more ``?``."""
    bangs = F.least(_count_char(text, "!"), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_INCREMENT
    q = _count_char(text, "?")
    questions = (F.when(q > 3, F.lit(QUESTION_CAP)).when(q > 1, q * QUESTION_INCREMENT)
                 .otherwise(F.lit(0.0)))
    return bangs + questions


def polarity(valences: Column, text: Column) -> Column:
    """``struct(neg, neu, pos, compound)`` from adjusted valences and the raw text."""
    sums = F.aggregate(
        valences,
        F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("pos"), F.lit(0.0).alias("neg"),
                 F.lit(0.0).alias("neu")),
        lambda a, s: F.struct(
            (a["total"] + s).alias("total"),
            (a["pos"] + F.when(s > 0, s + 1).otherwise(0.0)).alias("pos"),
            (a["neg"] + F.when(s < 0, s - 1).otherwise(0.0)).alias("neg"),
            (a["neu"] + F.when(s == 0, 1.0).otherwise(0.0)).alias("neu")))
    empty = F.size(valences) == 0

    def scores(t):
        amp = punctuation_amplifier(text)

        def with_amp(a):
            total = t["total"]
            emphasized = total + F.when(total > 0, a).when(total < 0, -a).otherwise(0.0)
            compound = let(emphasized, lambda e: F.least(F.greatest(
                e / F.sqrt(e * e + NORMALIZATION_ALPHA), F.lit(-1.0)), F.lit(1.0)))
            pos_adj = F.when(t["pos"] > F.abs(t["neg"]), t["pos"] + a).otherwise(t["pos"])
            neg_adj = F.when(t["pos"] < F.abs(t["neg"]), t["neg"] - a).otherwise(t["neg"])

            def parts(p):
                denom = p["pos"] + F.abs(p["neg"]) + p["neu"]

                def share(x):
                    return F.when(empty | (denom == 0), F.lit(0.0)) \
                        .otherwise(F.round(F.abs(x / denom), 3))

                return F.struct(share(p["neg"]).alias("neg"), share(p["neu"]).alias("neu"),
                                share(p["pos"]).alias("pos"),
                                F.when(empty, F.lit(0.0)).otherwise(F.round(compound, 4))
                                .alias("compound"))

            return let(F.struct(pos_adj.alias("pos"), neg_adj.alias("neg"),
                                 t["neu"].alias("neu")), parts)

        return let(amp, with_amp)

    return let(sums, scores)
