"""Source mixing, URL trust, languages and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlens.llm import hosttrust, langcrf, mixing
from tickerlens.session import checkpoint_root
from tests.llm.conftest import DOCS, words


def test_mix_meets_targets(spark):
    sizes = np.random.default_rng(3).integers(1, 60, 900)
    source = lambda i: [None, "a", "b", "c"][i % 4] if i % 3 else "a"
    docs = spark.createDataFrame([(i, words(i, int(n)), None, source(i), None, None) for i, n in enumerate(sizes)], DOCS)
    rows = mixing.mix(docs)[0].collect()
    assert {r.doc_id: r["size"] for r in rows} == dict(enumerate(sizes.tolist()))
    due = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in due.values()) == pytest.approx(1.5 * sizes.sum())
    assert all(t <= 2 * s + 1e-6 for s, t in due.values())
    free = [t / w for (s, t), w in zip((due[k] for k in ("a", "b", "c", None)), (5, 2, 1, 5)) if t < 2 * s - 1e-6]
    assert max(free) == pytest.approx(min(free))
    for name, (_, target) in due.items():
        assert sum(r.taken for r in rows if r.source == name) == pytest.approx(target, abs=3)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    again = mixing.mix(docs.repartition(5))[0].collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_targets_of_sources_that_are_full_at_one_level(spark):
    sizes = spark.createDataFrame([("s0", 560), ("s1", 560), (None, 280)], "source string, size long")
    found = {r.source: r.target for r in mixing.targets(sizes).collect()}
    assert found == {"s0": 1120, "s1": pytest.approx(980 * 2 / 3), None: pytest.approx(980 / 3)}


@pytest.mark.parametrize("share", [0.3, 0.8, 1.4])
def test_documents_are_taken_as_often_as_their_chance(spark, share):
    """Eight lengths of text; each length's share of taken texts is near the chance solved for here."""
    size = [2 ** (i % 8) for i in range(8000)]
    docs = spark.createDataFrame([(i, "w " * n, None, "a", None, None) for i, n in enumerate(size)], DOCS)
    rows = mixing.mix(docs, share=share)[0].collect()
    rest = (share - int(share)) * sum(size)
    low, high = 0.0, 1.0
    for _ in range(50):
        unit = (low + high) / 2
        low, high = (unit, high) if sum(min(1, unit * n.bit_length()) * n for n in size) < rest else (low, unit)
    for n in set(size):
        taken = np.mean([r.taken / n - int(share) for r in rows if r["size"] == n])
        assert taken == pytest.approx(min(1, unit * n.bit_length()), abs=0.06)
    assert sum(r.taken for r in rows) == pytest.approx(share * sum(size), abs=1)


def test_mix_passes_over_documents_that_do_not_fit(spark):
    """Many short made-up texts and a very long one, each once, or twice for a part of them."""
    for seed, twice in ((0, 0), (1, 0), (2, 0), (3, 0), (4, 60), (5, 200)):
        rows = [(i, "w " * (2 + i % 3), None, "a", None, None) for i in range(200)] \
            + [(200, "w " * 600, None, "a", None, None)]
        docs = spark.createDataFrame(rows + rows[:twice], DOCS)
        found = mixing.mix(docs, share=0.5, seed=seed)[0].collect()
        assert sum(r.taken for r in found) == pytest.approx(found[0].target, abs=2 if not twice else 4)


def test_mix_of_odd_and_empty_tables(odd_docs, no_docs):
    rows = mixing.mix(odd_docs)[0].collect()
    assert len(rows) == odd_docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    assert mixing.mix(no_docs)[0].count() == 0


@pytest.mark.parametrize("frequent", [1000, 6, 1])
def test_rules_and_trust(spark, monkeypatch, frequent):
    """All hosts are frequent, two of them, or none."""
    monkeypatch.setattr(hosttrust, "FREQUENT", frequent)
    page = lambda *to: "".join(f'<a href="https://{h}/x">' for h in to)
    rows = [(1, "http://Good.ORG/a?b", page("liked.net")), (2, "https://bad.com/de/1#x", None),
            (3, "http://liked.net/", page("far.net")), (4, "http://fan.net/", page("bad.com")),
            (5, "http://far.net", ""), (6, "http://alone.net/", ""), (7, None, ""), (8, "no-host/x", page("bad.com")),
            (9, "http://sub.example.org/en/15", ""), (10, "http://example.org/en/25", ""), (1, "http://Good.ORG/a?b", None)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame([(r, v) for v, r in hosttrust.RULES], "rule string, rule_verdict string")
    found = {r.page_id: r for r in hosttrust.judge(pages, rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("good.org", "/a", "org/")
    assert {i: r.verdict for i, r in found.items()} == {
        1: "allow", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "block",
        10: "allow"}
    assert [found[i].rule for i in (2, 3, 9, 10)] == ["com/de/", None, "example.org/en/1", "org/"]
    assert (found[7].host, found[8].host, found[8].path) == ("", "", "")
    assert found[3].trust > found[5].trust > 0 == found[6].trust and found[4].distrust > 0
    assert hosttrust.judge(pages.limit(0), rules).count() == 0


def test_trust_equals_the_fixed_point(spark):
    """Trust along links and distrust against them, solved as linear equations."""
    checkpoint_root(spark)
    rng = np.random.default_rng(8)
    weight = rng.integers(1, 5, (9, 9)) * (rng.random((9, 9)) < 0.3)
    np.fill_diagonal(weight, 0)
    weight[3] = 0  # links to nobody
    edges = [(f"h{a}", f"h{b}", float(weight[a, b])) for a, b in zip(*np.nonzero(weight))]
    seeds = np.zeros((9, 2))
    seeds[0], seeds[1], seeds[4] = (0.75, 0), (0.25, 0.5), (0, 0.5)
    found = hosttrust.spread(
        spark.createDataFrame(edges, "src string, dst string, weight double"),
        spark.createDataFrame([(f"h{i}", *map(float, s)) for i, s in enumerate(seeds) if s.any()],
                              "host string, trust double, distrust double"), damping=0.3, tolerance=1e-6)
    got = np.zeros((9, 2))
    for r in found.collect():
        got[int(r.host[1:])] = r.trust, r.distrust
    for column, links in enumerate((weight, weight.T)):
        shares = links / np.maximum(links.sum(axis=1), 1)[:, None]
        want = np.linalg.solve(np.eye(9) - 0.3 * shares.T, 0.7 * seeds[:, column])
        assert np.abs(got[:, column] - want).max() < 1e-6


def test_forward_backward_equals_plain_recursion():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(200, 3)) * 3, rng.normal(size=(3, 3))
    begins = np.zeros(200, bool)
    begins[[0, 5, 6, 130]] = True
    found, expected = langcrf.forward_backward(scores, begins, moves)
    total = np.zeros((3, 3))
    for a, b in zip([0, 5, 6, 130], [5, 6, 130, 200]):
        ahead, back = [np.exp(scores[a])], [np.ones(3)]
        for t in range(a + 1, b):
            ahead.append(ahead[-1] @ np.exp(moves) * np.exp(scores[t]))
        for t in range(b - 1, a, -1):
            back.append(np.exp(moves) @ (np.exp(scores[t]) * back[-1]))
        back, whole = back[::-1], ahead[-1].sum()
        assert np.allclose(found[a:b], np.array(ahead) * back / whole)
        for t in range(a, b - 1):
            total += np.outer(ahead[t - a], np.exp(scores[t + 1]) * back[t + 1 - a]) * np.exp(moves) / whole
    assert np.allclose(expected, total)


def test_languages_held_out_and_switched(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = langcrf.run_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 20 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    model = langcrf.fit(langcrf.sample_labelled(docs).toArrow())
    texts = {lang: docs.where(f"lang = '{lang}'").first().text for lang in ("en", "de")}
    first, second = (texts[k].split()[:40] for k in ("en", "de"))
    data, ends = langcrf.texts.utf8(langcrf.pa.array([" ".join(first + second)]))
    low, starts, stops, counts = langcrf.words_of(data, ends)
    best = langcrf.marginals(model.emissions(low, starts, stops), np.arange(len(starts)) == 0, model.transitions).argmax(1)
    want = np.repeat([model.languages.index("en"), model.languages.index("de")], 40)[:len(best)]
    assert len(best) < 80 or np.mean(best == want) > 0.9


def test_languages_learned_from_short_texts(spark):
    """Made-up texts of one to five words in three invented languages."""
    letters = {"aa": "abcd", "bb": "mnop", "cc": "uvwx"}
    rng = np.random.default_rng(4)
    text = lambda lang, n: " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(n))
    rows = [(text(lang, 1 + i % 5), lang) for i in range(60) for lang in letters]
    model = langcrf.fit(langcrf.pa.table({"text": [t for t, _ in rows], "lang": [x for _, x in rows]}))
    asked = spark.createDataFrame([(text(lang, 4), lang) for lang in letters], "text string, lang string")
    found = langcrf.judge(asked, model).collect()
    assert all(r.lang_pred == r.lang and r.lang_score > 0.5 for r in found)


def test_languages_of_odd_documents(odd_docs, no_docs):
    model = langcrf.fit(langcrf.sample_labelled(odd_docs).toArrow())
    found = {r.doc_id: r for r in langcrf.judge(odd_docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and found[3].lang_pred != "und"
    assert found[3]["size"] == 7 and all(0 <= r.lang_score <= 1 for r in found.values())
    assert langcrf.judge(no_docs, langcrf.fit(langcrf.sample_labelled(no_docs).toArrow())).count() == 0


def test_language_stage_keeps_switched_texts(spark, sf001):
    """A made-up text in equal parts of all languages stays."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    some = {r.lang: r.text for r in docs.where("lang IS NOT NULL").collect() if len(r.text.split()) >= 40}
    assert len(some) > 2
    mixed = " ".join(" ".join(text.split()[:40]) for text in some.values())
    row = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(mixed),
                                     "lang": F.lit(None).cast("string")})
    assert corpus_pipeline.language(spark, docs.unionByName(row), sf001).where("doc_id = -1").count() == 1


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept, sizes = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001).checkpoint()
        assert kept.columns == docs.columns, name
        sizes.append(kept.count())
    assert sizes[0] >= sizes[1] > sizes[2] >= sizes[3] > 0
    packed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} \
        <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_keep_columns_named_like_results(spark):
    """Documents without any language, with a column for each name that a stage adds."""
    checkpoint_root(spark)
    names = ["kept", "size", "u", "copies", "copy", "taken", "target", "row", "lang_pred", "lang_score", "word_score",
             "n_bytes", "mark", "component"]
    rows = [(i, words(i, 40) if i % 9 else None, None, f"s{i % 2}" if i % 5 else None, 7, *names) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    assert corpus_pipeline.language(spark, docs, "").count() == 40
    labelled = docs.withColumn("lang", F.lit("xx"))
    for given, (name, stage) in [(d, s) for d in (docs, labelled) for s in corpus_pipeline.STAGES[:-1]]:
        kept = stage(spark, given, "").collect()
        assert kept, name
        assert all(r.asDict()[n] == n for r in kept for n in names), name
