"""Mixing, url judging, language identification and vector search against direct computations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.llm import hosts, language, mixing, neighbour_graph, segment_search
from tests.llm.corpus import documents, frame


def test_mix_meets_its_targets(spark):
    rows = mixing.mix(frame(spark)).collect()
    assert len(rows) == len(documents())
    sources = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sources.setdefault((r.source_size, r.target), []).append(r.taken)
    whole = sum(size for size, _ in sources)
    assert sum(t for _, t in sources) == pytest.approx(1.5 * whole)
    for (size, target), taken in sources.items():
        assert target <= 2 * size + 1e-6
        assert sum(taken) == pytest.approx(target, abs=1)


def test_mix_does_not_depend_on_the_layout(spark):
    docs = frame(spark)
    one, other = (Counter(mixing.mix(d).select("doc_id", "size", "taken").collect())
                  for d in (docs.coalesce(1), docs.repartition(5, "text")))
    assert one == other


def test_excess_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 990)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert found["a"] == 20 and found[None] == 1980  # both are full
    assert found["b"] == pytest.approx(2 * found["c"]) and sum(found.values()) == pytest.approx(4500)


def test_mixed_documents_are_whole_copies(spark):
    docs = frame(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found, given = Counter(mixed.collect()), Counter(docs.collect())
    assert found.keys() <= given.keys() and all(n <= 2 * given[row] for row, n in found.items())
    expected = Counter()
    for r in mixing.mix(docs).filter("copies > 0").collect():
        expected[r.doc_id, r.size] += r.copies
    assert Counter((r.doc_id, len(r.text.split())) for r in found.elements()) == expected


def test_a_source_of_one_document_keeps_its_whole_text(spark):
    rows = [(1, "one two three four five six seven eight nine ten", "a"), (2, "word " * 10, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.target for r in mixing.mix(docs, (3, 2), 0.5).collect()} == {6, 4}
    assert [tuple(r) for r in mixing.mixed_documents(docs, (3, 2), 0.5).collect()] == rows[:1]


def test_urls(spark):
    urls = [f"https://www.cheap-pills{i}.example/a/{i}" for i in range(5)] + [
        f"http://{h}.example/news/item" for h in ("green-garden", "city-library", "garden-news", "river-walk")] + [
        "https://cheappills.example/", "HTTP://Sub.Blocked.COM/x/y?q#f", "blocked.com/x", None, "http://notblocked.com/x",
        "http://ok.blocked.com/good/1", "x://h#/p", "http://a.b?c://d/e"]
    pages = spark.createDataFrame(list(enumerate(urls)), "host long, url string")
    rules = [hosts.Rule("block", "blocked.com"), hosts.Rule("allow", "blocked.com", "/good/")]
    found = {r.url: r for r in hosts.judge(pages, rules, html=None).collect()}
    assert found["https://cheappills.example/"].verdict == "block"
    assert found["http://green-garden.example/news/item"].verdict == "allow"
    sub = found["HTTP://Sub.Blocked.COM/x/y?q#f"]
    assert (sub.host, sub.path, sub.rule, sub.verdict) == ("sub.blocked.com", "/x/y", "blocked.com/", "block")
    assert found["http://ok.blocked.com/good/1"].rule == "blocked.com/good/"
    assert found["http://notblocked.com/x"].rule is None
    assert (found["x://h#/p"].host, found["x://h#/p"].path) == ("h", "")
    assert (found["http://a.b?c://d/e"].host, found["http://a.b?c://d/e"].path) == ("a.b", "")
    for url in (None, "blocked.com/x"):
        assert (found[url].host, found[url].path, found[url].verdict) == ("", "", "allow")


def test_rare_words_count_in_a_large_table(spark):
    # Made-up urls: 60,000 other words are more frequent than the one that tells.
    def word(i):
        return "".join("bcdfghjklmnpqrstvwxz"[i // 20 ** k % 20] for k in range(4))

    many = [f"http://h-{i}.example/{'/'.join(word(k) for k in range(j, j + 100))}"
            for j in range(0, 60_000, 100) for i in "abc"]
    urls = [*many, "http://casino.example/roulette", "http://x-y.example/roulette", "http://x-y.example/"]
    found = {r.url: r for r in hosts.judge(spark.createDataFrame([(u,) for u in urls], "url string"), html=None).collect()}
    assert found[urls[-2]].odds > found[urls[-1]].odds + 0.5


def test_viterbi_finds_the_words():
    model = hosts.WordModel({"cheap": 50, "pills": 40, "che": 3, "ills": 2, "a": 30})
    assert model.split("cheappills") == ["cheap", "pills"]
    assert "".join(model.split("zzcheapqq")) == "zzcheapqq"


def test_languages_on_held_out_texts(spark):
    # Made-up languages: each strings its own syllables together.
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ein", "ung", "der"], "cc": ["eau", "ion", "que", "le"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60)).capitalize()

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(text(lang), lang) for lang in list(syllables) * 10] + [
        (None, "und"), ("", "und"), ("12 34!", "und"), ("\u00bd 3\u00b2", "und"), ("xqzj wvxq zzkq pxw " * 40, None)]
    found = (spark.createDataFrame(tests, "text string, lang string")
             .withColumn("f", language.identify(F.col("text"), model)).collect())
    for r in found:
        if r.lang is None:
            assert not r.f.accepted  # unlike any language it knows
        else:
            assert r.f.language == r.lang and r.f.accepted == (r.lang != "und") and 0 <= r.f.score <= 1
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert spark.range(1).select(language.identify(F.lit("word"), nothing).alias("f")).first().f.language == "und"


@pytest.mark.parametrize("unknown", ["en", "fr"])
def test_a_language_left_out_of_training_is_rejected(spark, sf001, unknown):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(docs.filter(F.col("lang") != unknown))
    found = (docs.groupBy((F.col("lang") == unknown).alias("unknown"))
             .agg(F.avg(language.identify(F.col("text"), model)["accepted"].cast("int")).alias("accepted")).collect())
    accepted = {r.unknown: r.accepted for r in found}
    assert accepted[True] < 0.1 and accepted[False] > 0.97


def vectors(spark, n=900):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16).round(3).tolist()) for i in range(n)]
    rows += [(n + i, rows[4][1]) for i in range(60)]  # copies of one vector
    odd = [(5000, None), (5020, []), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, rows[0][1]), rows[20]]
    return rows, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")


def nearest(ids, table, k, every):
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        score = table @ table[i]
        out[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -score)) if j != i][:k]
    return out


def listed(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vector_id)
    return out


def test_segment_search_is_exact(spark):
    rows, table = vectors(spark)
    numbers = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024).astype(np.int64)
    expected = nearest(np.array([i for i, _ in rows]), numbers, 10, 100)
    found = segment_search.search(table, F.col("vec_id") % 100 == 0, k=10, block=64).collect()
    assert listed(found) == expected
    assert segment_search.search(table.limit(0), F.lit(True)).count() == 0


def test_graph_search_recall(spark):
    rows, table = vectors(spark)
    exact = np.array([v for _, v in rows], np.float32).astype(float)
    expected = nearest(np.array([i for i, _ in rows]), exact, 10, 20)
    found = listed(neighbour_graph.search(table, F.col("vec_id") % 20 == 0, k=10, shard_size=400, keep=60).collect())
    assert found.keys() == expected.keys() and all(len(v) == 10 for v in found.values())
    hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.9 * 10 * len(expected)
    assert [v for v in found[920] if v == 4 or v >= 900][:3] == [4, 900, 901]  # copies tie and come in order of id
    assert neighbour_graph.search(table.limit(0), F.lit(True)).count() == 0
