"""Words of urls: what they weigh, and which pages they block."""

import math

from pyspark.sql import functions as F

from pedalflow.llm import hosts


def judged(spark, urls, **options):
    pages = spark.createDataFrame(urls, "url string, flagged boolean")
    return {r.url: r for r in hosts.judge(pages, html=None, **options).collect()}


def test_weights_match_a_direct_count(spark):
    rows = [(1, "a", "casino", False), (1, "a", "free", False), (2, "a", "free", False), (2, "a", "garden", False),
            (3, "b", "garden", False), (4, "c", "free", True), (5, "d", "rare", False), (5, "d", "rare", False)]
    found = {r.word: r.weight for r in hosts.word_weights(
        spark.createDataFrame(rows, "url long, host string, word string, known boolean"), ["casino"]).collect()}
    bad, good = {"casino": 1, "free": 2}, {"free": 1, "garden": 2, "rare": 1}  # hosts that each word occurs on
    for word, weight in found.items():
        expected = good.get(word, 0) * sum(bad.values()) / sum(good.values())
        examples = 10 if word == "casino" else 0
        assert math.isclose(weight, math.log((bad.get(word, 0) + examples + 1) / (expected + 1)), abs_tol=1e-12), word


def test_only_pages_with_telling_words_are_blocked(spark):
    # Made-up urls: one rare word and one long compound among many ordinary pages.
    long = "donaudampfschifffahrtsgesellschaft"
    urls = [(f"http://site-{'abcdefghij'[i % 10]}.example/news/{i}", None) for i in range(2000)]
    odd = [("http://site-a.example/news/kindergarten", None), (f"http://{long}.example/", None),
           (f"http://x.example/{'q' * 5000}", None)]
    assert {r.verdict for r in judged(spark, urls + odd).values()} == {"allow"}
    found = judged(spark, [*urls, *odd, ("http://freecasino.example/", None)])
    assert [u for u, r in found.items() if r.verdict == "block"] == ["http://freecasino.example/"]


def test_known_pages_teach_their_words(spark):
    # Made-up urls: nothing on the list, but some pages are flagged.
    urls = [(f"http://cheap-watches.shop{c}.example/offer", True) for c in "abcdefghijkl"]
    urls += [(f"http://city-library.town{c}.example/offer", False) for c in "abcdefghijkl"] + [("http://cheapwatches.example/", None)]
    found = judged(spark, urls, known=F.col("flagged"))
    assert found["http://cheapwatches.example/"].verdict == "block"
    assert found["http://city-library.towna.example/offer"].verdict == "allow"


def test_long_words_are_found_whole():
    long = "donaudampfschifffahrtsgesellschaft"
    assert hosts.WordModel({long: 3, "donau": 5, "info": 9}).split(long + "info") == [long, "info"]
