"""Judging urls by rules and by the words that their hosts and paths are made of.

Host names run words together. A unigram word model, counted over the titles, paths and hyphenated host names of all pages,
splits them: the Viterbi algorithm finds the split with the highest probability. A multinomial naive Bayes model then
weighs the words. Its examples are the pages themselves: urls that contain a word from a short list of unwanted words, or
that the caller knows to be unwanted, teach one class and all others the other, so words that go along with unwanted ones
count as well. Each word counts once per host, however many pages a host has. Smoothing adds every word to both classes in
proportion to their sizes, so a word without evidence weighs nothing, however rare it is.

Both models hold every word, however rare. Their tables stay in Spark, and runs of letters and urls look up their words by
joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import stored

# Words that mark unwanted sites: adult content, gambling, pill and loan offers, link farms and trackers.
UNWANTED = ("adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "loans", "nude", "pills",
            "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LONGEST = 63  # of a host's label; longer runs of letters occur in paths only and stay whole
_EXAMPLES = 10  # hosts that each listed word counts for beforehand


@dataclass(frozen=True)
class Rule:
    """Block or allow a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null and for urls without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], value: str) -> Column:
    """``value`` (``name`` or ``verdict``) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


class WordModel:
    """Unigram word probabilities and the best split of a run of letters.

    ``total`` is the sum of all counts, if ``counts`` holds only the words that a run can contain.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total)

    def split(self, letters: str) -> list[str]:
        """The most probable words; an unknown stretch costs more the longer it is."""
        if len(letters) > _LONGEST:
            return [letters]
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            options = []
            for start in range(end):
                word = letters[start:end]
                cost = self.cost.get(word, self.unknown + 2.3 * len(word))
                options.append((best[start][0] + cost, start))
            best.append(min(options))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return words[::-1]


def count_words(pages: DataFrame, host: Column, path: Column, title: Column) -> DataFrame:
    """``word`` and ``n`` over titles, paths and hyphenated host labels, where words stand apart."""
    apart = F.concat_ws(" ", F.array_join(F.filter(F.split(host, r"\."), lambda x: x.contains("-")), " "), path, title)
    words = F.regexp_extract_all(F.lower(apart), F.lit("([a-z]+)"), F.lit(1))
    return (pages.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")))


def split_runs(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """``run`` and its ``words`` for every row of ``runs``, by the word counts in ``counts``."""
    total = counts.agg(F.sum("n")).first()[0] or 0

    @F.arrow_udf("array<string>")
    def candidates(column: pa.Array) -> pa.Array:
        return pa.array([list({r[i:j] for i in range(len(r)) for j in range(i + 1, len(r) + 1)})
                         if len(r) <= _LONGEST else [] for r in column.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("array<string>")
    def split(column: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([WordModel({f["word"]: f["n"] for f in words or ()}, total).split(run)
                         for run, words in zip(column.to_pylist(), found.to_pylist())], pa.list_(pa.string()))

    found = (runs.select("run", F.explode(candidates("run")).alias("word")).join(counts, "word")
             .groupBy("run").agg(F.collect_list(F.struct("word", "n")).alias("found")))
    return runs.join(found, "run", "left").select("run", split("run", "found").alias("words"))


def word_weights(words: DataFrame, unwanted: Iterable[str]) -> DataFrame:
    """``word`` and ``weight``, its log-odds of an unwanted page.

    ``words`` has ``url``, ``host``, ``word`` and ``known``, which is true for urls known to be unwanted."""
    listed = F.col("word").isin(*unwanted) if unwanted else F.lit(False)
    urls = words.groupBy("url").agg(F.max(listed | F.col("known")).alias("bad"))
    tally = stored(words.join(urls, "url").select("host", "bad", "word").distinct().groupBy("word")
                   .agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.sum((~F.col("bad")).cast("long")).alias("good")),
                   "word_tally")
    all_bad, all_good = tally.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    beforehand = F.when(listed, _EXAMPLES).otherwise(0)
    return tally.select("word", (F.log(F.col("bad") + beforehand + 1)
                                 - F.log(F.col("good") * (all_bad / max(all_good, 1)) + 1)).alias("weight"))


def judge(pages: DataFrame, rules: Sequence[Rule] = (), unwanted: Iterable[str] = UNWANTED, url: str = "url",
          html: str | None = "html", known: Column | None = None, least_odds: float = 1.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (block or allow) and ``odds`` to every page.

    The longest fitting rule decides; without one the words do, and block a page whose ``odds`` exceed ``least_odds``.
    ``odds`` is the log-odds of an unwanted page by its words, whatever the rules say. ``known`` is true for pages that are known
    to be unwanted; it teaches the words beside the list ``unwanted``, and a null in it is false.

    Null urls and urls without ``://`` have an empty host and path; like all urls without words they are allowed. Repeated
    rows are judged alike, an empty table gives no rows, and existing columns with the added names are replaced.
    """
    unwanted = sorted(set(unwanted))
    host, path = host_and_path(F.col(url))
    title = F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"(?is)<title[^>]*>(.*?)</title>", 1) if html else F.lit("")
    listed = pages.sparkSession.createDataFrame([(w, None) for w in unwanted], "word string, n long")
    counts = stored(count_words(pages, host, path, title).unionByName(listed).groupBy("word")
                    .agg(F.coalesce(F.max("n"), F.lit(10)).alias("n")), "word_counts")

    marked = F.lit(False) if known is None else F.coalesce(known, F.lit(False))
    urls = stored(pages.select(host.alias("host"), path.alias("path"), marked.alias("known")).groupBy("host", "path")
                  .agg(F.max("known").alias("known")).withColumn("url", F.monotonically_increasing_id()), "urls")
    letters = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit("([a-z]+)"), F.lit(1))
    runs = urls.select("url", "host", "known", F.explode(letters).alias("run"))
    split = stored(split_runs(stored(runs.select("run").distinct(), "letter_runs"), counts), "split_runs")
    words = stored(runs.join(split, "run").select("url", "host", "known", F.explode("words").alias("word")), "url_words")
    # Rounded, as the order of a sum varies from run to run.
    odds = (words.join(word_weights(words, unwanted), "word").groupBy("url").agg(F.round(F.sum("weight"), 9).alias("_odds"))
            .join(urls, "url").select(F.col("host").alias("_host"), F.col("path").alias("_path"), "_odds"))

    named = pages.withColumns({"host": host, "path": path})
    host, path = F.col("host"), F.col("path")
    judged = (named.join(odds, (host == F.col("_host")) & (path == F.col("_path")), "left")
              .withColumns({"rule": matching_rule(host, path, rules, "name"), "odds": F.coalesce("_odds", F.lit(0.0))})
              .drop("_host", "_path", "_odds"))
    by_words = F.when(F.col("odds") > least_odds, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(matching_rule(host, path, rules, "verdict"), by_words))
