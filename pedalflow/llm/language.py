"""Language identification with one interpolated Kneser-Ney character model per language.

The models are fitted on a bounded sample of labelled texts. Spark counts the sample's character grams; the counts, whose
size the sample bounds, become sorted hash arrays: for every gram its log-probability in each language, and for every
context the weight with which each language falls back to shorter contexts. A word is scored on its own, between two
boundary marks, and a text by the sum over its words divided by their characters (its cross-entropy). The language with
the lowest cross-entropy wins.

Rejection is calibrated on all labelled texts that were left out of the counts: a text is rejected when its cross-entropy
lies further above its language's median than nearly all of them, where short texts are allowed more.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.portions import give_back
from pedalflow.llm.tables import stored

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_ORDER = 5
_DISCOUNT = 0.75
_ALPHABET = 1000  # characters that share the probability left for unseen ones
_KEPT = 0.995  # share of a language's own texts that its limit accepts
_PRIME = np.uint64(0x100000001B3)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between boundary marks (0), and how many characters each word predicts."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    text = "\0" + "\0".join(words) + "\0"
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64), sizes


def _grams(codes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the gram of up to ``order`` characters that ends at each predicted character, and of its context.

    A gram never reaches over the boundary mark that opens its word, so the gram's true length may be shorter.
    """
    n = len(codes) - 1
    gram, context = codes[1:] + np.uint64(1), np.zeros(n, np.uint64)
    open_ = np.ones(n, bool)
    weight = np.uint64(1)
    for back in range(1, order):
        before = np.zeros(n, np.uint64)
        before[back - 1:] = codes[:n - back + 1] + np.uint64(1)
        with np.errstate(over="ignore"):
            weight = weight * _PRIME * np.uint64(0x9E3779B1)
            term = np.where(open_ & (before > 0), before * weight, np.uint64(0))
            gram, context = gram + term, context + term
        open_ &= before > 1
    return gram, context


@dataclass
class LanguageModel:
    """Character models of all languages; see the module text."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]  # for each order: sorted hashes, log2-probabilities by language
    contexts: list[tuple[np.ndarray, np.ndarray]]  # for each order: sorted hashes, log2 fallback weights by language
    middle: np.ndarray  # median cross-entropy of each language's own texts
    spread: np.ndarray  # largest allowed excess over it

    def words(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word."""
        codes, sizes = _codes(words)
        n = len(codes) - 1
        bits = np.zeros((n, len(self.languages)))
        left = np.arange(n)
        for order in range(len(self.grams), 0, -1):
            gram, context = _grams(codes, order)
            keys, values = self.grams[order - 1]
            at = np.minimum(np.searchsorted(keys, gram[left]), len(keys) - 1)
            hit = keys[at] == gram[left]
            bits[left[hit]] -= values[at[hit]]
            left = left[~hit]
            if not len(left):
                break
            keys, values = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(keys, context[left]), len(keys) - 1)
            hit = keys[at] == context[left]
            bits[left[hit]] -= values[at[hit]]
        bits[left] += np.log2(_ALPHABET)
        return np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _estimate(counts: dict[str, Counter]) -> tuple[list, list]:
    """Interpolated Kneser-Ney tables from the word counts of each language."""
    languages = list(counts)
    stats: list[dict] = []
    for language in languages:
        words = list(counts[language])
        codes, sizes = _codes(words)
        weight = np.repeat(np.fromiter(counts[language].values(), np.float64, len(words)), sizes)
        orders = [_grams(codes, order) for order in range(1, _ORDER + 1)]
        own = {}
        for order in range(_ORDER, 0, -1):
            gram, context = orders[order - 1]
            keys, first = np.unique(gram, return_index=True)
            if order == _ORDER:
                count = np.bincount(np.searchsorted(keys, gram), weight, len(keys))
            else:  # in how many longer grams it stands
                longer = np.unique(orders[order][0], return_index=True)[1]
                count = np.bincount(np.searchsorted(keys, gram[longer]), minlength=len(keys)).astype(float)
            contexts, of = np.unique(context[first], return_inverse=True)
            total = np.bincount(of, count)
            own[order] = (keys, np.maximum(count - _DISCOUNT, 0) / total[of], contexts,
                          _DISCOUNT * np.bincount(of) / total)
        stats.append({"own": own, "orders": orders})
    grams, fallback = [], []
    shorter: tuple[np.ndarray, np.ndarray] | None = None
    for order in range(1, _ORDER + 1):
        seen = np.concatenate([s["orders"][order - 1][0] for s in stats])
        keys, first = np.unique(seen, return_index=True)
        context = np.concatenate([s["orders"][order - 1][1] for s in stats])[first]
        if shorter is None:
            below = np.full((len(keys), len(languages)), 1 / _ALPHABET)
        else:
            tail = np.concatenate([s["orders"][order - 2][0] for s in stats])[first]
            below = shorter[1][np.searchsorted(shorter[0], tail)]
        contexts = np.unique(context)
        gamma = np.stack([_lookup(s["own"][order][2], s["own"][order][3], contexts, 1.0) for s in stats], axis=1)
        own = np.stack([_lookup(s["own"][order][0], s["own"][order][1], keys, 0.0) for s in stats], axis=1)
        shorter = keys, own + gamma[np.searchsorted(contexts, context)] * below
        grams.append((keys, np.log2(shorter[1]).astype(np.float32)))
        fallback.append((contexts, np.log2(gamma).astype(np.float32)))
    return grams, fallback


def _allowance(size: Column | int):
    """How much more a text of so many characters may stray than a long one."""
    return 1 + 20 / size ** 0.5


def train(labelled: DataFrame, texts_per_language: int = 200, doc_id: str = "doc_id", text: str = "text",
          language: str = "lang") -> LanguageModel:
    """Fit the models on about ``texts_per_language`` texts of each language, chosen by a hash of doc_id and text.

    A tenth of the sample and all texts outside it calibrate rejection. Rows with a null language or without a letter don't
    count; without any usable row the model has no language and every text stays undetermined.
    """
    rows = labelled.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = rows.filter("language IS NOT NULL")
    sizes = rows.groupBy("language").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    number = F.xxhash64("doc", "text")
    counts = ((F.pmod(number, F.lit(1_000_000)) < F.col("share") * 1_000_000)
              & (F.pmod(F.xxhash64("text", "doc"), F.lit(10)) != 0))
    dealt = rows.join(F.broadcast(sizes), "language").select("language", "text", counts.alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, body in zip(*(batch.column(i).to_pylist() for i in range(2))):
                words[lang].update(_WORD.findall((body or "").lower()))
            rows_ = [(lang, word, n) for lang, found in words.items() for word, n in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows_) if rows_ else [[]] * 3, (pa.string(), pa.string(), pa.int64()))],
                names=["language", "word", "times"])

    counted = (dealt.filter("counts").select("language", "text").mapInArrow(run, "language string, word string, times long")
               .groupBy("language", "word").agg(F.sum("times").alias("times")))
    model = _fit(counted.toPandas().sort_values(["language", "word"]))
    return _calibrated(model, dealt.filter("NOT counts")) if model.languages else model


def _fit(table: pd.DataFrame) -> LanguageModel:
    """The models, which accept every text as yet."""
    counts = {lang: Counter(dict(zip(g["word"], g["times"]))) for lang, g in table.groupby("language")}
    if not counts:
        return LanguageModel([], [], [], np.zeros(0), np.zeros(0))
    return LanguageModel(list(counts), *_estimate(counts), np.zeros(len(counts)), np.full(len(counts), np.inf))


def _calibrated(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """The model with each language's limit: what nearly all of its own texts that the models recognise keep to.

    The quantile of few texts lies too low, so the limit is wider the fewer there are. A language without any takes the
    widest limit of the others.
    """
    texts = stored(labelled.select("language", _judged(F.col("text"), model, 100_000).alias("found")), "text_entropies")
    texts = texts.filter("found.language = language").select("language", "found.entropy", "found.size")
    middles = texts.groupBy("language").agg(F.percentile_approx("entropy", 0.5, 10_000).alias("middle"))
    excess = F.abs(F.col("entropy") - F.col("middle")) / _allowance(F.col("size"))
    limits = (texts.join(F.broadcast(middles), "language").groupBy("language", "middle")
              .agg(F.percentile_approx(excess, _KEPT, 10_000).alias("limit"), F.count("*").alias("n")).collect())
    found = {r["language"]: (r["middle"], r["limit"] * (1 + 3 / r["n"] ** 0.5)) for r in limits if r["n"] > 1}
    widest = tuple(map(max, zip(*found.values()))) if found else (0.0, np.inf)
    middle, spread = zip(*(found.get(lang, widest) for lang in model.languages))
    return replace(model, middle=np.array(middle), spread=np.array(spread))


def identify(text: Column, model: LanguageModel, remembered: int = 100_000) -> Column:
    """``language``, ``score`` and ``accepted`` of a text column.

    ``language`` is ``und`` for null texts and texts without a letter; these are not accepted and score 0. ``score`` is
    the share of the chosen language when the cross-entropies compete (1: no other comes near). Ties go to the language
    first in order. ``remembered`` bounds the words whose score a task keeps.
    """
    found = _judged(text, model, remembered)
    return F.struct(found["language"].alias("language"), found["score"].alias("score"), found["accepted"].alias("accepted"))


def _judged(text: Column, model: LanguageModel, remembered: int) -> Column:
    """What :func:`identify` returns, the text's cross-entropy in the chosen language and its size in characters."""
    memory = _Memory(model)

    @F.arrow_udf("language string, score double, accepted boolean, entropy double, size long")
    def of(texts: pa.Array) -> pa.Array:
        found = [memory.judged(t) for at in range(0, len(texts), 500)
                 for t in memory.read(texts.slice(at, 500).to_pylist(), remembered)]
        give_back()
        kinds = (pa.string(), pa.float64(), pa.bool_(), pa.float64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(zip(*found) if found else [()] * 5, kinds)],
                                          names=["language", "score", "accepted", "entropy", "size"])

    return of(text)


class _Memory:
    """A model with the scores of the words that a task has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.index: dict[str, int] = {}
        self.bits = np.zeros((0, len(model.languages)), np.float32)

    def read(self, texts: list[str | None], remembered: int) -> list[list[str]]:
        """The words of each text, all of them scored."""
        if len(self.index) > remembered:
            self.__init__(self.model)
        words = [_WORD.findall((t or "").lower()) for t in texts]
        new = sorted(set().union(*words).difference(self.index))
        if new and self.model.languages:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.bits = np.concatenate([self.bits, self.model.words(new).astype(np.float32)])
        return words

    def judged(self, words: list[str]) -> tuple[str, float, bool, float, int]:
        model = self.model
        if not model.languages or not any(c.isalpha() for w in words for c in w):  # a word may be a fraction sign only
            return UNDETERMINED, 0.0, False, 0.0, 0
        size = sum(map(len, words)) + len(words)
        entropy = self.bits[[self.index[w] for w in words]].sum(axis=0, dtype=np.float64) / size
        best = int(entropy.argmin())
        share = np.exp2((entropy[best] - entropy) * min(size, 20))
        accepted = entropy[best] - model.middle[best] <= model.spread[best] * _allowance(size)
        return model.languages[best], float(1 / share.sum()), bool(accepted), float(entropy[best]), size
