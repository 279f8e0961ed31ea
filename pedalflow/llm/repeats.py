"""Repeated passages across documents, by seed and extend.

Seed: winnowing picks, for every run of ``window`` words, the least hash among its ``anchor``-word grams. Equal runs pick
the same anchor, so two documents that share a run meet when the documents are joined on anchors. The neighbourhood of an
anchor is the stretch of text covered by all runs that picked it.

Extend: where a whole neighbourhood also stands in an earlier document, it is a repeat at once. Where the
neighbourhoods of one anchor differ, that is at the ends of a shared passage, the match is extended word by word
from the anchor, to the left and to the right, as long as the run at that place also stands in an earlier document.
Overlapping matches merge into maximal repeats, none shorter than ``window`` words.

Both steps aggregate the earliest document per anchor, so a passage that stands in very many documents costs one row per
place and no pairs of documents are formed. Two hashes (anchor and text) must agree, 128 bits in all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.portions import give_back
from pedalflow.llm.tables import stored

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LAST = (1 << 63) - 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, np.uint64(base))
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class _WordHashes(dict):
    """Hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class _Text:
    """Hashes of any stretch of one text's words."""

    def __init__(self, text: str | None, seen: _WordHashes):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        self.size = len(words)
        up, self._down = _powers(1 << max(16, self.size.bit_length()))
        values = np.fromiter((seen[w] for w in words), np.uint64, self.size)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:self.size], dtype=np.uint64)])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        h = (self._sums[start + length] - self._sums[start]) * self._down[start]
        h = (h ^ (h >> np.uint64(29))) * _MIX
        return h ^ (h >> np.uint64(32))


def _anchors(text: _Text, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, neighbourhood hash, first run and number of runs, for each anchor of a text."""
    grams = text.hashes(np.arange(text.size - anchor + 1), anchor)
    views = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1)
    at = views.argmin(axis=1) + np.arange(len(views))
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    runs = np.diff(np.append(first, len(at)))
    return grams[at[first]], text.hashes(first, runs - 1 + window) + runs.astype(np.uint64), first, runs


def _seeds(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _WordHashes()
        for batch in batches:
            give_back()
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns: list[list] = [[] for _ in range(6)]
                for doc, version, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                    t = _Text(text, seen)
                    if t.size >= window:
                        found = _anchors(t, window, anchor)
                        n = len(found[0])
                        for column, x in zip(columns, (np.full(n, doc), np.full(n, version), *found)):
                            column.append(x)
                if columns[0]:
                    kinds = (np.int64, np.int64, np.uint64, np.uint64, np.int32, np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c).astype(k).view(np.int64 if k == np.uint64 else k))
                         for c, k in zip(columns, kinds)], names=["doc", "version", "anchor", "around", "first", "runs"])

    return docs.mapInArrow(run, "doc long, version long, anchor long, around long, first int, runs int")


def _extended(docs: DataFrame, window: int) -> DataFrame:
    """Every run of the given neighbourhoods: ``places`` lists them per document as (anchor, first, runs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _WordHashes()
        for batch in batches:
            give_back()
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                columns: list[list] = [[] for _ in range(5)]
                for doc, version, text, places in zip(*(part.column(i).to_pylist() for i in range(4))):
                    t = _Text(text, seen)
                    start = np.concatenate([np.arange(p["first"], p["first"] + p["runs"]) for p in places])
                    anchors = np.repeat(np.array([p["anchor"] for p in places], np.int64), [p["runs"] for p in places])
                    n = len(start)
                    for column, x in zip(columns, (np.full(n, doc), np.full(n, version), anchors,
                                                   t.hashes(start, window).view(np.int64), start.astype(np.int32))):
                        column.append(x)
                if columns[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                     names=["doc", "version", "anchor", "run", "first"])

    return docs.mapInArrow(run, "doc long, version long, anchor long, run long, first int")


_WORD = re.compile(rb"[^ \t-\r]+")


def _without(text: bytes, keep: np.ndarray) -> bytes:
    """The text without the words that are not kept and the white space after them; all else stays as it is."""
    starts = np.append([m.start() for m in _WORD.finditer(text)], len(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~keep, [False]])))
    at = starts[edges].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *at[1::2]], [*at[::2], len(text)]))


def _cut(text: Column, spans: Column, layout: bool) -> Column:
    """The words of a text and those that no span covers."""

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def of(texts: pa.Array, covered: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for t, c in zip(texts, covered):
            whole = (t.as_py() or "").encode("utf-8", "surrogatepass")
            words = whole.split()
            counts.append(len(words))
            spans_ = c.as_py()
            if spans_:
                keep = np.ones(len(words), bool)
                for s in spans_:
                    keep[s["first"]:s["last"]] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
                whole = _without(whole, keep) if layout else whole
            removed.append(counts[-1] - len(words))
            kept.append(whole if layout else b" ".join(words))
        give_back()
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept"])

    # Else a filter on the result would cut every text a second time, in a Python process of its own.
    return of.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, window: int = 50, anchor: int = 8, doc_id: str = "doc_id",
                   text: str = "text", layout: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` to ``docs``: the text without passages of earlier documents.

    A word is removed if a run of ``window`` words that covers it also starts in a document with a smaller doc_id.
    ``kept`` joins the remaining words by one space, or with ``layout`` leaves their own white space and line breaks. Runs are
    judged on the texts as given.

    Null texts have no words. Repeated rows, and different texts under one doc_id, are kept apart and don't count as
    earlier than each other; a null doc_id counts as later than all others. Shorter texts and an empty table pass
    unchanged. Existing columns with the added names are replaced.
    """
    keyed = docs.withColumns({"_doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)),
                              "_version": F.xxhash64(F.col(text))})
    texts = keyed.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"), F.col(text).alias("text"))
    seeds = stored(_seeds(texts, window, anchor), "anchors")

    places = seeds.groupBy("anchor", "around").agg(F.min("doc").alias("owner"), F.max("doc").alias("latest"))
    variants = places.groupBy("anchor").agg((F.count("*") > 1).alias("differ"), F.max("latest").alias("last"),
                                            F.min("owner").alias("earliest")).filter("last > earliest")
    shared = stored(places.join(variants, "anchor").select("anchor", "around", "owner", "latest", "differ"),
                    "shared_anchors")

    whole = (seeds.join(shared.filter("latest > owner").select("anchor", "around", "owner"), ["anchor", "around"])
             .filter("doc > owner").select("doc", "version", "first", (F.col("first") + F.col("runs") + window - 1)
                                           .alias("last")))
    # The earliest document of a neighbourhood extends it at every place where it stands there; later ones are whole repeats.
    ends = (seeds.join(shared.filter("differ").select("anchor", "around", F.col("owner").alias("doc")),
                       ["anchor", "around", "doc"])
            .groupBy("doc", "version").agg(F.collect_set(F.struct("anchor", "first", "runs")).alias("places")))
    runs = stored(_extended(texts.join(ends, ["doc", "version"]).select("doc", "version", "text", "places"), window),
                  "passage_ends")
    earliest = (runs.groupBy("anchor", "run").agg(F.min("doc").alias("owner"), F.max("doc").alias("latest"))
                .filter("latest > owner").drop("latest"))
    stepped = (runs.join(earliest, ["anchor", "run"]).filter("doc > owner")
               .select("doc", "version", "first", (F.col("first") + window).alias("last")))

    spans = (whole.unionByName(stepped).groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
             .agg(F.collect_set(F.struct("first", "last")).alias("_spans")))
    cut = keyed.join(spans, ["_doc", "_version"], "left").withColumn("_cut", _cut(F.col(text), F.col("_spans"), layout))
    return (cut.withColumns({c: F.col(f"_cut.{c}") for c in ("n_words", "n_removed", "kept")})
            .drop("_doc", "_version", "_spans", "_cut"))
