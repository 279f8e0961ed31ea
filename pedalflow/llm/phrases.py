"""Phrases that a corpus uses as fixed expressions, mined from stripes.

A stripe belongs to a prefix of up to three words and counts which words follow it. Tasks build the stripes of their texts
in whole arrays, and Spark merges them element by element. The merged stripes give all that is needed:

- an entry is a phrase, a word longer than its prefix, with its count;
- how often a prefix occurs in all is its own entry in the stripe of the prefix before it;
- the largest entries that extend a phrase to the right or to the left tell whether a longer phrase stands for it.

A phrase is frequent only if all its words, pairs and triples are. These are counted first, pairs and triples by a hash, and
marked in bitmaps of fixed largest size that every task gets. So the stripes hold few rare phrases, however many of the pairs
of a large corpus are frequent. Where hashes meet or a bitmap is too small for a corpus, rare phrases get through to the
merge, which counts them exactly and drops them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.portions import portions, slices, text_bytes
from pedalflow.llm.tables import stored

_STRIPES = "lang string, prefix string, next array<string>, counts array<long>"
_PAGE_BYTES = 4096  # of a bitmap that Spark builds
# Odd multipliers that tell the places of a phrase apart in its hash.
_PLACES = (1, 1_000_003, 69_069, 2_654_435)

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BLANKS = np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class _Words:
    """All words of a portion of texts, as codes into the list of distinct words."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        inside = ~(_BREAKS | _BLANKS)[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = offsets[:-1][np.diff(offsets) > 0]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        coded = slices(data[inside], np.cumsum(inside, dtype=np.int32)[starts] - 1).dictionary_encode()
        self.words = coded.dictionary.cast(pa.string())
        self.codes = coded.indices.to_numpy().astype(np.int64)
        piece = np.cumsum(_BREAKS[data], dtype=np.int32)[starts]
        text = np.searchsorted(offsets, starts, side="right") - 1
        lang = pc.fill_null(langs, "und").dictionary_encode()
        self.langs, self.lang = lang.dictionary, lang.indices.to_numpy().astype(np.int64)[text]
        #: Whether a word continues the piece of the word before it.
        self.goes_on = np.zeros(len(starts), bool)
        self.goes_on[1:] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        self._hashes = None

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """A number for the language and the ``length`` words from each position in ``at``."""
        if self._hashes is None:
            self._hashes = [np.fromiter(map(zlib.crc32, table.cast(pa.binary()).to_pylist()), np.int64, len(table))
                            for table in (self.langs, self.words)]
        lang, word = self._hashes
        return lang[self.lang[at]] * _PLACES[0] + sum(word[self.codes[at + k]] * _PLACES[k + 1] for k in range(length))


def _hash(lang: Column, word: Column) -> Column:
    """The number that :meth:`_Words.hashes` gives for a single word."""
    return F.crc32(lang.cast("binary")) * _PLACES[0] + F.crc32(word.cast("binary")) * _PLACES[1]


def _marked(phrases: DataFrame, hashes: Column, most_bits: int) -> np.ndarray:
    """A bitmap of the hashes of ``phrases``: 16 bits for each, ``most_bits`` (a power of two) at most."""
    bits = min(most_bits, max(8 * _PAGE_BYTES, 1 << (16 * phrases.count()).bit_length()))
    place = F.pmod(hashes, F.lit(bits)) + 1  # Spark numbers the bits from 1
    pages = (phrases.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks")).collect())
    bitmap = np.zeros((bits // 8 // _PAGE_BYTES, _PAGE_BYTES), np.uint8)
    for page, marks in pages:
        bitmap[page - 1] = np.frombuffer(marks, np.uint8)
    return bitmap.reshape(-1)


def _is_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % (8 * len(bitmap))
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _stripes(found: _Words, at: np.ndarray, length: int, arrow: pa.Schema) -> pa.RecordBatch:
    """Stripes of the prefixes of ``length`` words from each position in ``at``."""
    size = len(found.words)
    prefix = found.lang[at]
    for k in range(length):
        prefix = prefix * size + found.codes[at + k]
        if k:  # numbered anew, so that the numbers stay small
            prefix = np.unique(prefix, return_inverse=True)[1]
    entries, first, counts = np.unique(prefix * size + found.codes[at + length], return_index=True, return_counts=True)
    begins = np.flatnonzero(np.diff(entries // max(size, 1), prepend=-1))
    example = at[first[begins]]
    names = [found.words.take(pa.array(found.codes[example + k])) for k in range(length)]
    offsets = pa.array(np.append(begins, len(entries)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        found.langs.take(pa.array(found.lang[example])),
        pc.binary_join_element_wise(*names, " ") if names else pa.array([""] * len(begins), pa.string()),
        pa.ListArray.from_arrays(offsets, found.words.take(pa.array(found.codes[at[first] + length]))),
        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))], schema=arrow)


def _begins(found: _Words, most: int, marks: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Where the phrases of 1, 2, ... ``most`` words begin that lie in one piece and have only marked parts.

    ``marks`` holds a bitmap for each length that has been counted, from single words on."""
    ends = np.ones(len(found.codes), bool)
    for length in range(1, most + 1):
        if length > 1:
            ends[1:] &= ends[:-1]
            ends[:1] = False
            ends &= found.goes_on
        begins = np.flatnonzero(ends) - length + 1
        if length <= len(marks):
            known = _is_marked(marks[length - 1], found.hashes(begins, length))
            ends[begins + length - 1] = known
            begins = begins[known]
        yield begins


def _hash_counts(texts: DataFrame, length: int, marks: Sequence[np.ndarray]) -> DataFrame:
    """How often the phrases of ``length`` words with only marked parts occur, by their hash."""

    def of_portion(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = _Words(rows.column(0), rows.column(1))
        *_, begins = _begins(found, length, marks)
        hashes, counts = np.unique(found.hashes(begins, length), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts)], names=["hash", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(of_portion, portions(batch, text=1, at_once=1 << 21))

    return texts.mapInArrow(run, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def _merged(texts: DataFrame, lengths: Sequence[int], marks: Sequence[np.ndarray] = ()) -> DataFrame:
    """Entries ``(lang, prefix, next, count)`` of the merged stripes of prefixes of the given lengths.

    Only phrases with marked parts are counted, as far as there are bitmaps in ``marks``."""
    schema = texts.sparkSession.createDataFrame([], _STRIPES).schema

    def of_portion(rows: pa.RecordBatch, arrow: pa.Schema) -> list[pa.RecordBatch]:
        found = _Words(rows.column(0), rows.column(1))
        begins = enumerate(_begins(found, max(lengths) + 1, marks))
        return [_stripes(found, at, length, arrow) for length, at in begins if length in lengths]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for rows in portions(batch, text=1, at_once=1 << 21):
                yield from of_portion(rows, arrow)

    entry = F.explode(F.arrays_zip("next", "counts")).alias("entry")
    return (texts.mapInArrow(run, schema).select("lang", "prefix", entry)
            .groupBy("lang", "prefix", F.col("entry.next").alias("next")).agg(F.sum("entry.counts").alias("count")))


def _exact(count: Column) -> Column:
    """For products that may pass 64 bits."""
    return count.cast("decimal(20,0)")


def mine(docs: DataFrame, least: int = 30, covered_percent: int = 80, top: int = 2000, lang: str = "lang",
         text: str = "text", most_bits: int = 1 << 26) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that hold together best.

    Texts are lower-cased (A to Z) and cut at punctuation and line breaks; a phrase lies within one piece. It needs ``least``
    occurrences. Its score is that of its weakest cut into two parts: two million times its count over the counts of both
    parts. A phrase goes when a longer one that contains it has ``covered_percent`` or more of its occurrences.

    Returns lang, rank, phrase, the counts ``a`` of the phrase and ``l`` and ``r`` of the two parts, the number ``n`` of
    words in the language, and score. Equal scores are ordered by count, then by phrase. A null language is ``und``, a null
    text is empty, repeated rows count as often as they occur, an empty table gives no rows, and other columns are ignored.
    ``most_bits`` bounds the bitmaps sent to the tasks.
    """
    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    words = stored(_merged(texts, [0]), "phrase_words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = F.col("count") >= least
    marks = [_marked(words.filter(frequent), _hash(F.col("lang"), F.col("next")), most_bits)]
    for length in (2, 3):
        counted = stored(_hash_counts(texts, length, marks).filter(frequent), f"phrases_of_{length}")
        marks.append(_marked(counted, F.col("hash"), most_bits))
    longer = _merged(texts, [1, 2, 3], marks).filter(frequent)
    entries = stored(words.filter(frequent).unionByName(longer).select(
        "lang", F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"),
        "prefix", F.col("count").alias("a")), "phrase_stripes")

    phrases = entries.filter(F.col("prefix") != "")
    to_the_right = phrases.select("lang", F.col("prefix").alias("phrase"), "a")
    to_the_left = phrases.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "a")
    covering = to_the_right.unionByName(to_the_left).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * covered_percent
    alone = phrases.join(covering, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    cuts = F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)).alias("k")
    parts = alone.select("lang", "phrase", "a", cuts).withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    parts = parts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(entries.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = (parts.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return (best.join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")))
