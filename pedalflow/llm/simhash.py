"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has one bit per position, set when more than half of the document's shingle hashes have it set.
Every distinct fingerprint gets a table of its Hamming distances to a fixed set of reference fingerprints (pivots). By
the triangle inequality two fingerprints within ``max_bits`` differ by at most that much in every distance, so pairs with
a larger coordinate difference are discarded and only the survivors are compared bit by bit.

Pairs are only formed between fingerprints that agree on half of six bit groups: with three differing bits at least
three groups agree, so no link is lost and no all-pairs comparison is needed. Copies share one fingerprint, so
groups of any size cost one row.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.components import components
from pedalflow.llm.portions import give_back
from pedalflow.llm.tables import stored

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
PIVOTS = 16
_MASK = (1 << 64) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit fingerprint of one text as a signed integer; 0 without words."""
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(LOWER).split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    ends = [*spaces[words_per_shingle - 1:], len(joined)]
    starts = [0, *(s + 1 for s in spaces[:len(ends) - 1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype=np.uint64)
    ones = np.add.reduce(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(text: Column, words_per_shingle: int = 3) -> Column:
    """Fingerprints of a text column; null and word-free texts give 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        give_back()
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return of(text)


def _pivot_table(print_: Column) -> list[Column]:
    """Distances to the pivots, eight per long: each takes one byte."""
    rng = random.Random(64)
    longs = []
    for _ in range(0, PIVOTS, 8):
        packed = F.lit(0).cast("long")
        for k in range(8):
            distance = F.bit_count(print_.bitwiseXOR(F.lit(_signed(rng.getrandbits(64))))).cast("long")
            packed = packed.bitwiseOR(F.shiftleft(distance, 8 * k))
        longs.append(packed)
    return longs


def _may_match(left: str, right: str, max_bits: int) -> str:
    return " AND ".join(
        f"abs(({left}.p{i} >> {8 * k} & 127) - ({right}.p{i} >> {8 * k} & 127)) <= {max_bits}"
        for i in range(PIVOTS // 8) for k in range(8))


def _group_masks(max_bits: int) -> list[int]:
    """Masks over the unions of half of ``2 * max_bits`` bit groups: any ``max_bits`` differing bits spare one."""
    groups = 2 * max_bits
    bounds = [64 * g // groups for g in range(groups + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in itertools.pairwise(bounds)]
    return [_signed(sum(c) & _MASK) for c in itertools.combinations(masks, groups - max_bits)]


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_bits`` bits; ``prints`` has one row per
    distinct fingerprint, ``print``."""
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    masks = _group_masks(max_bits)
    keys = F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])
    table = (prints.select("print",
                           *[p.alias(f"p{i}") for i, p in enumerate(_pivot_table(F.col("print")))],
                           F.posexplode(keys).alias("mask", "key")))
    survivors = F.expr(f"x.print < y.print AND {_may_match('x', 'y', max_bits)} "
                       f"AND bit_count(x.print ^ y.print) <= {max_bits}")
    x, y = table.alias("x"), table.alias("y")
    return (x.join(y, (F.col("x.mask") == F.col("y.mask")) & (F.col("x.key") == F.col("y.key")) & survivors)
            .select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``version`` (a hash of the text), ``print`` (its fingerprint), ``component_id``
    and ``group`` (one fingerprint that stands for the component).

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``max_bits`` differing bits.
    Null and word-free texts have fingerprint 0 and link like any other. A repeated row gives a repeated result, different
    texts under one doc_id are different documents, and a null doc_id counts only where a group has no other. An empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    prints = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("version"),
                                fingerprints(F.col(text), words_per_shingle).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = components(links(distinct.select("print"), max_bits))
    grouped = (distinct.join(linked, F.col("print") == F.col("node"), "left")
               .select("print", "first", F.coalesce("component", "print").alias("group")))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.join(least, "group").select("print", "group", "component_id"), "print")
            .select("doc_id", "version", "print", "component_id", "group"))


def one_of_each(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one with the smallest doc_id."""
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "version")
    kept = (near_duplicates(docs, words_per_shingle, max_bits, doc_id, text).groupBy("group").agg(F.min(first).alias("kept"))
            .select(F.col("kept.doc_id").alias("_doc"), F.col("kept.version").alias("_version")))
    keyed = docs.withColumns({"_key": F.col(doc_id).cast("long"), "_text": F.xxhash64(F.col(text))})
    return (keyed.join(kept, F.col("_key").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_version")), "left_semi")
            .dropDuplicates(["_key", "_text"]).select(*docs.columns))
