"""An adaptive context-mixing range coder for token ids, and token files made of its blocks.

Every id is coded against a mixture of three predictions: how often each id occurred so far (order 0), and the id that
last followed the previous one (order 1) and the previous two (order 2). The two context predictions are weighted by how
often predictions of the same standing have come true. All statistics start afresh in each block and adapt as it is
coded, so a block can be read on its own; its checksum covers the decoded ids.

To work on whole arrays, a block's ids are cut into lanes of equal length that advance together: each step codes one id
of every lane with the statistics gathered up to the step before.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import stored
from pedalflow.llm.token_ids import encoded

_MAGIC = b"CMRC"
_HEADER = struct.Struct("<4sIIII")  # magic, ids, lanes, size of the id range, crc32 of the ids
_U32, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_SLOTS = 1 << 18
_TRUST = 16
_STEP = 24  # weight of one occurrence against the start weight 1 of an id never seen
_TOTAL = 1 << 21  # limit of all counts; with both guesses at most 2**31, so an interval of 2**32 can always be shared out


def _lanes(n: int) -> tuple[int, int]:
    """Number of lanes and their length."""
    length = -(-n // min(4096, max(1, n // 256)))
    return -(-n // length), length


class _Mixture:
    """The adaptive statistics, the same on both sides."""

    def __init__(self, size: int, lanes: int, decoding: bool = False):
        self.decoding = decoding
        self.counts = np.ones(size, np.int64)
        self.recent: list[np.ndarray] = []
        self.step = 0
        # Per context: the id that followed it last, times _TRUST, plus how well that guess stands.
        self.followers = [np.zeros(size, np.int32), np.zeros(_SLOTS, np.int32)]
        self.hits = np.full((2, _TRUST), 0.1)
        self.tries = np.ones((2, _TRUST))
        self.last = np.zeros((2, lanes), np.int64)  # previous id and the one before
        self._refresh()

    def _refresh(self):
        if self.recent:
            self.counts += _STEP * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
            while self.counts.sum() > _TOTAL:
                self.counts = (self.counts + 1) >> 1
        self.below = np.concatenate([np.zeros(1, np.int64), np.cumsum(self.counts)])
        if self.decoding:
            self.holder = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)  # of every place below the total
        chance = np.minimum(self.hits / self.tries, [[15 / 16], [63 / 64]])
        self.odds = (64 * chance / (1 - chance)).astype(np.int64)

    def predict(self, n: int):
        """Guesses of the context predictions for the first ``n`` lanes and their weights beside the counts."""
        one, two = self.last[0, :n], self.last[1, :n]
        self.slots = one, (two * 40503 + one * 2654435 >> 3) & (_SLOTS - 1)
        followers = [f[s] for f, s in zip(self.followers, self.slots)]
        guesses = [f // _TRUST for f in followers]
        self.standing = [f % _TRUST for f in followers]
        total = self.below[-1]
        first = total * self.odds[0][self.standing[0]] >> 6
        second = (total + first) * self.odds[1][self.standing[1]] >> 6
        return guesses, (first, second), total + first + second

    def update(self, ids: np.ndarray, guesses):
        n = len(ids)
        for k in (0, 1):
            hit = guesses[k] == ids
            standing, slot = self.standing[k], self.slots[k]
            self.hits[k] += np.bincount(standing, hit, _TRUST)
            self.tries[k] += np.bincount(standing, minlength=_TRUST)
            self.followers[k][slot] = (np.where(hit | (standing > 1), guesses[k], ids) * _TRUST
                                       + np.where(hit, np.minimum(standing + 1, _TRUST - 1), standing >> 1))
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids
        self.recent.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 16 == 0:
            self._refresh()


def _settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose upper word is final; an interval across a word boundary is cut there."""
    due = np.flatnonzero(width <= _LOW)
    a, w = low[due], width[due]
    across = (a >> _U32) != ((a + w - np.uint64(1)) >> _U32)
    width[due] = np.where(across, (_LOW - (a & _LOW)) + np.uint64(1), w)
    return due


def encode_block(ids: np.ndarray) -> bytes:
    """Code ids (non-negative, below 2**20) into one self-contained block."""
    ids = np.ascontiguousarray(ids, np.int64)
    n, check = len(ids), zlib.crc32(ids.astype("<u4").tobytes())
    if not n:
        return _HEADER.pack(_MAGIC, 0, 0, 0, check)
    lanes, length = _lanes(n)
    size = int(ids.max()) + 1
    table = np.zeros(lanes * length, np.int64)
    table[:n] = ids
    steps = np.ascontiguousarray(table.reshape(lanes, length).T)
    short = n - (lanes - 1) * length  # ids in the last lane
    mix = _Mixture(size, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    out_lane, out_word = [], []
    for t in range(length):
        active = lanes if t < short else lanes - 1
        x = steps[t, :active]
        (g1, g2), (w1, w2), total = mix.predict(active)
        start = mix.below[x] + w1 * (g1 < x) + w2 * (g2 < x)
        share = mix.counts[x] + w1 * (g1 == x) + w2 * (g2 == x)
        lo, wd = low[:active], width[:active]
        unit = wd // total.astype(np.uint64)
        lo += unit * start.astype(np.uint64)
        wd[:] = unit * share.astype(np.uint64)
        due = _settle(lo, wd)
        out_lane.append(due)
        out_word.append(lo[due] >> _U32)
        lo[due] <<= _U32
        wd[due] <<= _U32
        mix.update(x, (g1, g2))
    every = np.arange(lanes)
    lane = np.concatenate([*out_lane, every, every])
    word = np.concatenate([*out_word, low >> _U32, low & _LOW]).astype("<u4")
    return (_HEADER.pack(_MAGIC, n, lanes, size, check) + np.bincount(lane, minlength=lanes).astype("<u4").tobytes()
            + word[np.argsort(lane, kind="stable")].tobytes())


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is damaged."""
    magic, n, lanes, size, check = _HEADER.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a token block")
    if not n:
        return np.zeros(0, np.uint32)
    if _lanes(n)[0] != lanes or len(block) < _HEADER.size + 4 * lanes:
        raise ValueError("damaged token block")
    length = _lanes(n)[1]
    counts = np.frombuffer(block, "<u4", lanes, _HEADER.size).astype(np.int64)
    words = np.frombuffer(block[_HEADER.size + 4 * lanes:] + bytes(8), "<u4").astype(np.uint64)
    if counts.sum() + 2 != len(words):
        raise ValueError("damaged token block")
    at = np.cumsum(counts) - counts
    code = (words[at] << _U32) | words[at + 1]
    at += 2
    steps = np.zeros((length, lanes), np.int64)
    short = n - (lanes - 1) * length
    mix = _Mixture(size, lanes, decoding=True)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for t in range(length):
        active = lanes if t < short else lanes - 1
        (g1, g2), (w1, w2), total = mix.predict(active)
        lo, wd, cd = low[:active], width[:active], code[:active]
        unit = wd // total.astype(np.uint64)
        value = np.minimum(((cd - lo) // unit).astype(np.int64), total - 1)
        # Take the weights of the two guesses out of the value; what is left is a place among the counts.
        same, swap = g1 == g2, g1 > g2
        a, b = np.where(swap, g2, g1), np.where(swap, g1, g2)
        wa, wb = np.where(swap, w2, w1) + same * w2, np.where(swap, w1, w2) * ~same
        for guess, weight in ((a, wa), (b, wb)):
            floor = mix.below[guess]
            past = value >= floor + mix.counts[guess] + weight
            value = np.where(value < floor, value, np.where(past, value - weight, floor))
        x = mix.holder[np.minimum(value, len(mix.holder) - 1)].astype(np.int64)
        start = mix.below[x] + w1 * (g1 < x) + w2 * (g2 < x)
        share = mix.counts[x] + w1 * (g1 == x) + w2 * (g2 == x)
        lo += unit * start.astype(np.uint64)
        wd[:] = unit * share.astype(np.uint64)
        due = _settle(lo, wd)
        lo[due] <<= _U32
        wd[due] <<= _U32
        cd[due] = (cd[due] << _U32) | words[np.minimum(at[due], len(words) - 1)]
        at[due] += 1
        steps[t, :active] = x
        mix.update(x, (g1, g2))
    ids = np.ascontiguousarray(steps.T).reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("the checksum of a token block doesn't match")
    return ids


BLOCKS = "part int, start long, doc_ids array<long>, sizes array<int>, block binary"
TOKENS = "part int, start long, doc_id long, n_tokens long, ids binary"


def write_token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int = 1, block_ids: int = 1 << 20,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts as coded blocks in ascending doc_id order; returns the table of blocks.

    A row holds one block with the doc_ids and sizes of its documents. ``part`` numbers the table's files in order and
    ``start`` counts the ids before the block in its file. A document is never split: a very long one has a block of its
    own size. Each document ends with ``end_id``.

    Null texts count as empty. Rows with equal doc_id are ordered by text, a null doc_id comes first, and an empty table
    gives no blocks. Other columns are ignored.
    """
    schema = docs.sparkSession.createDataFrame([], BLOCKS).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, part = to_arrow_schema(schema), TaskContext.get().partitionId()
        names: list = []
        waiting: list[np.ndarray] = []
        start = size = 0

        def block():
            row = [[part], [start], [list(names)], [[len(w) for w in waiting]], [encode_block(np.concatenate(waiting))]]
            return pa.RecordBatch.from_pydict(dict(zip(arrow.names, row)), schema=arrow)

        for batch in batches:
            for some, texts in encoded(batch, tokenizer_path, end_id):
                for name, ids in zip(some, texts):
                    names.append(name)
                    waiting.append(ids)
                    size += len(ids)
                    if size >= block_ids:
                        yield block()
                        start, size = start + size, 0
                        names.clear()
                        waiting.clear()
        if waiting:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(run, schema), "token_blocks")


def read_token_blocks(blocks: DataFrame) -> DataFrame:
    """Decode a table of blocks: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, names, sizes, block = (batch.column(i)[row] for i in range(5))
                ids = decode_block(block.as_py()).tobytes()
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part.as_py(), np.int32)), pa.array(start.as_py() + ends - sizes),
                     names.values, pa.array(sizes),
                     pa.array([ids[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                    names=["part", "start", "doc_id", "n_tokens", "ids"])

    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = sizes.selectExpr("part", "coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND "
                              "1 PRECEDING), 0) AS before")
    # One row of two numbers per file of the table, however many documents there are.
    return (blocks.select("part", "start", "doc_ids", "sizes", "block").mapInArrow(run, TOKENS)
            .join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
            .select("doc_id", "start", "n_tokens", "ids"))
