"""Hierarchical packing of documents into training sequences of several lengths.

Each document is routed to the shortest sequence length (tier) that holds it; what exceeds the longest tier is cut into
full windows first. Every tier is packed on its own, and the gap that a document leaves in its window is filled with
whole documents of shorter tiers, the last of them cut to close the gap exactly. A sequence is therefore full, and only
the last one of each input partition can need padding. Sequences are then dealt to step groups, tiers in turn by their
share, so that groups hold the same number of tokens and about as many long windows; a partition's last group may be smaller.

Packing streams over the partitions of the input: no shuffle, and memory holds one batch of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.token_ids import encoded

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tier int, "
          "step_id long, ids binary")
_PARTITION_SHIFT = 33


class _Packer:
    """Packs fragments ``(doc_id, start, doc_tokens, ids)`` of one partition; ids are 4 bytes each."""

    def __init__(self, tiers: Sequence[int], step_tokens: int, partition: int):
        self.tiers = sorted(tiers)
        self.step_tokens = step_tokens
        self.waiting: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.next_sequence = self.step = partition << _PARTITION_SHIFT
        self.in_step = 0  # tokens of the open step, which goes on from batch to batch

    def _route(self, doc, start, total, ids):
        length = len(ids) // 4
        self.waiting[next(t for t in self.tiers if t >= length)].append((doc, start, total, ids))

    def add(self, doc_id, ids: bytes, full: list):
        longest, total, start = self.tiers[-1], len(ids) // 4, 0
        while total - start >= longest:
            full.append((longest, [(doc_id, start, total, ids[4 * start:4 * (start + longest)])]))
            start += longest
        if start < total:
            self._route(doc_id, start, total, ids[4 * start:])

    def _next(self, gap: int):
        """A fragment for a gap: the longest tier that surely fits, else a cut of the shortest one that may not."""
        for t in reversed(self.tiers):
            if self.waiting[t] and len(self.waiting[t][-1][3]) // 4 <= gap:
                return self.waiting[t].pop()
        for t in self.tiers:
            if self.waiting[t]:
                doc, start, total, ids = self.waiting[t].pop()
                self._route(doc, start + gap, total, ids[4 * gap:])
                return doc, start, total, ids[:4 * gap]
        return None

    def pack(self, full: list, last: bool):
        for t in reversed(self.tiers):
            while self.waiting[t]:
                pieces, gap = [self.waiting[t].pop()], t
                gap -= len(pieces[0][3]) // 4
                while gap and (piece := self._next(gap)):
                    pieces.append(piece)
                    gap -= len(piece[3]) // 4
                if gap and not last:  # nothing else waits: keep it for the next batch
                    for doc, start, total, ids in pieces:
                        self._route(doc, start, total, ids)
                    return
                full.append((t if not gap else self.tiers[-1], pieces))

    def rows(self, full: list) -> dict[str, list]:
        out: dict[str, list] = {c.split()[0]: [] for c in PIECES.split(", ")}
        count, seen, turns = Counter(t for t, _ in full), Counter(), []
        for tier, _ in full:
            turns.append((seen[tier] + 0.5) / count[tier])
            seen[tier] += 1
        for at in sorted(range(len(full)), key=turns.__getitem__):
            tier, pieces = full[at]
            if self.in_step >= self.step_tokens:
                self.step, self.in_step = self.step + 1, 0
            self.in_step += tier
            offset = 0
            for doc, start, total, ids in pieces:
                length = len(ids) // 4
                for name, value in zip(out, (doc, start, length, total, self.next_sequence, offset, tier, self.step, ids)):
                    out[name].append(value)
                offset += length
            self.next_sequence += 1
        return out


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, tiers: Sequence[int] = (128, 256, 512, 1024),
         step_tokens: int = 65_536, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document in a sequence.

    Columns: the document and where the piece starts in its ids, its length, the document's number of ids (with the end
    id), the sequence and the piece's offset there, the sequence's tier, its step group, and the ids themselves as
    little-endian unsigned 32-bit integers. ``tiers`` are powers of two.

    A null or empty text gives one piece holding the end id. Repeated rows are packed as often as they occur, a null
    doc_id stays null, an empty table gives no rows, and other columns of ``docs`` are ignored.
    """
    schema = docs.sparkSession.createDataFrame([], PIECES).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        packer = _Packer(tiers, step_tokens, TaskContext.get().partitionId())
        arrow = to_arrow_schema(schema)

        def batch_of(full):
            return pa.RecordBatch.from_pydict(packer.rows(full), schema=arrow)

        for batch in batches:
            for names, texts in encoded(batch, tokenizer_path, end_id):
                full = []
                for doc, ids in zip(names, texts):
                    packer.add(doc, ids.astype("<u4").tobytes(), full)
                packer.pack(full, last=False)
                yield batch_of(full)
        full = []
        packer.pack(full, last=True)
        yield batch_of(full)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, schema)
