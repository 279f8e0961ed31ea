"""Record batches cut into portions of a few megabytes of text, so that whole-array work keeps a bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(rows: pa.RecordBatch, text: int, at_once: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``rows`` with about ``at_once`` bytes in the column numbered ``text``.

    A single text is never cut, however long it is."""
    sizes = pc.fill_null(pc.binary_length(rows.column(text)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // at_once
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), rows.num_rows]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield rows.slice(first, last - first)
            give_back()


def give_back() -> None:
    """Return the memory that Arrow keeps in reserve. Worker processes outlive their tasks, and several share a machine."""
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins (with the end as last entry).

    A null text counts as empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last], offsets - first


def slices(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """The bytes from every start to the next one, the last to the end of ``data``."""
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)])
    return whole.cast(pa.binary())
