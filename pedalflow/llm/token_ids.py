"""Token ids of many texts, the same ids as the tokenizer gives for each whole text.

Natural text repeats its words, so a worker remembers the ids of the pieces it has seen and asks the tokenizer only for
new ones. Texts are cut where both supported kinds of pre-tokenizer (byte-level with a leading space, and word-end with
white space dropped) always start a new word, so the pieces' ids joined equal the ids of the whole text:

- before a space that a word follows, and on both sides of a lone line break;
- before a punctuation mark that ends a piece after a Latin letter.

Pieces, their ids and what is remembered are kept in flat arrays, which take a fraction of the memory of Python strings.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalflow.llm.portions import portions, slices, text_bytes

_SPACE, _BREAK = 0x20, 0x0A


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# First bytes of characters that are surely no white space: characters that begin with C2 or E1 to E3 may be.
_STARTS_WORD = _bytes_in((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
_VISIBLE_ASCII = _bytes_in((0x21, 0x7E))
_ASCII_LETTER = _bytes_in((0x41, 0x5A), (0x61, 0x7A))
_MARK = np.isin(np.arange(256), list(b".,;:!?"))

_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
_PLAIN_WORD = f"^ [{_LETTERS}]+$"


def _cuts(data: np.ndarray) -> np.ndarray:
    """True at every byte of ``data`` before which a text may be cut."""
    before, after = np.zeros_like(data), np.zeros_like(data)
    before[1:], after[:-1] = data[:-1], data[1:]
    lone_break = (data == _BREAK) & _VISIBLE_ASCII[before] & _STARTS_WORD[after]
    cut = ((data == _SPACE) & _STARTS_WORD[after]) | lone_break
    cut[1:] |= lone_break[:-1]
    mark = np.flatnonzero(_MARK[data] & np.append(cut[1:], False) & (_ASCII_LETTER[before]))
    cut[mark] = True
    return cut


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


class TokenEncoder:
    """Encodes texts to unsigned 32-bit ids, each text followed by ``end_id``.

    ``remembered`` bounds the pieces kept: beyond it, those that were not used for longest are forgotten.
    """

    def __init__(self, tokenizer_path: str, end_id: int, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._model = self._tokenizer.model
        # How the vocabulary writes a space before a word, and the letters of plain words.
        start, end = self._written(" x"), self._written("x")
        self._word_start = start.removesuffix(end)
        self._letters = str.maketrans({c: self._written(c) for c in _LETTERS})
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._remembered = remembered
        # Piece 0 stands for the end of a text; no cut gives an empty piece.
        self._pieces = pa.array([b""], pa.binary())
        self._ids, self._starts, self._sizes = np.array([end_id], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)
        self._used, self._now = np.zeros(1, np.int64), 0

    def _written(self, text: str) -> str:
        """The text as its vocabulary has it, after the tokenizer's own preparation."""
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return "".join(word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _encode_pieces(self, pieces: pa.StringArray) -> list[list[int]]:
        """Ids of each piece. Plain words need no preparation and go straight to the vocabulary's merges."""
        plain = pc.match_substring_regex(pieces, _PLAIN_WORD)
        others = self._tokenizer.encode_batch_fast(pieces.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        others, merge, start, letters = iter(others), self._model.tokenize, self._word_start, self._letters
        return [[t.id for t in merge(start + piece[1:].translate(letters))] if is_plain else next(others).ids
                for piece, is_plain in zip(pieces.to_pylist(), plain.to_pylist())]

    def _forget(self):
        kept = np.sort(np.argsort(-self._used[1:], kind="stable")[:self._remembered // 2] + 1)
        kept = np.concatenate([[0], kept])
        self._pieces = self._pieces.take(pa.array(kept))
        self._ids = _gather(self._ids, self._starts[kept], self._sizes[kept])
        self._sizes, self._used = self._sizes[kept], self._used[kept]
        self._starts = np.cumsum(self._sizes) - self._sizes

    def _places(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Where each of the distinct ``pieces`` is remembered; new ones are encoded."""
        found = pc.index_in(pieces, value_set=self._pieces)
        new = pieces.filter(found.is_null())
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        if len(new):
            ids = self._encode_pieces(new.cast(pa.string()))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            places[places < 0] = len(self._pieces) + np.arange(len(new))
            self._pieces = pa.concat_arrays([self._pieces, new])
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._used = np.concatenate([self._used, np.zeros(len(new), np.int64)])
        self._now += 1
        self._used[places] = self._now
        return places

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each; a null text counts as empty."""
        if len(self._pieces) > self._remembered:
            self._forget()
        data, offsets = text_bytes(texts)
        cut = _cuts(data)
        for special in self._special:  # what surrounds such a token depends on it, so these texts stay whole
            for row in np.flatnonzero(pc.match_substring(texts, special).fill_null(False).to_numpy(zero_copy_only=False)):
                cut[offsets[row]:offsets[row + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        coded = slices(data, starts).dictionary_encode()
        places = self._places(coded.dictionary)[coded.indices.to_numpy()]
        text_ends = np.searchsorted(starts, offsets[1:])
        places = np.insert(places, text_ends, 0)
        sizes = self._sizes[places]
        sums = np.concatenate([[0], np.cumsum(sizes)])[text_ends + np.arange(1, len(texts) + 1)]
        return _gather(self._ids, self._starts[places], sizes), np.diff(sums, prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, end_id: int) -> TokenEncoder:
    return TokenEncoder(tokenizer_path, end_id)


def encoded(rows: pa.RecordBatch, tokenizer_path: str, end_id: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Names (first column) and ids of the texts (second column) of a batch, a portion at a time.

    The tasks that follow each other in a worker process share what it remembers."""
    encoder = _encoder(tokenizer_path, end_id)
    for part in portions(rows, text=1, at_once=1 << 21):
        ids, counts = encoder.encode(part.column(1))
        yield part.column(0).to_pylist(), np.split(ids, np.cumsum(counts)[:-1])
