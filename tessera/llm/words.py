"""Words of whole texts, found with NumPy over an Arrow batch instead of word by word.

A batch is worked on in slices of about a megabyte of text, so memory stays
bounded however many or however long its documents are (one document is never
split). Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes that end a word in plain text: space and the ASCII controls tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


def blank_separated() -> np.ndarray:
    """Byte table: True where a byte belongs to a word separated by ASCII blanks."""
    table = np.ones(256, bool)
    table[list(BLANKS)] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Byte table: digits, a to z and everything outside ASCII belong to words (after lower-casing)."""
    table = np.zeros(256, bool)
    table[ord("0"):ord("9") + 1] = True
    table[ord("a"):ord("z") + 1] = True
    table[0x80:] = True
    return table


class Words:
    """Words of some texts.

    ``text`` holds every word once, each followed by one space; word ``i`` is
    ``text[start[i]:end[i]]`` and document ``d`` has the words ``first[d]`` to
    ``first[d + 1]``. ``begin`` is where each word stands among the bytes of all texts.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray, lower: bool = False):
        data, offsets = text_bytes(texts)
        size = len(data)
        if lower:
            data = _LOWER[data]
        inside = np.zeros(size + 1, bool)
        inside[:size] = is_word[data]
        opens = inside[:size].copy()
        opens[1:] &= ~inside[:size - 1] if size else True
        bounds = offsets[1:-1][(offsets[1:-1] < size)]
        opens[bounds] = inside[bounds]
        self.begin = np.flatnonzero(opens)
        # A word ends before the next blank, or where its document ends.
        shuts = inside[:size] & ~inside[1:]
        last = bounds[bounds > 0] - 1
        shuts[last] = inside[last]
        lengths = np.flatnonzero(shuts) + 1 - self.begin
        self.end = np.cumsum(lengths + 1) - 1 if len(lengths) else np.zeros(0, np.int64)
        self.start = self.end - lengths
        self.text = np.full(int(self.end[-1]) + 1 if len(lengths) else 0, 0x20, np.uint8)
        letter = np.ones(len(self.text), bool)
        letter[self.end] = False
        self.text[letter] = self._letters = data[inside[:size]]
        self.first = np.searchsorted(self.begin, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """Index of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def numbered(self) -> tuple[np.ndarray, list[bytes]]:
        """(number of each word, the distinct words by number): equal words share a number."""
        offsets = np.r_[0, np.cumsum(self.end - self.start)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(self._letters)])
        encoded = words.dictionary_encode()
        return np.asarray(encoded.indices, np.int64), encoded.dictionary.to_pylist()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends; nulls are empty."""
    texts = texts.cast(pa.binary()) if pa.types.is_string(texts.type) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    size = int(offsets[-1] - offsets[0])
    data = (np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8))
    return data, offsets - offsets[0]


def word_hashes(distinct: list[bytes], seed: int = 0) -> np.ndarray:
    """A 64-bit hash (XXH3) of each word."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w, seed) for w in distinct), np.uint64, len(distinct))


class SpanHashes:
    """64-bit hashes of any span of words, each in constant time from one running sum.

    Equal word sequences have equal hashes wherever they stand. Every word enters with its own
    64-bit hash, so spans of different words agree only by chance.
    """

    def __init__(self, words: Words):
        numbers, distinct = words.numbered()
        n = len(words)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(word_hashes(distinct)[numbers] * _powers(_BASE, n), out=self._sums[1:])
        self._back = _powers(pow(_BASE, -1, 2**64), n)

    def of(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, over all words but the last ``size - 1``."""
        n = max(0, len(self._back) - size + 1)
        return mixed((self._sums[size:size + n] - self._sums[:n]) * self._back[:n])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all bits (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding about ``most`` bytes of ``column`` (a longer text stands alone)."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    runs = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
