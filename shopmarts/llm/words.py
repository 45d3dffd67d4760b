"""Words of whole texts as numpy arrays of 64-bit hashes, batch by batch.

A word is a maximal run of characters other than space and the control characters
9 to 13. All of those are single bytes in UTF-8, so an Arrow batch of texts is
split and hashed on its bytes, without making a Python string for any word.

A word's hash is a polynomial over random byte values, modulo 2**64, followed by a
bit mixer. It depends on the bytes alone, so it is the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER_VALUES = _BYTE_VALUES[LOWER]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result; one to one."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers below n, and those of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(CHUNK_BYTES, 1 << int(n).bit_length()))


@dataclass
class WordBatch:
    """The words of several texts, one text after the other."""

    rows: slice  # which rows of the Arrow batch these texts are
    hashes: np.ndarray  # uint64, one for each word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    starts: np.ndarray  # first byte of each word in `data`
    ends: np.ndarray  # one past its last byte
    data: np.ndarray  # the texts' bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        """For each word, which text of this batch it stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def few_rows(batches: Iterator[pa.RecordBatch], most: int = 2500, most_bytes: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that keeps something of each text until its batch is done.

    With `most_bytes` a batch is halved until it holds no more than that, or a single row.
    """
    for batch in batches:
        waiting = [batch.slice(first, most) for first in range(0, batch.num_rows, most)][::-1]
        while waiting:
            part = waiting.pop()
            if most_bytes and part.num_rows > 1 and part.nbytes > most_bytes:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def chunks_of_text(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cuts a column of texts into runs of rows of about `most` bytes; a longer text is a run by itself.

    Gives the rows, their bytes and the offsets of each text in them; a null text counts as empty.
    """
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_batches(texts: pa.Array, lower: bool = False) -> Iterator[WordBatch]:
    """Splits a column of texts into words, about CHUNK_BYTES at a time; a null text has no words."""
    for rows, data, offsets in chunks_of_text(texts):
        yield _split(data, offsets, rows, lower)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    up, down = powers_for(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _split(data: np.ndarray, offsets: np.ndarray, rows: slice, lower: bool) -> WordBatch:
    n = len(data)
    inside = np.empty(n + 1, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[:n])
    inside[n] = False
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: max(n - 1, 0)]
    ends = inside[:n] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word never runs on into the next text
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, starts, ends, _LOWER_VALUES if lower else _BYTE_VALUES)
    return WordBatch(rows, hashes, np.searchsorted(starts, offsets), starts, ends, data)


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each first one up to its end."""
    up, down = powers_for(len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[first]) * down[first])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` consecutive words that start at each word, as far as there are so many."""
    first = np.arange(max(0, len(hashes) - length + 1))
    return sequence_hashes(hashes, first, first + length)
