"""Words of many texts at once, as numpy arrays over Arrow string data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, so that the arrays
# beside them stay small however many rows a batch has.  A longer text is a
# slice of its own.
SLICE_BYTES = 1 << 20


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


#: Words are what stands between ASCII white space.
SPACED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
ALNUM = _table(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _STEP, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a run of texts: per word its hash, text number and byte span."""

    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # byte offset of each text, and the end
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the end

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word, for each text."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.first[1:]] - total[self.first[:-1]]

    def bytes_per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def cut(self, which: np.ndarray) -> pa.Array:
        """The bytes of some words."""
        length = self.end[which] - self.start[which]
        ends = np.cumsum(length)
        at = np.arange(length.sum()) + np.repeat(self.start[which] - (ends - length), length)
        return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(self.data[at])])


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Split texts into words of a kind (``SPACED`` or ``ALNUM``) and hash each word."""
    n = len(offsets) - 1
    inside = np.append(kind[data], False)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]  # a word ends with its text
    begins[edge] |= inside[edge]
    ends[edge[edge > 0] - 1] |= inside[edge[edge > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.zeros(0, dtype=np.uint64)
    if len(start):
        body = data[start[0] :]
        place = np.arange(len(body)) - np.repeat(start - start[0], np.diff(np.append(start, len(data))))
        powers = _powers(int((end - start).max()))
        letters = _BYTE[body] * powers[np.minimum(place, len(powers) - 1)]
        letters[~inside[start[0] : -1]] = 0
        hashes = mix(np.add.reduceat(letters, start - start[0]))
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, hashes, np.repeat(np.arange(n), np.diff(first)), first)


def span_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next one, or to the end."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    length = np.diff(np.append(start, len(data)))
    powers = _powers(int(length.max()))
    place = np.arange(start[0], len(data)) - np.repeat(start, length)
    return mix(np.add.reduceat(_BYTE[data[start[0] :]] * powers[place], start - start[0]))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of successive runs of texts; a null counts as an empty text."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every ``size`` consecutive words of one text: (first word, hash)."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    powers = _powers(size)
    rolled = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        rolled += words.hash[i : i + count] * powers[i]
    at = np.flatnonzero(words.text[:count] == words.text[size - 1 :])
    return at, mix(rolled[at])


def spread(total: int, at: np.ndarray, size: int) -> np.ndarray:
    """Mark the words that windows of ``size`` words starting at ``at`` cover."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0
