"""Words of whole texts, inside tasks: plain lists, and flat numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09-0x0D).  NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Every byte gets a random 64-bit value; a word's hash is a polynomial in them.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, NULL as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case; other letters stay as they are."""
    return text.lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        values = values.astype(np.uint64)
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def slices(texts: list[bytes], limit: int = 500_000) -> Iterator[tuple[int, int]]:
    """Consecutive (first, end) ranges of texts of about `limit` bytes, to bound memory."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


class FlatWords:
    """All words of some texts in flat arrays.

    `codes` are the bytes of the texts one after another with a line feed after
    each text, and `text_of_byte` the text each belongs to.  Word i belongs to text `text[i]`,
    spans bytes `start[i]` to `end[i]` and has the 64-bit hash `hash[i]`.
    """

    def __init__(self, texts: list[bytes]):
        self.size = len(texts)
        self.codes = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        self.text_of_byte = np.repeat(np.arange(self.size, dtype=np.int32), lengths)
        self.space = _SPACE[self.codes]
        before = np.concatenate([[True], self.space[:-1]])
        self.start = np.flatnonzero(~self.space & before)
        self.end = np.flatnonzero(self.space & ~before)
        self.text = self.text_of_byte[self.start]
        self._sums = _running_hash(self.codes)
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans, equal for equal bytes wherever they stand."""
        with np.errstate(over="ignore"):
            total = self._sums[end] - self._sums[start]
            return mix(total * _powers(_BASE_INVERSE, len(self.codes))[start])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of `width` words that lies in one text."""
        count = len(self.start) - width + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.text[:count] == self.text[width - 1:])
        total = np.zeros(len(first), np.uint64)
        with np.errstate(over="ignore"):
            for k in range(width):
                total = total * np.uint64(_BASE) + self.hash[first + k]
        return first, mix(total)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, 600_000), base, dtype=np.uint64)
        steps[0] = 1
        with np.errstate(over="ignore"):
            have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:size]


def _running_hash(codes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        terms = _VALUES[codes] * _powers(_BASE, len(codes))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
