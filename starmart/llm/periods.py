"""Find stretches of words that repeat with a fixed period, through a grammar of the text.

Word ids are compressed by pair replacement: pairs of neighbours that occur again are given a
new symbol, commonest first, until none occurs twice; what is left is paired up to one
symbol per text.  Every symbol thus stands for two parts that meet at a boundary, and every
stretch crosses the boundary of the smallest symbol around it.  So the stretches that cross a
symbol's boundary are computed once, at its first place, and then hold at all its places.  A stretch that
goes on beyond the symbol there is a part of one found in a larger symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import FlatWords, slices, text_bytes

LEAST_WORDS = 6
LEAST_PERIODS = 4
_AT_ONCE = 2_000_000  # periods tried together
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Symbols:
    """Symbols made in one round: the places of all, where their parts meet, their end, and which are alike."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    kind: np.ndarray


def replace_pairs(ids: np.ndarray, text: np.ndarray) -> Iterator[Symbols]:
    """Compress the word ids of some texts, pairs within a text only; gives each round's new symbols."""
    symbol, start = ids.astype(np.int64), np.arange(len(ids))
    fresh = int(symbol.max(initial=0)) + 1
    # A pair found only once stays so until one of its symbols is replaced.
    once = np.zeros(len(ids), bool)
    repeats = True
    while len(symbol) > 1:
        end = np.append(start[1:], len(ids))
        chosen = text[start[1:]] == text[start[:-1]]
        if not chosen.any():
            return
        rank = np.zeros(len(chosen), np.int64)
        kind = np.arange(len(chosen))
        if repeats:
            open_pairs = np.flatnonzero(chosen & ~once[:-1])
            _, pair, uses = np.unique(
                symbol[open_pairs] * fresh + symbol[open_pairs + 1], return_inverse=True, return_counts=True)
            again = uses[pair] > 1
            once[open_pairs[~again]] = True
            # The commoner of two overlapping pairs goes first, and all pairs of a kind have the same rank.
            rank[open_pairs[again]] = (uses[pair] * (len(uses) + 1) + pair)[again]
            around = np.concatenate([[0], rank, [0]])
            repeats = bool(again.any())
            if repeats:
                kind[open_pairs] = pair
                chosen = (rank > 0) & (rank >= around[:-2]) & (rank >= around[2:])
        # Once no pair occurs twice, neighbours are joined two by two.
        at = np.flatnonzero(_every_other(chosen, rank))
        yield Symbols(start[at], start[at + 1], end[at + 1], kind[at])
        symbol[at] = fresh + kind[at]
        fresh += len(chosen)
        once[at] = once[at - 1] = False
        left = np.ones(len(symbol), bool)
        left[at + 1] = False
        symbol, start, once = symbol[left], start[left], once[left]
        if fresh > 2**31:
            _, symbol = np.unique(symbol, return_inverse=True)
            fresh = int(symbol.max()) + 1


def _every_other(chosen: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Of chosen neighbours, which overlap, the first, third, fifth and so on."""
    place = np.arange(len(chosen))
    goes_on = np.concatenate([[False], chosen[1:] & chosen[:-1] & (rank[1:] == rank[:-1])])
    first = np.maximum.accumulate(np.where(goes_on, 0, place))
    return chosen & ((place - first) % 2 == 0)


class _Equal:
    """Compares stretches of word ids by their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        with np.errstate(over="ignore"):
            self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(hashes), _BASE)]))
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * self.powers[:-1], dtype=np.uint64)])

    def same(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether `length` words from `left` on equal those from `right` on; left is not after right."""
        with np.errstate(over="ignore"):
            first = (self.sums[left + length] - self.sums[left]) * self.powers[right - left]
            return first == self.sums[right + length] - self.sums[right]

    def shared(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words, at most `most`, are equal from both places on (or before them)."""
        low, high = np.zeros(len(left), np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if forward else middle
            same = self.same(left - back, right - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _crossing(equal: _Equal, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (symbol, first word, end, period) of the stretches in each symbol that cross its middle."""
    longest = (end - start) // LEAST_PERIODS
    found = [np.empty((0, 4), np.int64)]
    parts = np.cumsum(longest) // _AT_ONCE
    for numbers in np.split(np.arange(len(start)), np.flatnonzero(np.diff(parts)) + 1):
        tried = longest[numbers]
        number = np.repeat(numbers, tried)
        period = 1 + np.arange(len(number)) - np.repeat(np.cumsum(tried) - tried, tried)
        # A stretch of four periods has two of them on one side of the middle.
        for anchor in (middle[number], middle[number] - 2 * period):
            fits = np.flatnonzero((anchor >= start[number]) & (anchor + 2 * period <= end[number]))
            fits = fits[equal.hashes[anchor[fits]] == equal.hashes[anchor[fits] + period[fits]]]
            fits = fits[equal.same(anchor[fits], anchor[fits] + period[fits], period[fits])]
            n, one, p = number[fits], anchor[fits], period[fits]
            first = one - equal.shared(one, one + p, one - start[n], forward=False)
            last = one + p + equal.shared(one, one + p, end[n] - one - p, forward=True)
            long = (last - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)) & (first < middle[n]) & (middle[n] < last)
            found.append(np.stack([n, first, last, p], axis=1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort(rows.T[::-1])]
    # A stretch found with several periods has the smallest of them.
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return rows[new]


def periodic_runs(words: FlatWords) -> np.ndarray:
    """Rows (text, start, length, period) of all maximal periodic stretches, in that order.

    Words q apart are equal in a stretch of period q, its smallest.  It has at least
    `LEAST_PERIODS` periods and `LEAST_WORDS` words, and no neighbouring word continues it.
    """
    text, equal = words.text, _Equal(words.hash)
    ids = np.unique(words.hash, return_inverse=True)[1]
    found = [np.empty((0, 3), np.int64)]
    for made in replace_pairs(ids, text):
        _, one, number, places = np.unique(made.kind, return_index=True, return_inverse=True, return_counts=True)
        rows = _crossing(equal, made.start[one], made.middle[one], made.end[one])
        if not len(rows):
            continue
        # What holds at a symbol's first place holds at all its places.
        by_number = np.argsort(number, kind="stable")
        before = np.cumsum(places) - places
        times = places[rows[:, 0]]
        turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        rows = np.repeat(rows, times, axis=0)
        moved = made.start[by_number[before[rows[:, 0]] + turn]] - made.start[one[rows[:, 0]]]
        found.append(rows[:, 1:] + np.stack([moved, moved, np.zeros_like(moved)], axis=1))
    first, last, period = np.concatenate(found).T
    # A stretch that its neighbours continue is a part of one found in a larger symbol.
    before, after = np.maximum(first - 1, 0), np.minimum(last, len(text) - 1)
    whole = ((first == 0) | (text[before] != text[first]) | (ids[before] != ids[before + period])) & (
        (last == len(text)) | (text[after] != text[first]) | (ids[after] != ids[after - period]))
    first, last, period = first[whole], last[whole], period[whole]
    begins = np.searchsorted(text, text[first])
    rows = np.stack([text[first], first - begins, last - first, period], axis=1)
    return rows[np.lexsort((period, first))]


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of `docs` (doc_id, text).

    `runs` lists the start, length and period of every periodic stretch in words, by start and then period.
    `collapsed` is the text with each stretch cut to its first period and one space between words.

    NULL, empty and blank texts have no runs and an empty `collapsed`.  Other columns are ignored,
    repeated rows are answered each, and an empty table gives no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for first, end in slices(texts):
                part = texts[first:end]
                words = FlatWords(part)
                rows = periodic_runs(words) if len(words.start) else np.empty((0, 4), np.int64)
                bounds = np.searchsorted(rows[:, 0], np.arange(len(part) + 1))
                runs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                     pa.array([_collapse(t, rows[a:b, 1:]) for t, a, b in zip(part, bounds, bounds[1:])], pa.binary())
                     .cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [word for word, dropped in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not dropped]
    return b" ".join(words)
