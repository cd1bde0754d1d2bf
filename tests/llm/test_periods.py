"""Periodic stretches against a search of every period, and on odd rows."""

from __future__ import annotations

import random

import numpy as np

from starmart.llm.periods import find_runs, periodic_runs, replace_pairs
from starmart.llm.words import FlatWords


def every_run(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period), found by trying every period at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        first = 0
        while first < len(words) - period:
            last = first
            while last < len(words) - period and words[last] == words[last + period]:
                last += 1
            length = last + period - first
            if last > first and length >= max(6, 4 * period):
                found.setdefault((first, length), period)
            first = last + 1
    return sorted((first, length, period) for (first, length), period in found.items())


def _text(chance: random.Random, letters: str) -> str:
    words: list[str] = []
    while len(words) < chance.randint(0, 250):
        words += chance.choices(letters, k=chance.randint(1, 9)) * chance.choice([1, 1, 2, 4, 5, 11])
        if chance.random() < 0.2:
            words += words[-chance.randint(1, len(words)):]
    return " ".join(words)


def test_equals_a_search_of_every_period():
    chance = random.Random(4)
    for letters in ["ab", "abc", "abcdefgh"] * 25:
        texts = [_text(chance, letters) for _ in range(4)] + [""]
        found = periodic_runs(FlatWords([text.encode() for text in texts])) if any(texts) else np.empty((0, 4))
        assert found.tolist() == [[i, *run] for i, text in enumerate(texts) for run in every_run(text.split())]


def test_every_word_ends_up_in_one_symbol_per_text():
    ids, text = np.array([1, 2, 1, 2, 1, 1, 1, 3, 1, 2]), np.array([0, 0, 0, 0, 0, 0, 0, 1, 1, 1])
    made = list(replace_pairs(ids, text))
    assert sum(len(symbols.start) for symbols in made) == len(ids) - 2
    spans = {(int(a), int(b)) for symbols in made for a, b in zip(symbols.start, symbols.end, strict=True)}
    assert {(0, 7), (7, 10)} <= spans
    # "1 2" occurs three times and is replaced by one symbol.
    assert made[0].start.tolist()[:2] == [0, 2] and len(set(made[0].kind[[0, 1, -1]].tolist())) == 1


def test_odd_rows_and_collapsed_texts(spark, odd, empty):
    rows = {row["doc_id"]: row for row in find_runs(odd).collect()}
    for doc in odd.collect():
        words = (doc["text"] or "").encode().split()
        runs = every_run(words) if len(words) < 2000 else [(0, len(words), 1)]
        assert [tuple(run) for run in rows[doc["doc_id"]]["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        assert rows[doc["doc_id"]]["collapsed"].encode() == kept
    assert find_runs(odd).count() == odd.count()
    assert find_runs(empty).count() == 0
