"""Judge texts by how far their characters and common words are from normal language.

Every language gets two reference histograms from the documents themselves:
shares of character classes, and shares of its most common words.  A document is compared
with each language by Jensen-Shannon distance and fails if it is far from all of them.
For words, far is measured by the distance of a text without any common word, which depends
on how much of a language its common words make up.
Short texts have rough histograms, so each comparison asks for a minimum length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import FlatWords, lower_words, mix, slices, text_bytes

CLASSES = ["lower", "upper", "digit", "space", "full stop, comma", "other ASCII", "not ASCII"]
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[44, 46]] = 4
_CLASS[128:] = 6
_CLASS[128:192] = 7  # later bytes of a character count for nothing
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"[#*$%&|<>]")[1:-1]] = True
MOST_SHARE = 0.99  # a text without any common word is always too far


@dataclass(frozen=True)
class Limits:
    """When a text is judged, and what distance fails it (distances run from 0 to 1).

    The limit for words is a share of the distance of a text without common words:
    `max_word_share`, and `short_text` / number of words more for chance in short texts, at
    most `MOST_SHARE`.
    """

    common_words: int = 50
    min_chars: int = 200
    max_char_distance: float = 0.25
    min_words: int = 50
    max_word_share: float = 0.85
    short_text: float = 10.0


def language_references(docs: DataFrame, common_words: int) -> tuple[list[str], np.ndarray, list[dict[bytes, float]]]:
    """Languages, their character-class shares, and shares of their most common words.

    Counted over all documents with a language.  The driver gets one row per
    language and class or common word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(8, np.int64))

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in words.items():
                found = [(None, int(n), k) for k, n in enumerate(classes[lang])] + [(w, n, -1) for w, n in found.items()]
                for at in range(0, len(found), 50_000):
                    word, uses, kind = zip(*found[at:at + 50_000], strict=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(word)), "kind": pa.array(kind, pa.int32()),
                        "word": pa.array(word, pa.binary()), "uses": pa.array(uses, pa.int64())})

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"]), strict=True):
                words[lang].update(lower_words(text))
                classes[lang] += np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=8)
            if sum(map(len, words.values())) > 500_000:
                yield from rows()
                words.clear()
                classes.clear()
        yield from rows()

    counts = (
        docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
        .mapInArrow(count, "lang string, kind int, word binary, uses long")
        .groupBy("lang", "kind", "word").agg(F.sum("uses").alias("uses"))
    )
    sums = counts.groupBy("lang").agg(F.sum(F.when(F.col("kind") < 0, F.col("uses"))).alias("total"))
    rank = F.row_number().over(Window.partitionBy("lang", F.col("kind") < 0).orderBy(F.desc("uses"), "word"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= max(common_words, 8)).join(sums, "lang").collect()
    langs = sorted({row["lang"] for row in top})
    classes = np.zeros((len(langs), 7))
    common: list[dict[bytes, float]] = [{} for _ in langs]
    for row in top:
        at = langs.index(row["lang"])
        if 0 <= row["kind"] < 7:
            classes[at, row["kind"]] = row["uses"]
        elif row["kind"] < 0 and row["rank"] <= common_words:
            common[at][bytes(row["word"])] = row["uses"] / row["total"]
    return langs, classes / np.maximum(classes.sum(axis=1, keepdims=True), 1), common


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of rows of shares, 0 (equal) to 1 (nothing in common)."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _per_text(texts: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(texts, weights, minlength=size).astype(np.int64)


def _repeats(words: FlatWords) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier line, and words in 8-word windows found again."""
    breaks = np.flatnonzero(words.codes == 10)
    start = np.concatenate([[0], breaks[:-1] + 1])
    filled = np.searchsorted(words.start, breaks) > np.searchsorted(words.start, start)
    start, end = start[filled], breaks[filled]
    text = words.text_of_byte[start]
    keys = mix(words.span_hash(start, end) + mix(text))
    _, first = np.unique(keys, return_index=True)
    lines = _per_text(text, words.size) - _per_text(text[first], words.size)

    first_word, keys = words.windows(8)
    keys = mix(keys + mix(words.text[first_word]))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edges, first_word[again], 1)
    np.add.at(edges, first_word[again] + 8, -1)
    return lines, _per_text(words.text[np.cumsum(edges[:-1]) > 0], words.size)


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and a verdict for every document.

    `docs` has doc_id, text and lang.  Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30% of the words in repeated 8-word
    windows), char_distance and word_distance (from the nearest language,
    NULL for texts too short to compare) and kept.

    NULL and empty texts have no words and fail.  Repeated rows are judged
    each.  Without any language only the base rule counts.
    """
    langs, classes, common = language_references(docs, limits.common_words)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [
            (FlatWords([b" ".join(shares)]).hash if shares else np.empty(0, np.uint64), np.array(list(shares.values())))
            for shares in common
        ]
        for batch in batches:
            texts = text_bytes(batch["text"])
            for first, end in slices(texts):
                part = texts[first:end]
                yield _judge(batch["doc_id"].slice(first, end - first), part, classes, lists, limits)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, char_distance double, word_distance double, kept boolean",
    )


def _judge(doc_ids: pa.Array, texts: list[bytes], classes: np.ndarray, lists: list, limits: Limits) -> pa.RecordBatch:
    words, size = FlatWords(texts), len(texts)
    n_words = _per_text(words.text, size)
    whole = ~words.space & (words.codes >> 6 != 2)
    dup_lines, repeat_words = _repeats(words)
    base_failed = (n_words < 20) | (100 * repeat_words > 30 * n_words)

    counts = np.bincount(words.text_of_byte * 8 + _CLASS[words.codes], minlength=size * 8).reshape(size, 8)[:, :7]
    counts[:, 3] -= 1  # the line feed after each text
    chars = counts.sum(axis=1)
    char_distance, word_distance = np.full(size, np.inf), np.full(size, np.inf)
    near = np.zeros(size, bool)
    word_share = np.minimum(MOST_SHARE, limits.max_word_share + limits.short_text / np.maximum(n_words, 1))
    lowered = FlatWords([t.lower() for t in texts]).hash
    for share, (hashes, common) in zip(classes, lists, strict=True):
        if not len(hashes):
            continue
        order = np.argsort(hashes)
        at = np.minimum(np.searchsorted(hashes, lowered, sorter=order), len(hashes) - 1)
        hit = hashes[order[at]] == lowered
        found = np.bincount(words.text[hit] * len(hashes) + order[at[hit]], minlength=size * len(hashes))
        shares = found.reshape(size, -1) / np.maximum(n_words, 1)[:, None]
        shares = np.column_stack([shares, 1 - shares.sum(axis=1)])
        reference = np.append(common, max(0.0, 1 - common.sum()))
        by_words = distance(shares, reference)
        near |= by_words <= word_share * distance(np.eye(len(reference))[-1], reference)
        by_chars = distance(counts / np.maximum(chars, 1)[:, None], share)
        nearer = by_words < word_distance
        word_distance = np.where(nearer, by_words, word_distance)
        char_distance = np.where(nearer, by_chars, char_distance)
    char_judged = (chars >= limits.min_chars) & np.isfinite(char_distance)
    word_judged = (n_words >= limits.min_words) & np.isfinite(word_distance)
    far = (char_judged & (char_distance > limits.max_char_distance)) | (word_judged & ~near)
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_ids,
        "n_words": n_words,
        "word_chars": _per_text(words.text_of_byte[whole], size),
        "n_symbols": _per_text(words.text_of_byte[_SYMBOL[words.codes]], size),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "char_distance": pa.array(char_distance, mask=~char_judged),
        "word_distance": pa.array(word_distance, mask=~word_judged),
        "kept": ~base_failed & ~far,
    })
