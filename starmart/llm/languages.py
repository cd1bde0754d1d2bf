"""Tell the language of a text from the average of its subword vectors.

Every run of two to five bytes inside a word, its borders included, is hashed to one of
`BUCKETS` trained vectors.  The average vector of a text goes through a linear softmax.  Vectors and
softmax are trained together by stochastic gradient descent on passages of documents whose language
is known.  A part of the passages is held back: on it the scores are brought in line with how often they
are right, and the score below which a prediction is not to be relied on is chosen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import mix

UNKNOWN = "und"
PASSAGE = 400  # characters
BUCKETS = 1 << 16
DIMENSIONS = 16
_LONGEST = 5
_STEP = 50_000  # bytes looked at together
_UNIT = 1024  # vectors are kept in whole units, so that sums do not depend on their order
_WORD = re.compile(r"[^\W\d_]+")


def letters(text: str | None) -> bytes:
    """The lower-case words of a text with a space around each; empty if it has no letter."""
    words = " ".join(_WORD.findall((text or "").lower()))
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def _buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each run length, the bucket of the run that starts at each byte, or `BUCKETS` if it is none."""
    space = codes == 32
    whole = np.ones(len(codes), bool)
    runs = codes.astype(np.uint32)
    for length in range(2, _LONGEST + 1):
        runs = runs[:-1] * np.uint32(257) + codes[length - 1:]
        # A run may start and end with the space around a word, but not hold one.
        whole = ~(space[:-1] & space[1:]) if length == 2 else whole[:-1] & ~space[length - 2:-1]
        mixed = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x9E3779B1)
        yield np.where(whole, mixed >> np.uint32(16), BUCKETS).astype(np.int64)


def _average(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """The average vector of a text that comes from `letters` and is not empty."""
    codes = np.frombuffer(text, np.uint8)
    total, runs = np.zeros(vectors.shape[1]), 0
    for first in range(0, len(codes), _STEP):
        part = codes[first:first + _STEP + _LONGEST - 1]
        found = np.concatenate([buckets[:_STEP] for buckets in _buckets(part)])
        total += np.ones(len(found)) @ vectors.take(found, axis=0)
        runs += np.count_nonzero(found < BUCKETS)
    return total / (runs * _UNIT)


def _shares(odds: np.ndarray) -> np.ndarray:
    shares = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Learnt languages, subword vectors in whole units, softmax weights, and the least score to rely on."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    rely_from: float

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """The probability of every language for each text."""
        return _shares(np.array([_average(text, self.vectors) for text in texts]) @ self.weights.T)


def training_passages(docs: DataFrame, passages: int) -> list[tuple[str, str]]:
    """About `passages` (lang, passage) pairs, as many of each language, from anywhere in the texts.

    Passages of `PASSAGE` characters are drawn by a hash.  The driver gets them and one row per language.
    """
    known = docs.filter("lang IS NOT NULL AND text <> ''").select("lang", "text", F.xxhash64("doc_id").alias("seed"))
    sizes = dict(known.groupBy("lang").agg(F.sum(F.ceil(F.length("text") / PASSAGE))).collect())
    share = {lang: min(1.0, passages / len(sizes) / size) for lang, size in sizes.items()}

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = []
            for lang, text, seed in zip(*(batch[name].to_pylist() for name in ("lang", "text", "seed")), strict=True):
                places = np.arange(-(-len(text) // PASSAGE), dtype=np.uint64)
                chance = mix(mix(np.array([seed])) + places)
                for place in np.flatnonzero(chance / 2.0**64 < share[lang]).tolist():
                    drawn.append((lang, text[place * PASSAGE:(place + 1) * PASSAGE]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in drawn], pa.string()) for k in range(2)], names=["lang", "text"])

    return sorted(map(tuple, known.mapInArrow(draw, "lang string, text string").collect()))


def fit_languages(
    docs: DataFrame, passages: int = 6_000, rounds: int = 4, rate: float = 10.0, most_wrong: float = 0.01
) -> LanguageModel:
    """Learn from the documents (doc_id, text, lang) with a language and text.

    At most about `passages` passages are used.  A fifth of them is held back; predictions with a score
    of at least `rely_from` are wrong for at most a share of `most_wrong` of these.
    Without any known language the model has none, and every prediction is `UNKNOWN`.
    """
    drawn = [(lang, codes) for lang, text in training_passages(docs, passages) if (codes := letters(text))]
    languages = sorted({lang for lang, _ in drawn})
    vectors = np.zeros((BUCKETS + 1, DIMENSIONS), np.float32)
    if not drawn:
        return LanguageModel([], vectors, vectors[:0], 1.0)
    chance = np.random.default_rng(11)
    order = chance.permutation(len(drawn))
    held_back, rest = np.split(order, [len(order) // 5])

    labels = np.array([languages.index(lang) for lang, _ in drawn])
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i in rest.tolist():
        found = np.concatenate(list(_buckets(np.frombuffer(drawn[i][1], np.uint8))))
        buckets, uses = np.unique(found[found < BUCKETS], return_counts=True)
        held[i] = buckets, (uses / uses.sum()).astype(np.float32)
    seen = np.unique(np.concatenate([buckets for buckets, _ in held.values()]))
    # Subwords that were never seen stay at zero and speak for no language.
    vectors[seen] = chance.uniform(-0.1, 0.1, (len(seen), DIMENSIONS))
    weights = chance.uniform(-0.1, 0.1, (len(languages), DIMENSIONS)).astype(np.float32)
    steps = rounds * len(rest)
    for step, i in enumerate(np.concatenate([chance.permutation(rest) for _ in range(rounds)]).tolist()):
        buckets, share = held[i]
        average = share @ vectors[buckets]
        error = _shares(weights @ average)
        error[labels[i]] -= 1
        size = rate * (1 - step / steps)
        vectors[buckets] -= np.outer(size * share, error @ weights)
        weights -= 0.01 * size * np.outer(error, average)

    if len(languages) < DIMENSIONS:
        # The softmax is linear, so its weights can be applied to each vector instead of to their average.
        vectors, weights = vectors @ weights.T, np.eye(len(languages))
    model = LanguageModel(languages, np.rint(vectors * _UNIT).astype(float), weights, 1.0)
    if not len(held_back):
        return model
    odds = np.log(np.maximum(model.shares([drawn[i][1] for i in held_back.tolist()]), 1e-30))
    scale = _calibrated(odds, labels[held_back])
    shares = _shares(scale * odds)
    return LanguageModel(
        languages, model.vectors, weights * scale, _rely_from(shares, labels[held_back], most_wrong))


def _calibrated(odds: np.ndarray, labels: np.ndarray) -> float:
    """The factor for the log-odds that makes the labels likeliest."""
    factors = 2.0 ** np.linspace(-5, 5, 101)
    loss = [-np.log(np.maximum(_shares(f * odds)[np.arange(len(labels)), labels], 1e-30)).sum() for f in factors]
    return float(factors[int(np.argmin(loss))])


def _rely_from(shares: np.ndarray, labels: np.ndarray, most_wrong: float) -> float:
    """The least score from which on at most a share of `most_wrong` of the predictions is wrong."""
    score = shares.max(axis=1)
    order = np.argsort(-score, kind="stable")
    wrong = np.cumsum(shares.argmax(axis=1)[order] != labels[order])
    fine = np.flatnonzero(wrong <= most_wrong * np.arange(1, len(order) + 1))
    return float(score[order[fine[-1]]]) if len(fine) else 1.0


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, reliable) for every row of `docs` (doc_id, text).

    `score` is the probability of the predicted language, and `reliable` tells whether it reaches the
    model's `rely_from`.  NULL texts and texts without a letter get `UNKNOWN`, 0 and false.  Other columns are
    ignored, repeated rows are answered each, and an empty table gives no rows.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [letters(text) for text in batch["text"].to_pylist()]
            language = np.full(len(texts), len(model.languages))
            score = np.zeros(len(texts))
            filled = np.array([i for i, text in enumerate(texts) if text and model.languages], np.int64)
            if len(filled):
                shares = model.shares([texts[i] for i in filled])
                language[filled], score[filled] = shares.argmax(axis=1), shares.max(axis=1)
            names = pa.array([*model.languages, UNKNOWN])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], names.take(pa.array(language)), pa.array(score),
                 pa.array((score >= model.rely_from) & (language < len(model.languages)))],
                names=["doc_id", "lang_pred", "score", "reliable"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {id_type}, lang_pred string, score double, reliable boolean")
