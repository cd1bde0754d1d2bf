"""A toxicity classifier that does not react to which group a text is about.

A logistic regression over the words and word beginnings a text holds.  For every training text that
names a group, the group is swapped for each other of its kind and left out, and the squared
changes of the text's log-odds are added to the loss.  A term that only goes along with toxic texts thus
gets no weight, nor do its beginnings, and a neutral mention is not held against a text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import freeze

#: Terms that can stand in for one another in a sentence.
IDENTITY_TERMS = (
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives", "refugees"),
    ("immigrant", "native", "refugee"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
_KIND = {term: kind for kind in IDENTITY_TERMS for term in kind}
_WORD = re.compile(r"[^\W\d_]+")

REJECTED_FROM = 0.7
_LEAST_SURPRISE = 5.0  # of a hundred thousand words without a bearing, hardly one gets there
_HOLD = 0.02  # how strongly weights are held back


#: A word stands for itself and for its beginnings, which inflected forms share.
_BEGINNINGS = (4, 5, 6, 7)
_WHOLE = 0


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _features(words: set[str]) -> set[tuple[int, str]]:
    return {(_WHOLE, w) for w in words} | {(n, w[:n]) for n in _BEGINNINGS for w in words if len(w) > n}


def _counterfactuals(words: set[str]) -> list[set[str]]:
    """The words without the groups they name, and with each swapped for every other of its kind."""
    named = words & _KIND.keys()
    if not named:
        return []
    rest = words - named
    turns = range(1, max(len(_KIND[term]) for term in named))
    return [rest, *(
        rest | {kind[(kind.index(term) + turn) % len(kind)] for term in named for kind in [_KIND[term]]} for turn in turns)]


class ToxicityModel:
    """Log-odds of each feature a text can hold, and of a text without any."""

    def __init__(self, weights: dict[tuple[int, str], float], base: float):
        self.base = base
        self.weights: dict[int, dict[str, float]] = {n: {} for n in (_WHOLE, *_BEGINNINGS)}
        for (n, word), weight in weights.items():
            self.weights[n][word] = weight

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        words = _words(text)
        odds = [self.base]
        for n, weights in self.weights.items():
            if weights:
                held = weights.keys() & ({w[:n] for w in words if len(w) > n} if n else words)
                odds += [weights[word] for word in held]
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, math.fsum(odds)))))


def count_features(batches: Iterator[pa.RecordBatch], most: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Texts and toxic texts that hold each feature, of (toxic, text) rows.

    Most features are rare, so counts are handed on once there are `most`, before they fill a task's
    memory; a feature can then have several counts.
    """
    uses: Counter = Counter()
    toxic: Counter = Counter()

    def counted() -> Iterator[pa.RecordBatch]:
        listed = list(uses)
        for at in range(0, len(listed), most):
            part = listed[at:at + most]
            yield pa.RecordBatch.from_pydict({
                "length": pa.array([f[0] for f in part], pa.int32()), "word": pa.array([f[1] for f in part]),
                "uses": pa.array([uses[f] for f in part], pa.int64()),
                "toxic": pa.array([toxic[f] for f in part], pa.int64())})
        uses.clear()
        toxic.clear()

    for batch in batches:
        for text, is_toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            found = _features(_words(text))
            uses.update(found)
            if is_toxic:
                toxic.update(found)
            if len(uses) >= most:
                yield from counted()
    yield from counted()


def telling_features(texts: DataFrame, most: int) -> list[tuple[int, str]]:
    """The features of (toxic, text) rows that clearly tell the classes apart, at most `most`.

    A feature is telling if its number of toxic texts is at least `_LEAST_SURPRISE` standard errors from
    what the share of toxic texts among all would give.
    """
    share = texts.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("uses") * share
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1)
    rows = (
        texts.mapInArrow(count_features, "length int, word string, uses long, toxic long")
        .groupBy("length", "word").agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .withColumn("surprise", surprise).filter(F.col("surprise") >= _LEAST_SURPRISE)
        .orderBy(F.desc("surprise"), "length", "word").limit(most).collect()
    )
    return [(row["length"], row["word"]) for row in rows]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 40_000, features: int = 500, swap_penalty: float = 10.0
) -> ToxicityModel:
    """Learn from the rows of `docs` (doc_id, text) that `labels` (doc_id, toxic 0/1) covers.

    At most about `sample` labelled texts are used, chosen by a hash of doc_id, so the list of
    them can be sent to every task.  The driver gets which of at most `features` features and of the
    identity terms each text holds, as it is and with the groups it names swapped.
    Without labelled texts every score is 0.5; NULL labels are left out.
    """
    known = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = freeze(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text"),
        "toxicity-sample")
    listed = sorted({*telling_features(texts, features), *((_WHOLE, term) for term in _KIND)})
    column = {feature: i for i, feature in enumerate(listed)}

    def columns(words: set[str]) -> list[int]:
        return sorted(column[f] for f in column.keys() & _features(words))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(text) for text in batch["text"].to_pylist()]
            swapped = [[columns(other) for other in _counterfactuals(own)] for own in words]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([columns(own) for own in words], pa.list_(pa.int32())),
                 pa.array(swapped, pa.list_(pa.list_(pa.int32())))], names=["toxic", "held", "swapped"])

    table = texts.mapInArrow(hold, "toxic int, held array<int>, swapped array<array<int>>").toArrow()
    if not table.num_rows:
        return ToxicityModel({}, 0.0)
    toxic = table["toxic"].to_numpy().astype(float)
    matrix = _matrix(table["held"].combine_chunks(), len(listed) + 1)
    swapped = table["swapped"].combine_chunks()
    owner = np.repeat(np.arange(len(toxic)), np.diff(swapped.offsets.to_numpy()))
    swapped = swapped.flatten()
    penalty = np.zeros((matrix.shape[1],) * 2)
    for first in range(0, len(owner), 20_000):
        change = matrix[owner[first:first + 20_000]] - _matrix(swapped.slice(first, 20_000), matrix.shape[1])
        penalty += 2 * swap_penalty * (change.T @ change)
    weights = _newton(matrix, toxic, penalty)
    return ToxicityModel(dict(zip(listed, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def _matrix(held: pa.ListArray, width: int) -> np.ndarray:
    """A row per list with 1 in the listed columns and in the last one."""
    matrix = np.zeros((len(held), width), np.float32)
    matrix[:, -1] = 1
    matrix[np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy())), held.flatten().to_numpy()] = 1
    return matrix


def _newton(matrix: np.ndarray, labels: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Minimise log loss + `_HOLD` |w|^2 / 2 + w' penalty w / 2; the last weight is barely held back."""
    penalty = penalty.astype(float) + np.diag([_HOLD] * (matrix.shape[1] - 1) + [1e-3])

    def loss(w: np.ndarray) -> float:
        odds = matrix @ w
        return float((np.logaddexp(0, odds) - labels * odds).sum() + w @ penalty @ w / 2)

    weights = np.zeros(matrix.shape[1])
    now = loss(weights)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(matrix @ weights, -500, 500)))
        curvature = matrix.T @ (matrix * (p * (1 - p))[:, None].astype(np.float32)) + penalty
        step = np.linalg.solve(curvature, matrix.T @ (p - labels) + penalty @ weights)
        size = 1.0
        while size > 1e-6 and loss(weights - size * step) > now:
            size /= 2
        before, now = now, loss(weights - size * step)
        weights = weights - size * step
        if before - now < 1e-6 * abs(before):
            break
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """`docs` with a new column, 0 to 1, which replaces one of its name.

    NULL and empty texts get the score of no words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])

    docs = docs.drop(column)
    return docs.mapInArrow(score, docs.withColumn(column, F.lit(0.0)).schema)
