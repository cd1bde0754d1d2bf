"""Score documents by the likelihood of all their subword segmentations.

A unigram model over an existing subword vocabulary gives every way to cut a
word into pieces a probability; a forward recursion in log space adds them all
up.  The vocabulary file gives the pieces and their ranks; piece probabilities start from
the ranks by Zipf's law and are re-estimated on the training documents' words
by expectation maximisation.  A word seen in training is also a piece of its own,
discounted so that the probabilities of all texts sum to one:

    p(word) = max(c - d, 0) / N + (d * V / N) * q(word)

where c is the word's count, N the number of tokens, V the number of distinct
tokens, d the discount (from the counts of words seen once and twice) and q the
lattice probability.  The end of a text is a token too.

Documents come in kinds (languages), each with word counts of its own that are discounted in
the same way in favour of the common ones and the lattice.  The kind of a scored document
is not looked at: its probability is the sum over all kinds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import block_words, in_blocks, unpack
from starmart.llm.words import lower_words, mix, text_bytes
from starmart.session import freeze

_WORD_START = "▁"
_LONG = 2_000  # bytes; longer words are scored one by one
_SLOTS = 2**20
_SLOT = np.uint64(_SLOTS - 1)
_LN10 = math.log(10)


@dataclass
class Lattice:
    """Pieces of a vocabulary with log probabilities, and the sums over segmentations.

    The first piece of a word is drawn from the pieces that start words; after
    each piece the word ends or goes on with one of the other pieces.  Every
    single byte is a piece of both kinds, so any word can be segmented.
    """

    pieces: list[tuple[bytes, bool]]  # (bytes, whether it starts a word)
    log_p: np.ndarray
    log_stop: float = math.log(0.4)
    _keys: np.ndarray = field(default=None, repr=False)
    _slots: np.ndarray = field(default=None, repr=False)
    _longest: int = 0
    _weights: tuple[dict[bytes, float], dict[bytes, float]] | None = field(default=None, repr=False)

    def __post_init__(self):
        """Two tables from parts of a piece's key to its number; the second takes what the first can't hold."""
        self._longest = max(len(piece) for piece, _ in self.pieces)
        keys = np.array([_piece_key(piece, starts) for piece, starts in self.pieces], np.uint64)
        none, numbers = len(keys), np.arange(len(keys), dtype=np.int32)
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full((2, _SLOTS), none, np.int32)
        self._slots[0][keys & _SLOT] = numbers
        rest = numbers[self._slots[0][keys & _SLOT] != numbers]
        self._slots[1][(keys[rest] >> np.uint64(32)) & _SLOT] = rest
        if not (self._find(keys) == numbers).all():
            raise ValueError("two pieces share both slots; enlarge the tables")

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of the pieces with these keys, len(pieces) for none."""
        first = self._slots[0][keys & _SLOT]
        second = self._slots[1][(keys >> np.uint64(32)) & _SLOT]
        none = np.int32(len(self.pieces))
        return np.where(self._keys[first] == keys, first, np.where(self._keys[second] == keys, second, none))

    @classmethod
    def from_vocabulary(cls, model_file: str) -> Lattice:
        """The pieces of a sentencepiece model, likelier the better their rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ranked: dict[tuple[bytes, bool], int] = {}
        for i in range(model.vocab_size()):
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
                continue
            piece = model.id_to_piece(i)
            starts = piece.startswith(_WORD_START)
            key = (piece.removeprefix(_WORD_START).encode().lower(), starts)
            if key[0] and _WORD_START.encode() not in key[0]:
                ranked.setdefault(key, i)
        for byte in range(256):
            for starts in (True, False):
                ranked.setdefault((bytes([byte]), starts), model.vocab_size())
        lattice = cls(list(ranked), np.zeros(len(ranked)))
        lattice.set_weights(1.0 / np.array(list(ranked.values()), float), 0.4)
        return lattice

    def set_weights(self, weights: np.ndarray, stop: float) -> None:
        """Normalise positive piece weights to one within each kind."""
        starts = np.array([s for _, s in self.pieces])
        totals = np.where(starts, weights[starts].sum(), weights[~starts].sum())
        self.log_p = np.log(weights / totals)
        self.log_stop = math.log(stop)
        self._weights = None

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word, summed over all its segmentations."""
        out = np.empty(len(words))
        for index, codes in _same_length(words):
            if codes.shape[1] > _LONG:
                out[index] = [self._long_score(words[i]) for i in index]
            else:
                out[index] = self._forward(self._arcs(codes))[:, -1] + self.log_stop
        return out

    def _long_score(self, word: bytes) -> float:
        """The same for one word of any length, byte by byte."""
        if self._weights is None:
            self._weights = {}, {}
            for (piece, starts), p in zip(self.pieces, np.exp(self.log_p).tolist(), strict=True):
                self._weights[not starts][piece] = p
        first, later = self._weights
        lengths = sorted({len(piece) for piece in later})
        go_on = 1 - math.exp(self.log_stop)
        sums, scale = [1.0], 0.0
        for end in range(1, len(word) + 1):
            total = first.get(word[:end], 0.0) if end <= self._longest else 0.0
            for length in lengths:
                if length >= end:
                    break
                total += sums[-length] * go_on * later.get(word[end - length:end], 0.0)
            sums.append(total)
            if total < 1e-200:
                sums = [value / total for value in sums[-self._longest:]]
                scale += math.log(total)
        return math.log(sums[-1]) + scale + self.log_stop

    def expected_uses(self, words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, float]:
        """How often each piece is used, weighing segmentations by probability.

        The second value is the number of words counted.
        """
        uses = np.zeros(len(self.pieces) + 1)
        for index, codes in _same_length(words):
            arcs = self._arcs(codes)
            alpha = self._forward(arcs)
            length = codes.shape[1]
            log_p, go_on = np.append(self.log_p, -np.inf), math.log1p(-math.exp(self.log_stop))
            beta = np.full((len(codes), length + 1), -np.inf)
            beta[:, length] = 0
            weight = counts[index]
            for start in range(length - 1, -1, -1):
                ids = arcs[start]
                paths = log_p[ids] + beta[:, start + 1:start + 1 + ids.shape[1]] + (go_on if start else 0.0)
                beta[:, start] = _log_sum(paths)
                share = np.exp(alpha[:, start, None] + paths - alpha[:, -1:]) * weight[:, None]
                uses += np.bincount(ids.ravel(), share.ravel(), minlength=len(uses))
        return uses[:-1], float(counts.sum())

    def _arcs(self, codes: np.ndarray) -> list[np.ndarray]:
        """Per start position: the piece of each length there, or len(pieces) for none."""
        count, length = codes.shape
        arcs = []
        for start in range(length):
            key = np.full(count, 1 + (start == 0), np.uint64)
            keys = []
            for end in range(start, min(length, start + self._longest)):
                key = _extend(key, codes[:, end])
                keys.append(key)
            arcs.append(self._find(mix(np.stack(keys, axis=1))))
        return arcs

    def _forward(self, arcs: list[np.ndarray]) -> np.ndarray:
        count, length = len(arcs[0]), len(arcs)
        log_p, go_on = np.append(self.log_p, -np.inf), math.log1p(-math.exp(self.log_stop))
        alpha = np.full((count, length + 1), -np.inf)
        alpha[:, 0] = 0
        for end in range(1, length + 1):
            starts = range(max(0, end - self._longest), end)
            paths = np.stack(
                [alpha[:, s] + log_p[arcs[s][:, end - s - 1]] + (go_on if s else 0.0) for s in starts], axis=1)
            alpha[:, end] = _log_sum(paths)
        return alpha


def _extend(key: np.ndarray, codes) -> np.ndarray:
    with np.errstate(over="ignore"):
        return key * np.uint64(0x100000001B3) + codes.astype(np.uint64) + np.uint64(1)


def _piece_key(piece: bytes, starts: bool) -> np.uint64:
    key = np.full(1, 1 + starts, np.uint64)
    for byte in piece:
        key = _extend(key, np.array([byte]))
    return mix(key)[0]


def _log_sum(paths: np.ndarray) -> np.ndarray:
    top = paths.max(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        total = top + np.log(np.exp(paths - top[:, None]).sum(axis=1))
    return np.where(np.isneginf(top), -np.inf, total)


def _same_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length as a byte matrix, with their indexes; bounded in size."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = lengths[group[0]] if len(group) else 0
        step = max(1, 200_000 // max(length, 1))
        for at in range(0, len(group) if length else 0, step):
            index = group[at:at + step]
            codes = np.frombuffer(b"".join(words[i] for i in index), np.uint8)
            yield index, codes.reshape(len(index), length)


def fit_lattice(words: DataFrame, lattice: Lattice, rounds: int) -> Lattice:
    """Re-estimate piece probabilities on (word, uses) rows by expectation maximisation.

    Every distinct word counts once, since the lattice is there for words not seen
    before, and these are like rare words rather than like frequent ones.
    Each round is one pass over the distinct words; tasks return one row per
    piece, so the driver gets at most the vocabulary.
    """
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            uses, seen = np.zeros(len(model.pieces)), 0.0
            for batch in batches:
                # Words of any length count, the longest in parts.
                parts = [w[at:at + _LONG] for w in batch["word"].to_pylist() for at in range(0, len(w), _LONG)]
                part, n = model.expected_uses(parts, np.ones(len(parts)))
                uses, seen = uses + part, seen + n
            found = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, -1), pa.int32()), pa.array(np.append(uses[found], seen), pa.float64())],
                names=["piece", "uses"],
            )

        totals = (
            words.filter("uses > 0").select("word")
            .mapInArrow(count, "piece int, uses double")
            .groupBy("piece").agg(F.sum("uses")).toPandas().to_numpy()
        )
        uses = np.full(len(lattice.pieces), 1e-3)  # no piece becomes impossible
        found = totals[:, 0].astype(int)
        uses[found[found >= 0]] += totals[found >= 0, 1]
        seen = totals[found < 0, 1].sum()
        lattice = Lattice(lattice.pieces, lattice.log_p)
        lattice.set_weights(uses, (seen + 1) / (uses.sum() + 2))
    return lattice


class Counts:
    """Discounted shares of the words in one set of training documents."""

    def __init__(self, tokens: int, distinct: int, once: int, twice: int):
        self.tokens = tokens
        self.discount = (once + 1) / (once + 1 + 2 * (twice + 1))
        self.spared = self.discount * distinct / tokens if tokens else 1.0

    def log_p(self, uses: np.ndarray, log_rest: np.ndarray) -> np.ndarray:
        """Log of a word's discounted share plus what is spared for `log_rest`."""
        rest = log_rest + math.log(self.spared)
        if not self.tokens:
            return rest
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(np.maximum(uses - self.discount, 0) / self.tokens), rest)


def _kinds(docs: DataFrame, kind: str, most: int) -> tuple[str, int]:
    """An SQL expression that numbers the most frequent kinds from 1, all others 0, and their number."""
    rows = docs.groupBy(F.expr(kind).cast("string").alias("kind")).count().filter("kind IS NOT NULL")
    names = [row["kind"] for row in rows.orderBy(F.desc("count"), "kind").limit(most).collect()]
    listed = ", ".join("'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in names)
    return (f"coalesce(array_position(array({listed}), cast({kind} AS string)), 0)" if names else "0"), len(names) + 1


def score_documents(
    docs: DataFrame, model_file: str, trained_on: str, kind: str = "NULL", most_kinds: int = 16, rounds: int = 2
) -> DataFrame:
    """The log10 probability of every document under the subword lattice.

    `docs` has doc_id and text; `trained_on` is an SQL condition that picks the
    training documents, and `kind` an SQL expression for their kind (the
    `most_kinds` most frequent have counts of their own).  `model_file` is a sentencepiece vocabulary.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under add-one word counts), score, and lattice_score (log10
    probability by subword pieces alone, as if no word had been seen).

    NULL and empty texts hold the end token only.  Repeated rows are scored
    each.  Without training documents every word gets its lattice probability under the
    untrained vocabulary.  Other columns of `docs` are ignored.
    """
    number, kinds = _kinds(docs.filter(trained_on), kind, most_kinds)
    blocked = in_blocks(docs, F.expr(f"CASE WHEN {trained_on} THEN {number} END").cast("int").alias("kind"))
    by_kind = F.array(*[F.sum(F.col("uses")[k]) for k in range(kinds)])
    words = freeze(
        block_words(blocked, kinds).groupBy("word").agg(by_kind.alias("by_kind"), F.collect_list("block").alias("blocks"))
        .withColumn("uses", F.aggregate("by_kind", F.lit(0).cast("long"), lambda a, x: a + x)),
        "lattice-words")
    found = docs.filter(trained_on).groupBy(F.expr(number).cast("int").alias("kind")).count().collect()
    kind_ends = [sum(row["count"] for row in found if row["kind"] == k) for k in range(kinds)]

    columns = [F.col("uses"), *[F.col("by_kind")[k] for k in range(kinds)]]
    sums = words.agg(*[
        F.coalesce(s, F.lit(0)) for c in columns for s in (F.sum(c), F.count_if(c > 0), F.count_if(c == 1), F.count_if(c == 2))
    ]).first()
    ends = [sum(kind_ends), *kind_ends]
    counts = [
        Counts(sums[4 * i] + end, sums[4 * i + 1] + (end > 0), sums[4 * i + 2], sums[4 * i + 3])
        for i, end in enumerate(ends)
    ]
    tokens, distinct = counts[0].tokens, sums[1] + (ends[0] > 0)
    lattice = fit_lattice(words, Lattice.from_vocabulary(model_file), rounds)
    end_share = (ends[0] + 1) / (tokens + 2)

    def log_shares(uses: np.ndarray, by_kind: np.ndarray, log_q: np.ndarray) -> np.ndarray:
        """A row of log probabilities per word: over all documents, then in each kind."""
        common = counts[0].log_p(uses, log_q)
        # A word new to a kind is as likely a word of another kind as one never seen.
        rest = np.logaddexp(common, log_q) - math.log(2)
        return np.column_stack([common, *[c.log_p(by_kind[:, k], rest) for k, c in enumerate(counts[1:])]])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_q = lattice.word_scores(batch["word"].to_pylist()) + math.log1p(-end_share)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(log_q)], names=[*batch.schema.names, "log_q"])

    statistics = (
        words.select("blocks", "word", "by_kind")
        .mapInArrow(weigh, "blocks array<int>, word binary, by_kind array<long>, log_q double")
        .select(F.explode("blocks").alias("block"), "word", "by_kind", "log_q")
    )
    base_total = math.log10(tokens + distinct + 1)
    end_base = math.log10(ends[0] + 1) - base_total
    end_log_p = log_shares(np.array([ends[0]]), np.array([kind_ends]), np.array([math.log(end_share)]))[0]
    log_prior = np.log((np.array([0, *kind_ends]) + 1) / (ends[0] + kinds + 1))

    def score(group: pa.Table, known: pa.Table) -> pa.Table:
        place = {word: i for i, word in enumerate(known["word"].to_pylist())}
        by_kind = known["by_kind"].combine_chunks().flatten().to_numpy().reshape(len(place), kinds)
        uses = by_kind.sum(axis=1)
        base = np.log10(uses + 1.0) - base_total
        log_q = known["log_q"].to_numpy()
        log_p = log_shares(uses, by_kind, log_q)
        rows, doc_ids = [], []
        for batch in unpack(group):
            doc_ids.append(batch["doc_id"])
            for text in text_bytes(batch["text"]):
                at = np.array([place[word] for word in lower_words(text)], np.int64)
                paths = log_p[at].sum(axis=0) + end_log_p + log_prior
                rows.append((
                    len(at) + 1,
                    int((uses[at] > 0).sum()) + (ends[0] > 0),
                    float(base[at].sum()) + end_base,
                    float(np.logaddexp.reduce(paths)) / _LN10,
                    float(log_q[at].sum() + math.log(end_share)) / _LN10,
                ))
        n_tokens, n_known, base_score, scores, lattice_scores = zip(*rows, strict=True) if rows else ((),) * 5
        return pa.table({
            "doc_id": pa.chunked_array(doc_ids),
            "n_tokens": pa.array(n_tokens, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([tokens] * len(rows), pa.int64()),
            "base_score": pa.array(base_score, pa.float64()),
            "score": pa.array(scores, pa.float64()),
            "lattice_score": pa.array(lattice_scores, pa.float64()),
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        blocked.groupBy("block")
        .cogroup(statistics.groupBy("block"))
        .applyInArrow(
            score,
            f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
            "lattice_score double",
        )
    )
