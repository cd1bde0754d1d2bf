"""Find groups of documents whose five-word runs overlap, by weighted minimum hashing.

A text is the multiset of its runs of `SHINGLE` words, in lower case.  Every run starts random
point processes over its weight, one for each doubling of the weight, so a run
found a thousand times costs ten processes, not a thousand.  The earliest point in each of
`SLOTS` slots makes the signature; two texts agree in a slot with the
probability of their weighted Jaccard similarity.  Signatures are cut into bands, texts that share
a band are candidates.  A byte of each slot shows which of them may be similar at all; these
are linked if the overlap of their multisets is large enough.

Copies are joined into one node first.  Texts of one band bucket are not compared
pair by pair: one of them is compared with those not yet in its group, then leaves the
bucket, until all that are left belong together.  A task does so for a whole bucket of
up to `BUCKET` texts; larger buckets take a distributed round for each such text.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import small_batches
from starmart.llm.words import FlatWords, mix, slices, text_bytes
from starmart.operators.components import connected_components
from starmart.session import freeze

SHINGLE = 5
BANDS, ROWS = 20, 5
SLOTS = BANDS * ROWS
SIMILARITY = 0.8
BUCKET = 20_000
_TEXT_BYTES = 200_000  # looked at together


def shingle_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct word runs of each text.

    A text of fewer than five words is one run; a text without words has none.
    """
    words = FlatWords([text.lower() for text in texts])
    first, runs = words.windows(SHINGLE)
    owner = words.text[first]
    n_words = np.bincount(words.text, minlength=words.size)
    starts = np.cumsum(n_words) - n_words
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE - 1):
            has = n_words[short] > k
            whole[has] = mix(whole[has] + words.hash[starts[short[has]] + k])
        owner, runs = np.concatenate([owner, short]), np.concatenate([runs, whole])
    _, at, counts = np.unique(mix(runs + mix(owner)), return_index=True, return_counts=True)
    return owner[at], runs[at], counts


def signatures(owner: np.ndarray, runs: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """A row of `SLOTS` values per text; texts without runs keep zeros.

    The process of a run's k-th doubling covers the weights 2**(k-1) to 2**k
    (the first: 0 to 1); its points count if they lie below the run's weight.
    """
    out = np.zeros((size, SLOTS), np.uint64)
    total = np.bincount(owner, counts, minlength=size)
    horizon = np.where(total > 0, SLOTS * (math.log(SLOTS) + 2) / np.maximum(total, 1), 0.0)
    doublings = 1 + np.ceil(np.log2(counts)).astype(np.int64)
    element = np.repeat(np.arange(len(runs)), doublings)
    level = np.arange(len(element)) - np.repeat(np.cumsum(doublings) - doublings, doublings)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed = mix(runs[element] + level.astype(np.uint64))
    text, weight = owner[element], counts[element]
    open_texts = total > 0
    while open_texts.any():
        here = np.flatnonzero(open_texts[text])
        time = np.zeros(len(here))
        found = []
        step = 1
        while len(here):
            # The fewer processes are left, the more of their points are drawn at once.
            steps = np.arange(step, step + max(1, min(64, 100_000 // len(here))), dtype=np.uint64)
            step += len(steps)
            with np.errstate(over="ignore"):
                draw = mix(seed[here, None] + steps * np.uint64(0xD1342543DE82EF95))
            times = np.log1p((draw >> np.uint64(11)).astype(float) * -(2.0**-53)) / -width[here, None]
            times[:, 0] += time
            times = np.cumsum(times, axis=1)
            process, at = np.nonzero(times <= horizon[text[here], None])
            point, draw, early = here[process], mix(draw[process, at]), times[process, at]
            place = low[point] + width[point] * (draw >> np.uint64(40)).astype(float) * 2.0**-24
            slot = text[point] * SLOTS + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
            inside = place < weight[point]
            found.append((slot[inside], early[inside], draw[inside] | np.uint64(1)))
            more = times[:, -1] <= horizon[text[here]]
            here, time = here[more], times[more, -1]
        slot, time, value = (np.concatenate(parts) for parts in zip(*found, strict=True))
        earliest = np.full(out.size, np.inf)
        np.minimum.at(earliest, slot, time)
        first = time == earliest[slot]
        out.reshape(-1)[slot[first]] = value[first]
        # Few texts have a slot without a point so far; these go on for twice as long.
        open_texts &= (out == 0).any(axis=1)
        horizon = np.where(open_texts, 2 * horizon, horizon)
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    total = np.zeros((len(values), BANDS), np.uint64)
    for row in range(ROWS):
        total = mix(total + values[:, row::ROWS])
    return mix(total + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(values: np.ndarray) -> list[bytes]:
    """A byte of each slot."""
    return [row.tobytes() for row in (values >> np.uint64(8)).astype(np.uint8)]


def _node(text: bytes) -> bytes:
    """Texts with the same words in the same order are one node."""
    return hashlib.md5(b" ".join(text.lower().split())).digest()


def _signed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, node, bands, sketch); texts without words have no node."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for first, end in slices(texts, _TEXT_BYTES):
                part = texts[first:end]
                owner, runs, counts = shingle_counts(part)
                values = signatures(owner, runs, counts, len(part))
                filled = np.bincount(owner, minlength=len(part)) > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        batch["text_hash"].slice(first, end - first),
                        pa.array([_node(t) if f else None for t, f in zip(part, filled, strict=True)], pa.binary()),
                        pa.array(list(_bands(values)), pa.list_(pa.int64())),
                        pa.array(_sketches(values), pa.binary()),
                    ],
                    names=["doc_id", "text_hash", "node", "bands", "sketch"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, f"doc_id {id_type}, text_hash long, node binary, bands array<long>, sketch binary")


def _promising(members: DataFrame, similarity: float) -> DataFrame:
    """The members (bucket, node, hub, sketch) that may be similar to another of their bucket.

    Their `hub` becomes one that they may be similar to.  Slots agree with the probability of the
    similarity, so five standard errors below it next to no similar text is missed.
    """
    least = SLOTS * similarity - 5 * math.sqrt(SLOTS * similarity * (1 - similarity))

    def choose(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, SLOTS)
        hub = np.full(len(sketches), -1)
        for i in range(len(sketches)):
            if hub[i] < 0:
                near = (sketches == sketches[i]).sum(axis=1) >= least
                if near.sum() > 1:
                    hub[near & (hub < 0)] = i
        chosen = np.flatnonzero(hub >= 0)
        return pa.table({
            "bucket": group["bucket"].take(pa.array(chosen)), "node": group["node"].take(pa.array(chosen)),
            "hub": group["node"].take(pa.array(hub[chosen]))})

    return members.groupBy("bucket").applyInArrow(choose, "bucket long, node binary, hub binary")


def _run_lists(docs: DataFrame) -> DataFrame:
    """(node, runs): 32-bit hashes of a text's runs, sorted, the k-th use of a run having its own."""

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for first, end in slices(texts, _TEXT_BYTES):
                part = texts[first:end]
                owner, runs, counts = shingle_counts(part)
                use = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                values = (mix(np.repeat(runs, counts) + use.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
                owner = np.repeat(owner, counts)
                order = np.lexsort((values, owner))
                ends = np.cumsum(np.bincount(owner, minlength=len(part)))
                lists = [p.tobytes() for p in np.split(values[order], ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(t) for t in part], pa.binary()), pa.array(lists, pa.binary())],
                    names=["node", "runs"])

    return docs.select("text").mapInArrow(runs_of, "node binary, runs binary")


def _close(left: np.ndarray, right: np.ndarray, similarity: float) -> bool:
    """Whether two sorted run lists overlap by at least `similarity`."""
    if min(len(left), len(right)) < similarity * max(len(left), len(right)):
        return False
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared >= similarity * (len(both) - shared)


def _settled(members: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the groups in each bucket of `members` (bucket, node, component)."""

    def settle(group: pa.Table) -> pa.Table:
        nodes, label = group["node"].to_pylist(), group["component"].to_pylist()
        lists = [np.frombuffer(run, "<u4") for run in group["runs"].to_pylist()]
        left = set(range(len(nodes)))
        links = []
        while len(sizes := Counter(label[i] for i in left)) > 1:
            own = min(sizes, key=lambda c: (sizes[c], c))
            hub = min(i for i in left if label[i] == own)
            left.remove(hub)
            for i in sorted(left):
                if label[i] != label[hub] and _close(lists[hub], lists[i], similarity):
                    links.append((max(nodes[hub], nodes[i]), min(nodes[hub], nodes[i])))
                    joined = label[i]
                    label = [label[hub] if c == joined else c for c in label]
        return pa.table({name: pa.array([link[k] for link in links], pa.binary()) for k, name in enumerate("ab")})

    return members.join(runs, "node").select("bucket", "node", "component", "runs").groupBy("bucket").applyInArrow(
        settle, "a binary, b binary").distinct()


def _linked(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose multisets overlap by at least `similarity`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [
                _close(np.frombuffer(left.as_buffer(), "<u4"), np.frombuffer(right.as_buffer(), "<u4"), similarity)
                for left, right in zip(batch["left"], batch["right"], strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return (
        pairs.join(runs.select(F.col("node").alias("a"), F.col("runs").alias("left")), "a")
        .join(runs.select(F.col("node").alias("b"), F.col("runs").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(compare, "a binary, b binary")
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document; the class is its smallest doc_id.

    Two documents share a class if a chain of texts, each similar enough to the
    next, leads from one to the other.

    NULL, empty and blank texts are alike in nothing and are classes of their
    own.  Repeated rows and copies share a class.  Letter case (A-Z) and white space do
    not count.  A NULL doc_id gets the class of its text, or NULL if alone.  An empty
    table gives no rows; other columns are ignored.
    """
    with small_batches(docs.sparkSession):
        return _classes(docs, similarity)


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    signed = freeze(_signed(docs), "near-duplicate-signatures")
    nodes = signed.filter("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    listed = nodes.select("node", "sketch", F.explode("bands").alias("bucket"))
    shared = listed.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = listed.join(shared, "bucket")
    members = freeze(
        _promising(members.filter(F.col("n") <= BUCKET).drop("n"), similarity).unionByName(
            members.filter(F.col("n") > BUCKET).drop("n", "sketch")),
        "near-duplicate-buckets")
    # One document of each node brings its text.  These grow with the corpus, so they are shuffled at every size.
    candidates = nodes.select("node", "one").join(members.select("node").distinct(), "node", "left_semi").select(
        F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(
        candidates.hint("merge"),
        texts["doc_id"].eqNullSafe(F.col("id")) & (texts["text_hash"] == F.col("hash")), "left_semi")
    runs = freeze(_run_lists(texts).dropDuplicates(["node"]), "near-duplicate-runs")

    # First every text meets the smallest text it shares a bucket with.
    pairs = members.groupBy("node").agg(F.min("hub").alias("b")).select(F.col("node").alias("a"), "b").filter("a <> b")
    links = freeze(_linked(pairs, runs, similarity), "near-duplicate-links")
    groups = freeze(connected_components(links), "near-duplicate-groups")
    members = members.select("bucket", "node")
    while True:
        placed = members.join(groups, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component"))
        parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.min("node").alias("hub"))
        # The text to compare comes from the smallest group, so that the fewest turns are needed.
        hubs = parts.groupBy("bucket").agg(
            F.min(F.struct("n", "component", "hub")).alias("least"), F.count("*").alias("groups"), F.sum("n").alias("texts")
        ).filter("groups > 1").select("bucket", "least.hub", F.col("least.component").alias("own"), "texts")
        members = freeze(placed.join(hubs, "bucket"), "near-duplicate-buckets")
        if members.isEmpty():
            break
        small, large = members.filter(F.col("texts") <= BUCKET), members.filter(F.col("texts") > BUCKET)
        pairs = large.filter("component <> own").select(
            F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
        found = freeze(
            _linked(pairs, runs, similarity).union(_settled(small, runs, similarity)), "near-duplicate-links")
        members = large.filter("node <> hub").select("bucket", "node")
        if not found.isEmpty():
            links = links.union(found)
            groups = freeze(connected_components(links), "near-duplicate-groups")

    placed = signed.select("doc_id", "node").join(groups, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component"))
    classes = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(classes, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class the smallest doc_id stays.

    Rows that repeat a doc_id are one document.  Rows without a doc_id stay.
    """
    classes = near_duplicate_classes(docs.filter("doc_id IS NOT NULL"), similarity)
    first = classes.filter("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id IS NULL"))
