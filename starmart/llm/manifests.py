"""A hash tree over a corpus, and for every document the proof that it belongs to it.

Each document is a leaf.  The leaves of a language form a tree of up to `FAN` children a node, and the
languages' roots one more tree, whose root stands for the whole corpus.

Nodes are worked off in the order of their labels (level, number), so children come before their
parents: a priority queue holds the digests sent to nodes that are still to come.  A task does so for `SPAN`
neighbouring leaves.  What it sends further up is written as a table, and the next
round deals it out by label, so that no task ever holds more than `SPAN` nodes.  Then the sweep is
reversed: from the root down, every node sends its children their proof, which is its own and
the digests of their siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_row_key
from starmart.session import freeze

FAN = 8
_LEVELS = 4
SPAN = FAN**_LEVELS
#: Marks in each step of a proof where the node's own digest belongs.
OWN = "*"

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of some values: `-` for NULL, else the length in bytes, a colon and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.reduce(proof, digest, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof one after another."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree, as far as one task sees them."""
    levels = 0
    while leaves > 1 and levels < _LEVELS:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def _forward(digests: list[str], height: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest of the top node, and what each node above the leaves received, by label."""
    received: dict[tuple[int, int], list[str]] = {}
    top = digests[0]
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(digests)] if height else []
    while queue:
        label = level, number = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        received[label] = children
        top = hashlib.sha256("".join(children).encode()).hexdigest()
        if level < height:
            heappush(queue, ((level + 1, number // FAN), number, top))
    return top, received


def _backward(received: dict[tuple[int, int], list[str]], height: int, proof: list[str]) -> list[list[str]]:
    """The proof of every leaf, given that of the top node."""
    leaves = []
    queue = [((-height, 0), proof)]
    while queue:
        (level, number), proof = heappop(queue)
        if not level:
            leaves.append(proof)
            continue
        children = received[-level, number]
        for i in range(len(children)):
            step = "".join([*children[:i], OWN, *children[i + 1:]])
            heappush(queue, ((level + 1, number * FAN + i), [step, *proof]))
    return leaves


def _digests(group: pa.Table) -> tuple[pa.Table, list[str], int]:
    group = group.take(pc.sort_indices(group["place"]))
    return group, group["digest"].to_pylist(), _height(group["leaves"][0].as_py())


def _parents(nodes: DataFrame) -> DataFrame:
    """One node for every `SPAN` neighbours of a tree."""

    def merge(group: pa.Table) -> pa.Table:
        group, digests, height = _digests(group)
        first = group.slice(0, 1)
        return pa.table({
            "tree": first["tree"], "leaves": pa.array([-(-first["leaves"][0].as_py() // SPAN)]),
            "place": pa.array([first["place"][0].as_py() // SPAN]), "digest": pa.array([_forward(digests, height)[0]])})

    return nodes.select("tree", "leaves", "place", "digest").groupBy("tree", F.expr(f"place div {SPAN}")).applyInArrow(
        merge, "tree long, leaves long, place long, digest string")


def _with_proofs(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """`nodes` with their proofs, given those of `parents`."""

    def deliver(group: pa.Table, parent: pa.Table) -> pa.Table:
        group, digests, height = _digests(group)
        proofs = _backward(_forward(digests, height)[1], height, parent["proof"][0].as_py())
        return group.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    schema = nodes.withColumn("proof", F.lit(None).cast("array<string>")).schema
    return nodes.groupBy("tree", F.expr(f"place div {SPAN}")).cogroup(
        parents.select("tree", "place", "proof").groupBy("tree", "place")).applyInArrow(deliver, schema)


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the given nodes to one node a tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("leaves")).first()[0] or 1) > 1:
        levels.append(freeze(_parents(levels[-1]), "manifest-nodes"))
    return levels


def document_manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """(doc_id, leaf, received_leaf, subroot, root, proof) for every row of `docs`.

    A leaf is the digest of the row's `FIELDS`.  `received` names the column with the text of a copy of
    the documents that is to be checked; `received_leaf` is the leaf with that text.
    `subroot` stands for the documents of a language, in the order of their ids, `root` for all.  `fold`
    leads from a leaf and its `proof` to the root if nothing was changed.

    NULL is a value of its own, and NULL languages form a tree, which comes first.  NULL ids come last in
    their tree, equal ids by their leaves.  Repeated rows are leaves each.  Other columns are ignored.  An
    empty table gives no rows.
    """
    # Texts are read once; from here on only digests move.
    leaves = freeze(docs.select(
        "doc_id", "lang", record_digest([F.col(name) for name in FIELDS]).alias("digest"),
        record_digest([F.col(received if name == "text" else name) for name in FIELDS]).alias("received_leaf")),
        "manifest-leaves")
    placed = with_row_key(leaves, "row", [F.col("lang").isNotNull(), "lang", "doc_id", "digest", "received_leaf"])
    trees = placed.groupBy(F.col("lang").alias("of")).agg(F.min("row").alias("tree"), F.count("*").alias("leaves"))
    nodes = freeze(
        placed.join(trees, F.col("lang").eqNullSafe(F.col("of")))
        .select("tree", "leaves", (F.col("row") - F.col("tree")).alias("place"), "digest", "doc_id", "received_leaf"),
        "manifest-nodes")
    languages = _grow(nodes)
    # A tree's number is the row it starts at, so the numbers are in the order of the languages.
    members = languages[-1].select(F.col("tree").alias("member"), "digest")
    count = members.count()
    top = _grow(freeze(with_row_key(members, "row", ["member"], unique=True).select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("leaves"), (F.col("row") - 1).alias("place"),
        "digest", "member"), "manifest-nodes"))
    root = top[-1].first()

    proofs = top[-1].withColumn("proof", F.array().cast("array<string>"))
    for level in reversed(top[:-1]):
        proofs = _with_proofs(level, proofs)
    proofs = freeze(proofs.select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot")),
        "manifest-proofs")
    languages[0] = nodes.join(proofs.select("tree", "subroot"), "tree")
    for level in reversed(languages[:-1]):
        proofs = _with_proofs(level, proofs)
    if len(languages) == 1:
        proofs = languages[0].join(proofs.select("tree", "proof"), "tree")
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "received_leaf", "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), "proof")
