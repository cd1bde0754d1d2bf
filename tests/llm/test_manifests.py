"""The corpus manifest against a plain hash tree, and on odd rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starmart.llm.manifests import FIELDS, SPAN, document_manifest, fold


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    values = [row[name] for name in FIELDS]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def _roots(rows) -> tuple[dict, str]:
    languages = sorted({row["lang"] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {}
    for lang in languages:
        own = [(row["doc_id"] is None, row["doc_id"] or 0, _leaf(row)) for row in rows if row["lang"] == lang]
        subroots[lang] = _top([leaf for *_, leaf in sorted(own)])
    return subroots, _top([subroots[lang] for lang in languages])


def _check(docs) -> None:
    rows = docs.collect()
    subroots, root = _roots(rows)
    found = document_manifest(docs).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(row["leaf"] for row in found) == sorted(map(_leaf, rows))
    assert {row["root"] for row in found} == {row["folded"] for row in found} == {root}
    assert {row["subroot"] for row in found} == set(subroots.values())


def test_equals_a_plain_tree(spark):
    """A language with more leaves than one task takes, one with a single leaf, and some in between."""
    many = [(i * 7 % 5000, f"s{i % 3}", "b", i, f"text {i}") for i in range(SPAN + 10)]
    others = [(5000 + i, "s", ["a", "é", None][min(2, i % 9)], i, f"text {i}") for i in range(100)]
    rows = [*many, *others, (9999, None, "single", None, None)]
    _check(spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string"))


def test_a_changed_text_does_not_lead_to_the_root(spark):
    rows = [(i, "s", "en", 1, "Some Text", "Some Text" if i else "some text") for i in range(20)]
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars int, text string, received string")
    found = document_manifest(docs, received="received").select(
        "doc_id", (fold(F.col("received_leaf"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert {row["doc_id"] for row in found if not row["same"]} == {0}


def test_odd_rows(spark, odd, empty):
    """NULLs in every column, repeated rows, and columns named like those the manifest makes."""
    docs = odd.withColumns({"n_chars": F.length("text"), "leaf": F.lit(1), "proof": F.lit(2), "tree": F.lit(3)})
    nameless = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    _check(docs.unionByName(nameless))
    assert document_manifest(empty.withColumn("n_chars", F.lit(1))).count() == 0
