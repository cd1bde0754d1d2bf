"""All stages of the corpus pipeline on odd rows, with columns named like those the stages add."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import sentencepiece


def test_every_stage_on_odd_rows(spark, odd, vocabularies, tmp_path):
    chance = random.Random(3)
    words = ["tree", "house", "river", "stone", "bread", "cloud", "light", "wind"]
    plain = lambda: " ".join(chance.choices(words, k=40))
    copied = plain()
    # Made up: a rude word marks toxic texts, and one text holds a credential.
    texts = [f"{plain()} grumblehead" if i % 3 == 0 else plain() for i in range(300)]
    texts += [copied, copied, copied.upper(), "token=abcdef123456 " + plain()]
    rows = [(100 + i, text, "ab"[i % 2], "en", i) for i, text in enumerate(texts)]
    docs = odd.union(spark.createDataFrame(rows, odd.schema)).selectExpr(
        "*", "1 AS n_chars", "'a' AS toxicity", "2 AS spans", "3 AS blob", "4 AS copies", "5 AS _key", "6 AS _copy",
        "7 AS _spans", "8 AS _blob")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(100 + i, 0, int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        if name != "subword pieces":
            assert docs.columns == before.columns
            kept[name] = docs.collect()
    clean = {row["doc_id"] for row in kept["toxicity"]}
    assert not clean & {100 + i for i in range(0, 300, 3)} and clean >= {100 + i for i in range(300) if i % 3}
    once = Counter(row["doc_id"] for row in kept["near duplicates"])
    assert max(once.values()) == 1 and len(once.keys() & {400, 401, 402}) == 1 and 403 in once
    assert {row["toxicity"] for row in kept["secrets"]} == {"a"} and {row["_spans"] for row in kept["secrets"]} == {7}
    assert not any("abcdef123456" in (row["text"] or "") for row in kept["secrets"])
    assert len(kept["secrets"]) == len(kept["near duplicates"])
    texts = {row["doc_id"]: row["text"] for row in kept["source mix"]}
    assert Counter(row["doc_id"] for row in kept["source mix"]).most_common(1)[0][1] <= 2
    library = sentencepiece.SentencePieceProcessor(model_file=f"{vocabularies}/piece_bpe_32k.model")
    for row in docs.collect():
        assert list(row["ids"]) == library.encode(texts[row["doc_id"]] or "")
