"""Language identification on invented languages, on odd rows, and its parts."""

from __future__ import annotations

import random

import numpy as np

from starmart.llm import languages
from starmart.llm.languages import UNKNOWN, fit_languages, identify_languages, letters

_SYLLABLES = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["łu", "żó", "ęc", "śń"]}


def _invented(spark, count: int, seed: int):
    """Texts of made-up words; each language has its own syllables."""
    chance = random.Random(seed)
    rows = []
    for i in range(count):
        lang = chance.choice(list(_SYLLABLES))
        words = ["".join(chance.choices(_SYLLABLES[lang], k=3)) for _ in range(chance.choice([3, 40, 300]))]
        rows.append((i, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_new_texts_get_their_language(spark):
    model = fit_languages(_invented(spark, 300, seed=1), passages=600)
    assert model.languages == ["aa", "bb", "cc"]
    new = _invented(spark, 200, seed=2)
    rows = identify_languages(new, model).join(new.select("doc_id", "lang"), "doc_id").collect()
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 198
    assert np.mean([row["reliable"] for row in rows]) > 0.95
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_texts_in_no_learnt_language_are_not_relied_on(spark):
    model = fit_languages(_invented(spark, 300, seed=1), passages=600)
    foreign = spark.createDataFrame([(1, "xqx zpw jjf wpd " * 9), (2, "日本語の文章です " * 5)], "doc_id long, text string")
    assert not any(row["reliable"] for row in identify_languages(foreign, model).collect())


def test_odd_rows(spark, odd, empty):
    model = fit_languages(odd.withColumnRenamed("key", "lang_pred"))
    rows = identify_languages(odd, model).collect()
    assert len(rows) == odd.count()
    texts = {row["doc_id"]: row["text"] for row in odd.collect()}
    for row in rows:
        has_letter = any(map(str.isalpha, texts[row["doc_id"]] or ""))
        assert (row["lang_pred"] == UNKNOWN) == (not has_letter)
        assert has_letter or (row["score"], row["reliable"]) == (0.0, False)
    assert identify_languages(empty, model).count() == 0
    untaught = identify_languages(odd, fit_languages(empty)).collect()
    assert {row["lang_pred"] for row in untaught} == {UNKNOWN}


def test_average_covers_the_whole_text_and_all_runs(monkeypatch):
    vectors = np.random.default_rng(5).integers(-9, 9, (languages.BUCKETS + 1, 3)).astype(float)
    vectors[-1] = 0
    text = letters("Der Hund 12 lief über-all hin") * 3
    whole = languages._average(text, vectors)
    monkeypatch.setattr(languages, "_STEP", 7)
    assert np.allclose(languages._average(text, vectors), whole)
    ids = [int(b) for found in languages._buckets(np.frombuffer(letters("ab c"), np.uint8)) for b in found]
    # " a", "ab", "b ", " c", "c " / " ab", "ab ", " c " / " ab "
    assert sum(b < languages.BUCKETS for b in ids) == 9
    assert letters("½ 12 !") == b"" and letters(None) == b""


def test_threshold_keeps_the_wrong_share_low():
    shares = np.array([[0.9, 0.1], [0.8, 0.2], [0.7, 0.3], [0.6, 0.4]])
    assert languages._rely_from(shares, np.array([0, 0, 1, 0]), 0.25) == 0.6
    assert languages._rely_from(shares, np.array([0, 0, 1, 0]), 0.1) == 0.8
    assert languages._rely_from(shares, np.array([1, 1, 1, 1]), 0.1) == 1.0
