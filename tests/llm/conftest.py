"""Fixtures for the text operators: a session and small tables with odd rows."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from starmart.session import build_session

#: Invented texts: NULL, empty, blank, short, repeated, very long, with odd characters.
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "two words", "a  b\n\n c\t", "\x00\x1c x", "日本語 テスト ﬁ é ▁ ▁x", "😀" * 50,
    "the cat sat on the mat\nthe cat sat on the mat", "x" * 5000, "word " * 3000, "don't  I'll\n\n\nstop ",
    "<|endoftext|> <s> <0x0A>",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("text-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd texts with a repeated row, a NULL source, and columns whose names operators use themselves."""
    rows = [(i, text, None if i % 3 else "s", "en" if i % 2 else None, 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        [*rows, rows[9]], "doc_id long, text string, source string, lang string, size long").withColumnsRenamed(
        {"size": "key"})


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
