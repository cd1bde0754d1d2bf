"""CSV with line breaks in quoted fields, read by many tasks, against what was written."""

from __future__ import annotations

import random

import pytest

from starmart.sources.quoted_csv import read_quoted_csv


@pytest.fixture
def small_splits(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_survive_any_split(spark, small_splits, tmp_path):
    """Texts are made up: quotes, commas, both kinds of line break, and one longer than many splits."""
    chance = random.Random(6)
    parts = ['"', ",", "\n", "\r\n", "olá", " x ", "\n\n", '""', "a,b"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 30))) + "." for _ in range(300)]
    texts[150] = 'line with "quotes"\n' * 100 + "."
    rows = [(str(i), text, None if i % 3 else "t") for i, text in enumerate(texts)]
    folder = str(tmp_path / "reviews.csv")
    spark.createDataFrame(rows, "id string, message string, block string").coalesce(2).write.csv(
        folder, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert spark.read.text(folder).rdd.getNumPartitions() > 20
    found = read_quoted_csv(spark, folder)
    assert found.columns == ["id", "message", "block"]
    assert sorted(map(tuple, found.collect()), key=lambda row: int(row[0])) == rows


def test_files_that_end_lines_with_carriage_returns(spark, small_splits, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,message\r\n1,"two\r\nlines"\r\n\r\n2,plain\r\n3,"last"')
    rows = read_quoted_csv(spark, str(tmp_path / "a.csv")).collect()
    assert sorted(map(tuple, rows)) == [("1", "two\r\nlines"), ("2", "plain"), ("3", "last")]


def test_a_file_with_only_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,message\n")
    assert read_quoted_csv(spark, str(tmp_path / "a.csv")).collect() == []
