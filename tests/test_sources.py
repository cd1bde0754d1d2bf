"""Reading the raw sources: binding by name, CSV quirks and the required-source rule."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from starmart.schemas import SOURCES
from starmart.sources import MissingSourcesError, load_sources, read_sources


def write_csv(folder: Path, table: str, header: list[str], rows: list[list[str]]) -> None:
    with open(folder / f"{table}.csv", "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def write_minimal(folder: Path, skip: set[str] = frozenset()) -> None:
    for name, (table, schema) in SOURCES.items():
        if name in skip:
            continue
        header = list(reversed(schema.fieldNames())) + ["extra_column"]
        write_csv(folder, table, header, [])


def test_missing_sources_are_named_together(spark, tmp_path):
    write_minimal(tmp_path, skip={"payments", "mql", "categories"})
    with pytest.raises(MissingSourcesError) as err:
        read_sources(spark, str(tmp_path), fmt="csv")
    assert err.value.missing == ["payments", "mql"]
    assert "order_payments" in str(err.value) and "marketing_leads" in str(err.value)


def test_absent_translations_read_as_empty(spark, tmp_path):
    write_minimal(tmp_path, skip={"categories"})
    sources = read_sources(spark, str(tmp_path), fmt="csv")
    assert sources["categories"].columns == ["product_category_name", "product_category_name_english"]
    assert sources["categories"].count() == 0
    counts = {r["source_name"]: (r["row_count"], r["column_count"]) for r in load_sources(sources).collect()}
    assert [counts[n][1] for n in SOURCES] == [8, 7, 5, 5, 5, 9, 4, 3, 13, 2]
    assert counts["categories"] == (0, 2)


def test_csv_binds_by_header_and_nulls_tokens(spark, tmp_path):
    write_minimal(tmp_path, skip={"reviews"})
    # Invented reviews with a quoted line break, an NA score and a bad timestamp.
    write_csv(
        tmp_path, "order_reviews",
        ["review_comment_message", "order_id", "review_id", "review_score", "review_creation_date",
         "review_answer_timestamp"],
        [["bom\nproduto", "o1", "r1", "5", "2018-01-02 00:00:00", "2018-01-03 10:00:00"],
         ["", "o2", "r2", "NA", "not a date", "2018-01-04"]],
    )
    sources = read_sources(spark, str(tmp_path), fmt="csv", options={"reviews": {"multiLine": "true"}})
    got = [tuple(r) for r in sources["reviews"].orderBy("review_id").collect()]
    assert sources["reviews"].columns == SOURCES["reviews"][1].fieldNames()
    assert got[0][:3] == ("r1", "o1", 5) and got[0][3].year == 2018
    assert got[1][2] is None and got[1][3] is None and got[1][4].day == 4


def test_parquet_sources_keep_text_exactly(spark, data_dir):
    sources = read_sources(spark, f"{data_dir}/odd")
    assert sources["orders"].schema == SOURCES["orders"][1]
    raw = spark.read.parquet(f"{data_dir}/odd/shop_orders.parquet")
    assert sources["orders"].select("order_status").exceptAll(raw.select("order_status")).count() == 0


def test_csv_timestamps_ignore_the_session_zone(spark, tmp_path):
    write_minimal(tmp_path, skip={"mql"})
    # 2021-03-14 02:30 does not exist in New York (clocks jump); it must survive unchanged.
    write_csv(tmp_path, "marketing_leads", ["mql_id", "first_contact_date", "origin"],
              [["m1", "2021-03-14 02:30:00", "web"]])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = read_sources(spark, str(tmp_path), fmt="csv")["mql"].first()["first_contact_date"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (got.hour, got.minute) == (2, 30)


def test_paths_override_the_default_layout(spark, tmp_path):
    write_minimal(tmp_path, skip={"sellers"})
    other = tmp_path / "elsewhere"
    other.mkdir()
    write_csv(other, "sellers_export", ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
              [["s1", "1000", "x", "SP"]])
    sources = read_sources(spark, str(tmp_path), fmt="csv",
                           paths={"sellers": str(other / "sellers_export.csv")})
    assert [tuple(r) for r in sources["sellers"].collect()] == [("s1", 1000, "x", "SP")]
