"""Generic operators and expressions on small rows built here, odd ones included."""

from __future__ import annotations

from datetime import date

from support import ts
from pyspark.sql import functions as F

from starmart.functions import (
    date_key,
    elapsed_days,
    elapsed_hours,
    fill_unknown,
    normalize_label,
    numeric_value,
    round_half_up,
)
from starmart.operators import (
    dedupe_keep_first,
    duplicate_count,
    label_dimension,
    null_count,
    orphan_count,
    with_row_key,
)
from starmart.operators.keys import lasting_keys


def test_normalize_label_trims_unicode_space_and_nulls_tokens(spark):
    values = [" Social ", "\tSOCIAL ", "social", "", "  ", "NaN", "None", None, "cama mesa",
              "Cama Mesa "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_label("v")).collect()]
    assert got == ["social", "social", "social", None, None, None, None, None, "cama mesa",
                   "cama mesa"]
    filled = [r[0] for r in df.select(fill_unknown(normalize_label("v"))).collect()]
    assert filled[3:8] == ["unknown"] * 5


def test_round_half_up_goes_through_a_decimal(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (3.125,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [1.01, 2.68, 3.13, -1.01, None]


def test_elapsed_time_keeps_fractions_and_sign(spark):
    df = spark.createDataFrame(
        [(ts("2018-01-01 12:00"), ts("2018-01-10 06:00")), (ts("2018-01-10"), ts("2018-01-09 18:00")),
         (ts("2018-01-10"), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(elapsed_days("a", "b"), elapsed_hours("a", "b")).collect()
    assert [tuple(r) for r in got] == [(8.75, 210.0), (-0.25, -6.0), (None, None)]


def test_date_key_and_iso_week(spark):
    df = spark.createDataFrame([(ts("2021-01-01 23:59"),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(date_key("t")).collect()] == [20210101, None]
    assert spark.range(1).select(F.weekofyear(F.lit(date(2021, 1, 1)))).first()[0] == 53


def test_numeric_value_reads_text(spark):
    df = spark.createDataFrame([("12",), ("available",), (None,), ("3.5",)], "v string")
    assert [r[0] for r in df.select(numeric_value("v")).collect()] == [12.0, 0.0, 0.0, 3.5]


def test_row_key_is_gapless_ordered_and_ignores_partitioning(spark):
    base = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    for parts in (1, 7, 31):
        keyed = with_row_key(base.repartition(parts), "key", ["k"])
        got = keyed.orderBy("key").collect()
        assert [r["key"] for r in got] == list(range(1, 5001))
        assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_row_key_puts_null_last_and_numbers_copies(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",), ("a",)], "v string")
    got = [tuple(r) for r in with_row_key(df, "key", ["v"]).orderBy("key").collect()]
    assert got == [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, None)]


def test_row_key_splits_a_large_group_of_copies(spark):
    # A third of the rows are one repeated value; keys must still run 1..n.
    hot = spark.range(3000).select(F.lit("same").alias("v"))
    rest = spark.range(6000).select(F.format_string("v%05d", "id").alias("v"))
    keyed = with_row_key(hot.unionByName(rest), "key", ["v"])
    stats = keyed.agg(F.min("key"), F.max("key"), F.count_distinct("key")).first()
    assert tuple(stats) == (1, 9000, 9000)


def test_small_keyed_table_is_known_to_be_small(spark):
    # Only then is it broadcast; otherwise each lookup shuffles the facts, by a key with few values.
    keyed = with_row_key(spark.createDataFrame([("a",), ("b",)], "v string"), "key", ["v"], unique=True)
    assert int(str(keyed._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 100_000


def test_dedupe_keeps_first_with_nulls_last(spark):
    df = spark.createDataFrame(
        [("c1", None, "x"), ("c1", "b", "y"), ("c1", "a", "z"), ("c2", None, None), (None, "q", "w")],
        "id string, a string, b string",
    )
    got = sorted((tuple(r) for r in dedupe_keep_first(df, ["id"]).collect()), key=str)
    assert got == sorted([("c1", "a", "z"), ("c2", None, None), (None, "q", "w")], key=str)


def test_checks_count_rows_and_match_null_to_null(spark):
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    assert orphan_count(child, parent, "k").first()[0] == 2
    lonely = spark.createDataFrame([("a",)], "k string")
    assert orphan_count(child, lonely, "k").first()[0] == 3
    dup = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert duplicate_count(dup, ["k"]).first()[0] == 2
    assert null_count(dup, "k").first()[0] == 2


def test_label_dimension_merges_spellings(spark):
    df = spark.createDataFrame([(" Boleto",), ("BOLETO",), ("voucher",), (None,), ("nan",)], "t string")
    kept_null = label_dimension(df, "t", "key", fill=False, extra_members=("mixed", "unknown"))
    assert [tuple(r) for r in kept_null.orderBy("key").collect()] == [
        (1, "boleto"), (2, "mixed"), (3, "unknown"), (4, "voucher"), (5, None)
    ]
    filled = label_dimension(df, "t", "key")
    assert [tuple(r) for r in filled.orderBy("key").collect()] == [
        (1, "boleto"), (2, "unknown"), (3, "voucher")
    ]


def test_group_total_and_allocation(spark):
    from starmart.operators import allocate, group_total

    df = spark.createDataFrame(
        [("o1", 60.0, 110.0), ("o1", 40.0, 110.0), ("o2", 0.0, 5.0), ("o3", 7.0, None)],
        "k string, w double, amount double",
    )
    got = group_total(df, ["k"], "w", "total").select(
        "k", "w", allocate("amount", "w", "total").alias("share")
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("o1", 40.0, 44.0), ("o1", 60.0, 66.0), ("o2", 0.0, None), ("o3", 7.0, None)
    ]


def test_translate_labels_falls_back_and_prefers_the_smallest(spark):
    from starmart.operators import translate_labels

    labels = spark.createDataFrame([("livros",), ("jogos",), (None,)], "name string")
    tr = spark.createDataFrame([("livros", "books"), ("livros", "Books"), (None, "x")], "name string, en string")
    got = sorted((tuple(r) for r in translate_labels(labels, tr, "name", "en", "english").collect()), key=str)
    assert got == sorted([("livros", "Books"), ("jogos", "jogos"), (None, None)], key=str)


def test_members_keep_their_keys_and_null_is_a_member(spark):
    before = spark.createDataFrame([(7, "b"), (3, None), (5, "z")], "key long, name string")
    now = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "name string")
    keyed = lasting_keys(before, 10)(now, "key", ["name"])
    assert {row["name"]: row["key"] for row in keyed.collect()} == {"a": 10, "b": 7, None: 3, "c": 11}
