"""One name for each city, however customers and sellers spell it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import fold_text
from starmart.operators.components import connected_components

SHORTEST = 5  # shorter names that differ are different cities


def fold_name(name: str) -> Column:
    """Lower case without accents, with one space for whatever is no letter or digit."""
    return F.trim(F.regexp_replace(fold_text(name), r"[^\p{L}\p{N}]+", " "))


def city_spellings(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """(state, city, city_name, rows_count) for every spelling of a city in a state.

    Spellings are one city if they are equal once folded, or if they differ by one character, are long
    enough, and occur with a common zip prefix; also by way of others.  The
    commonest spelling is the name.  NULL is a state of its own.
    """
    rows = customers.select(
        F.col("customer_state").alias("state"), F.col("customer_city").alias("city"),
        F.col("customer_zip_code_prefix").alias("zip"),
    ).unionByName(sellers.select(
        F.col("seller_state").alias("state"), F.col("seller_city").alias("city"), F.col("seller_zip_code_prefix").alias("zip")))
    # A node is a state and a folded name, as text: a struct of the two, NULL included.
    node = F.concat(F.coalesce(F.concat(F.lit("="), "state"), F.lit("-")), F.lit("\n"), F.col("folded"))
    counted = rows.groupBy("state", "city", "zip").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "folded", F.coalesce(fold_name("city"), F.lit(""))).withColumn("node", node)

    # Names one character apart are equal once that character is left out of one or both, so equal
    # remainders find them without comparing all names of a zip prefix.
    letters = F.sequence(F.lit(1), F.length("folded"))
    left_out = F.transform(letters, lambda i: F.concat(
        F.substring("folded", F.lit(1), i - 1), F.substring("folded", i + 1, F.length("folded"))))
    names = counted.where((F.length("folded") >= SHORTEST) & F.col("zip").isNotNull()).select("node", "folded", "zip", "state").distinct()
    keys = names.select("node", "folded", "zip", "state", F.explode(F.array_distinct(F.array_append(left_out, F.col("folded")))).alias("rest"))
    other = keys.select(
        F.col("node").alias("b"), F.col("folded").alias("other"), F.col("zip").alias("z"), F.col("state").alias("s"), F.col("rest").alias("r"))
    links = keys.join(
        other, (F.col("zip") == F.col("z")) & F.col("state").eqNullSafe(F.col("s")) & (F.col("rest") == F.col("r"))
        & (F.col("node") < F.col("b"))).where(F.levenshtein("folded", "other") <= 1)
    cities = connected_components(links.select(F.col("node").alias("a"), "b").distinct())

    spelt = counted.groupBy("state", "city", "node").agg(F.sum("n").alias("rows_count"))
    spelt = spelt.join(cities, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # The largest count first, then the smallest spelling.
    best = spelt.groupBy("component").agg(F.min(F.struct(-F.col("rows_count"), "city")).alias("best"))
    return spelt.join(best, "component").select("state", "city", F.col("best.city").alias("city_name"), "rows_count")
