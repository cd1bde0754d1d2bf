"""Choose how often each document is taken, so that sources get their target words.

Every document gets a rate, exponential in a linear function of its length, whose
coefficients solve a convex problem: the rates stay as close to one another as the targets allow (in
entropy) while each source gets its words, and its number of documents changes in the same
proportion.  Newton's method solves it; each step is one distributed sum.
Rates are then rounded to whole copies so that the words still add up.

Documents of one source and length have one rate, so the sums run over a table with
one row per source and length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import freeze

def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    # One more than the spaces between words; much cheaper than finding every word.
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    text = F.trim(F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, "  +", " ")).otherwise(text))
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, n, target) from rows of (source, size, n documents).

    Sources by code point, NULL last, take the weights in turn and share
    `share` times all words by weight.  A target stops at `most` times its
    source's words, and what is over is shared again.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    everything = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources fill up in order of limit / weight.  With the first k full, the rest
    # share what is left by weight; the level is right once the next source is not full,
    # and would only fall if more sources were taken as full.
    before = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("full_at", limit / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))
    return levels.select("source", F.col("source_size").cast("long").alias("source_size"), "n", target.alias("target"))


def balanced_rates(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """(source, size, n, rate): the rates that meet the targets.

    The rate is exp(a + b * x), x being a length relative to its source's mean.
    """
    base = freeze(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
            sizes["source"], "size", sizes["n"],
            (F.col("size") * targets["n"] / F.greatest("source_size", F.lit(1)) - 1).alias("x"),
            # A source without words has its target anyway.
            F.when(F.col("source_size") > 0, F.try_divide("target", "source_size")).otherwise(1.0).alias("goal")),
        "mixing-sizes")
    state = base.groupBy("source").agg(F.lit(0.0).alias("a"), F.lit(0.0).alias("b"))
    while True:
        rated = base.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        rate = F.exp(F.col("a") + F.col("b") * F.col("x"))
        mass = rate * F.col("n")
        x, goal = F.col("x"), F.col("goal") * F.col("n")
        sums = rated.groupBy("source", "a", "b").agg(
            F.sum(mass).alias("m0"), F.sum(mass * x).alias("m1"), F.sum(mass * x * x).alias("m2"),
            F.sum(mass - goal).alias("g0"), F.sum((mass - goal) * x).alias("g1"), F.sum("n").alias("all"))
        # The Newton step; a source with documents of one length only has no slope.
        det = F.col("m0") * F.col("m2") - F.col("m1") * F.col("m1")
        sloped = det > 1e-9 * F.col("m0") * F.col("m0")
        step_a = F.when(
            sloped, F.try_divide(F.col("m2") * F.col("g0") - F.col("m1") * F.col("g1"), det)
        ).otherwise(F.col("g0") / F.col("m0"))
        step_b = F.when(
            sloped, F.try_divide(F.col("m0") * F.col("g1") - F.col("m1") * F.col("g0"), det)).otherwise(0.0)
        state = freeze(sums.select(
            "source", (F.col("a") - step_a).alias("a"), (F.col("b") - step_b).alias("b"),
            ((F.abs("g0") + F.abs("g1")) / F.col("all")).alias("error")), "mixing-coefficients")
        if (state.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            return rated.select("source", "size", "n", "goal", rate.alias("rate"))


def whole_copies(rates: DataFrame, most: int) -> DataFrame:
    """(source, size, n, whole, extra): each document is taken `whole` times, `extra` of them once more.

    Extra copies are dealt from the longest documents to the shortest, each time
    as many as bring the words taken so far closest to the words due so far.
    A source has one entry per length of document, however many documents it has.
    """
    rate = F.least(F.round("rate", 9), F.lit(float(most)))
    whole = F.floor(rate)
    lengths = F.sort_array(F.collect_list(F.struct(
        "size", "n", whole.alias("whole"), (rate - whole).alias("part"))), asc=False)

    def deal(done: Column, length: Column) -> Column:
        due = done["due"] + length["part"] * length["n"] * length["size"]
        room = F.when(length["whole"] < most, length["n"]).otherwise(0)
        nearest = F.when(length["size"] > 0, F.round(due / F.greatest(length["size"], F.lit(1)))).otherwise(0.0)
        extra = F.greatest(F.lit(0), F.least(room, nearest)).cast("long")
        return F.struct((due - extra * length["size"]).alias("due"), F.array_append(done["extras"], extra).alias("extras"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<bigint>").alias("extras"))
    dealt = rates.groupBy("source").agg(lengths.alias("lengths")).select(
        "source", "lengths", F.aggregate("lengths", start, deal)["extras"].alias("extras"))
    return freeze(
        dealt.select("source", F.explode(F.arrays_zip("lengths", "extras")).alias("dealt"))
        .select("source", "dealt.lengths.size", "dealt.lengths.n", "dealt.lengths.whole", F.col("dealt.extras").alias("extra")),
        "mixing-copies")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, key: Column | None = None
) -> DataFrame:
    """(key, size, source_size, target, copies) for every document of `docs` (doc_id, text, source).

    A document's size is its number of words.  `copies` runs from 0 to `most`.
    Which documents of one source and length get an extra copy depends on a hash of `key` (doc_id unless given), so
    reruns agree.

    NULL texts have size 0; NULL is a source like any other.  Equal rows may get different
    copies, in total the same.  An empty table gives no rows.
    """
    key = F.col("doc_id") if key is None else key
    size = count_words(F.coalesce("text", F.lit("")))
    rows = freeze(docs.select(key.alias("key"), "source", size.alias("size")), "mixing-rows")
    sizes = freeze(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing-sizes")
    targets = freeze(source_targets(sizes, weights, share, most), "mixing-targets")
    copies = whole_copies(balanced_rates(sizes, targets), most)

    # Number the documents of one source and length without bringing them
    # all together: first count them by part of the hash, then number each part.
    parts = int(rows.count() ** 0.5) + 1
    rows = rows.withColumn("hash", F.xxhash64("key")).withColumn("part", F.pmod("hash", F.lit(parts)))
    group = ["source", "size", "part"]
    counted = rows.groupBy(*group).agg(F.count("*").alias("m"))
    before = F.sum("m").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("m")
    counted = counted.withColumn("before", before)
    plan = counted.join(
        copies.select(F.col("source").alias("s"), F.col("size").alias("z"), "whole", "extra"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")),
    ).join(
        targets.select(F.col("source").alias("t"), "source_size", "target"), F.col("source").eqNullSafe(F.col("t"))
    ).select(*[F.col(c).alias(f"_{c}") for c in group], "before", "whole", "extra", "source_size", "target")
    number = F.row_number().over(Window.partitionBy(*group).orderBy("hash", "key"))
    return rows.withColumn("number", number).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part"))
    ).select(
        "key", "size", "source_size", "target",
        (F.col("whole") + (F.col("before") + F.col("number") <= F.col("extra")).cast("int")).cast("int").alias("copies"))
