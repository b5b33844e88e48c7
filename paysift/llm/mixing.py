"""Mixes sources to target weights with Pareto order sampling.

Each source has a number of words to give. Whole copies of the source come
first; the words still missing come from a sample of its documents. A document's
chance to be in the sample is in proportion to its length, such that the sample
has the missing words on average; where that gives 1 or more, the document is
taken for certain. Every document gets a random number whose odds are divided by
the odds of its chance, and the documents with the smallest quotients are taken
until the words are reached.

A source may hold most documents, so nothing sorts a whole source: quotients
are summed in narrow ranges, and only the range in which the target is reached
is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.lineage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Sources whose numbers, a few hundred bytes each, are sent to every task; more are joined by source.
SMALL_TABLE = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in order of code point, null last, take the weights in turn. They
    share the sum of all sizes by weight, but none gets more than `most` times
    its own size; what that leaves goes to the others by weight. The windows
    hold one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    limits = sizes.select("source", "source_size", pick.alias("weight")).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Once sources up to here are at their limits, the others get `level` per unit of weight.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = limits.withColumn("level", level)
    open_level = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(open_level, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _quotient(seed: int, chance: Column) -> Column:
    """Random odds over the odds of `chance`, mapped to [0, 1] in the same order; 0 for what is certain."""
    steps = 1 << 52
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(steps)) + 0.5) / F.lit(float(steps))
    return uniform * (1 - chance) / (uniform * (1 - chance) + (1 - uniform) * chance)


def _chance(size: Column, rate: Column) -> Column:
    return F.least(size * rate, F.lit(1.0))


def sampling_rates(sizes: DataFrame) -> DataFrame:
    """(source, rate) from (source, size, missing): a document's chance is its size times `rate`, but at most 1.

    The rate makes chances times sizes add up to `missing`, which is less than
    all sizes. It is found among the sizes that occur: those larger than one of
    them are certain, and the rest share what these leave.
    """
    counted = sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.first("missing").alias("missing"))
    falling = Window.partitionBy("source").orderBy(F.desc("size"))
    words = F.col("n") * F.col("size")
    certain = F.coalesce(F.sum(words).over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    squares = words.cast("decimal(38,0)") * F.col("size")
    of_larger = F.coalesce(F.sum(squares).over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    squares_left = F.sum(squares).over(Window.partitionBy("source")) - of_larger
    rates = counted.select("source", "size", ((F.col("missing") - certain) / squares_left.cast("double")).alias("rate"))
    return rates.where("rate * size < 1").groupBy("source").agg(F.max_by("rate", "size").alias("rate"))


def _with_source(rows: DataFrame, of: DataFrame) -> DataFrame:
    """`rows` with the columns of a table that has one row per source."""
    return rows.join(of.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _cuts(sized: DataFrame, weights: tuple[float, ...], most: int, seed: int, ranges: int) -> DataFrame:
    """What decides about each document of a source, from (doc_id, source, size): one row per source.

    Every document is taken `whole` times, and once more if its quotient's range
    is below `last`, its place (quotient, doc_id, size) is up to `cut`, or its
    place is `fitting`.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = source_targets(totals, weights, most).withColumn("whole", whole)
    plan = plan.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    rates = sampling_rates(_with_source(sized, plan.select("source", "missing")))
    plan = saved(_with_source(plan, rates))

    quotient = _quotient(seed, _chance(F.col("size"), F.col("rate")))
    drawn = _with_source(sized.where("size > 0"), plan.select("source", "missing", "rate")).withColumn("quotient", quotient)
    drawn = drawn.withColumn("range", F.floor(F.col("quotient") * ranges).cast("int"))
    drawn = saved(drawn.select("source", "missing", "range", F.struct("quotient", "doc_id", "size").alias("place")))

    per_range = drawn.groupBy("source", "range").agg(F.sum("place.size").alias("words"), F.first("missing").alias("missing"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = saved(
        per_range.withColumn("up_to", up_to).where("up_to > missing").groupBy("source")
        .agg(F.min("range").alias("last"), F.min(F.col("up_to") - F.col("words")).alias("before"))
    )
    reached = F.col("before") + F.sum("place.size").over(Window.partitionBy("source").orderBy("place"))
    edge = _with_source(drawn, last).where("range = last").withColumn("reached", reached)
    cut = edge.where("reached <= missing").groupBy("source").agg(F.max("place").alias("cut"), F.max("reached").alias("reached"))
    cuts = saved(_with_source(_with_source(plan, last), cut).withColumn("gap", F.col("missing") - F.coalesce("reached", "before", "source_size")))

    # One more document, the one that best fits the words that are still missing.
    left = _with_source(drawn, cuts.select("source", "last", "cut", "gap")).where("range >= last AND (cut IS NULL OR place > cut)")
    off = F.abs(F.col("place.size") - F.col("gap"))
    fitting = left.where(off < F.col("gap")).groupBy("source").agg(F.min(F.struct(off.alias("off"), "place")).alias("best"))
    return saved(_with_source(cuts, fitting.select("source", F.col("best.place").alias("fitting"))))


def _decided(rows: DataFrame, size: Column, cuts: DataFrame, seed: int, ranges: int) -> DataFrame:
    """`rows(doc_id, source)` with `mix`: size, source_size, target and copies of each document."""
    cut = F.col("mix")

    def decide(size: Column) -> Column:
        quotient = _quotient(seed, _chance(size, cut["rate"]))
        place = F.struct(quotient.alias("quotient"), F.col("doc_id"), size.alias("size"))
        in_order = cut["last"].isNull() | (F.floor(quotient * ranges) < cut["last"]) | F.coalesce(place <= cut["cut"], F.lit(False))
        extra = (in_order | F.coalesce(place == cut["fitting"], F.lit(False))).cast("int")
        copies = F.when(size > 0, cut["whole"] + extra).otherwise(0)
        return F.struct(size.alias("size"), cut["source_size"], cut["target"], copies.alias("copies"))

    table = cuts.select(F.struct("*").alias("mix"))
    if cuts.count() <= SMALL_TABLE:  # whole texts then stay where they are
        table = F.broadcast(table)
    joined = rows.join(table, F.col("source").eqNullSafe(F.col("mix.source")), "left")
    return joined.withColumn("mix", F.transform(F.array(size), decide)[0])  # words are counted once


def _sizes(docs: DataFrame) -> tuple[Column, DataFrame]:
    """The number of words of `text`, none if it is null; and (doc_id, source, size) of all documents."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return words, saved(docs.select("doc_id", "source", words.alias("size")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 1, ranges: int = 1024) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of `docs(doc_id, source, text)`.

    size counts words, null texts have none; copies says how often the mix
    takes the document, 0 to `most` times. Null is a source of its own. The
    draw depends on doc_id and `seed` alone, so a rerun takes the same copies.
    """
    _, sized = _sizes(docs)
    decided = _decided(sized, F.col("size"), _cuts(sized, weights, most, seed, ranges), seed, ranges)
    return decided.select("doc_id", "source", "mix.size", "mix.source_size", "mix.target", "mix.copies")


def with_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 1, ranges: int = 1024) -> DataFrame:
    """`docs` with `mix`, a struct of what `mix` finds for the row: size, source_size, target and copies.

    Nothing is looked up by doc_id, so rows stay single where ids repeat.
    """
    words, sized = _sizes(docs)
    return _decided(docs, words, _cuts(sized, weights, most, seed, ranges), seed, ranges)
