"""Approximate and exact distribution summaries, sampling and ranking.

All of these merge per-partition summaries: HyperLogLog for distinct
counts, quantile sketches for percentiles, and value-count maps for the
exact median. No group's raw values
are ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_clients_per_merchant(txns: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Exact payment count and a HyperLogLog estimate of distinct customers per merchant.

    With 2^14 registers the standard error is below 1%; sketches of merchants with few customers stay small.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("client_id", F.lit(lg_registers)))
    return txns.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(estimate, F.lit(0)).alias("distinct_clients"))


def approx_amount_quantiles(with_cat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of whole-dollar amounts per category name.

    The sketch's rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = (with_cat.where(F.col("amount").isNotNull())
           .groupBy("description").agg(F.count(F.lit(1)).alias("payments"), q.alias("q")))
    return out.select("description", "payments", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def exact_amount_median(with_cat: DataFrame) -> DataFrame:
    """Exact median amount per category name (mean of the two middle values for even n).

    Spark's `median` keeps a map of distinct value counts per group and
    merges partial maps, so memory grows with distinct amounts, not rows.
    """
    return (with_cat.where(F.col("amount").isNotNull())
            .groupBy("description")
            .agg(F.count(F.lit(1)).alias("payments"), F.median("amount").cast("double").alias("median_amount")))


def heavy_hitter_merchants(txns: DataFrame, support: float = 0.01) -> DataFrame:
    """Merchants with at least `support` of all payments, with their number of payments."""
    counts = txns.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("estimated_payments"))
    return counts.where(F.col("estimated_payments") >= support * txns.count())


def row_uniform(seed: int, *cols: Column) -> Column:
    """A deterministic uniform draw in [0, 1) per row, from a hash of its identity."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def stratified_sample(df: DataFrame, stratum: str, fraction: float | dict = 0.01, seed: int = 7,
                      identity: list[Column] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's fraction.

    `identity` columns make each row's draw unique and repeatable (pass the
    source position so exact copies are drawn independently). `fraction`
    is one value for every stratum or a dict per stratum value, None for
    the NULL stratum.
    """
    draw = row_uniform(seed, *(identity or [F.col(c) for c in df.columns]))
    if isinstance(fraction, dict):
        rate = F.lit(fraction.get(None, 0.0))
        for value, p in fraction.items():
            if value is not None:
                rate = F.when(F.col(stratum) == value, F.lit(p)).otherwise(rate)
    else:
        rate = F.lit(fraction)
    return df.where(draw < rate)


def strictly_better_counts(df: DataFrame, key: str, measures: dict[str, Column],
                           bucket_width: int = 1 << 16) -> DataFrame:
    """Per `key` row, how many rows are strictly better on each measure.

    `measures` maps a name to an integral column where a lower value is
    better (negate a measure where higher is better). Returns `key`, one
    `<name>_ahead` column per measure and `_rows`, the row count.

    All measures share one histogram of (measure, value) counts. Values are
    cut into buckets of `bucket_width`: a window within a bucket runs over at
    most that many distinct values and the window over a measure's buckets
    over value range / width rows, so no window holds one row per input
    row. One join brings the counts back.
    """
    cells = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_m"), col.cast("bigint").alias("_k")) for name, col in measures.items()
    ])).alias("_c")).select(key, "_c._m", "_c._k")
    hist = (cells.groupBy("_m", "_k").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_b", F.floor(F.col("_k") / bucket_width)))
    in_bucket = Window.partitionBy("_m", "_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_below_in", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
    buckets = hist.groupBy("_m", "_b").agg(F.sum("_n").alias("_bn"))
    earlier = Window.partitionBy("_m").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("_below_b", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)))
               .withColumn("_rows", F.sum("_bn").over(Window.partitionBy("_m"))))
    ahead = (hist.join(buckets, ["_m", "_b"])
             .select("_m", "_k", (F.col("_below_in") + F.col("_below_b")).alias("_ahead"), "_rows"))
    per_row = cells.join(ahead, ["_m", "_k"])
    return per_row.groupBy(key).agg(
        *[F.max(F.when(F.col("_m") == name, F.col("_ahead"))).alias(f"{name}_ahead") for name in measures],
        F.max("_rows").alias("_rows"))
