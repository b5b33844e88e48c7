"""Customer-level analyses: horizons, ratio histogram, RFM scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.recode import retirement_horizon
from paysift.functions.timeparts import whole_days_between
from paysift.operators.sketches import strictly_better_counts

# As-of instant for recency and inactivity reports: 2020-01-01 00:00 UTC.
AS_OF_EPOCH_SECONDS = 1577836800


def retirement_horizon_segments(users: DataFrame) -> DataFrame:
    """Customers per retirement horizon with mean income, debt and score."""
    years = F.try_subtract("retirement_age", "current_age")
    return users.groupBy(retirement_horizon(years).alias("horizon")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("yearly_income").alias("avg_income"),
        F.avg("total_debt").alias("avg_debt"),
        F.avg("credit_score").alias("avg_credit_score"))


def debt_to_income_histogram(risk: DataFrame, width: float = 0.1, cap: float = 3.0) -> DataFrame:
    """Customers per ratio bucket of `width`; ratios at or above `cap` share one bucket."""
    r = F.col("debt_to_income_ratio")
    steps = round(1 / width)
    bucket = F.when(r >= cap, F.lit(cap)).otherwise(F.floor(r * steps) / steps)
    return risk.groupBy(bucket.cast("double").alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("credit_score").alias("avg_credit_score"))


def rfm_scores(payments: DataFrame, as_of_epoch_seconds: int = AS_OF_EPOCH_SECONDS,
               classes: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..classes per paying customer.

    A measure's score is 1 + floor(classes * (r - 1) / n) with r the
    customer's rank (1 + customers strictly better); ranks are exact and
    come from value histograms, not from a global sort.
    """
    as_of = F.timestamp_seconds(F.lit(as_of_epoch_seconds))
    per_client = (payments.where(F.col("client_id").isNotNull() & F.col("date").isNotNull())
                  .groupBy("client_id").agg(
                      F.max("date").alias("_last"),
                      F.count(F.lit(1)).alias("frequency"),
                      F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("monetary"))
                  .withColumn("recency_days", whole_days_between(F.col("_last"), as_of)))
    ahead = strictly_better_counts(per_client, "client_id", {
        "recency_days": F.col("recency_days"),
        "frequency": -F.col("frequency"),
        "monetary": -F.col("monetary"),
    })
    ranked = per_client.join(ahead, "client_id")

    def score(ahead: str):
        return (1 + F.floor(F.lit(classes) * F.col(ahead) / F.col("_rows"))).cast("int")

    return ranked.select("client_id", F.col("recency_days").cast("int").alias("recency_days"),
                         "frequency", "monetary", score("recency_days_ahead").alias("r_score"),
                         score("frequency_ahead").alias("f_score"), score("monetary_ahead").alias("m_score"))


SEGMENT_FEATURES = ("current_age", "yearly_income", "total_debt", "credit_score", "num_credit_cards")


def standardized_features(users: DataFrame, features=SEGMENT_FEATURES) -> DataFrame:
    """Customers with every feature known, each standardised by population deviation."""
    kept = users.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in features)))
    # One row of 2 x len(features) numbers: the only values that reach the driver.
    stats = kept.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    cols = []
    for i, c in enumerate(features):
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        z = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        cols.append(z.cast("double").alias(f"z{i}"))
    return kept.select("id", *cols)


def _assign(points: DataFrame, centers: list[list[float]], dims: int) -> DataFrame:
    dists = [sum((F.col(f"z{d}") - F.lit(c[d])) ** 2 for d in range(dims)) for c in centers]
    best = F.least(*dists)
    segment = F.lit(len(centers) - 1)
    for i in reversed(range(len(centers) - 1)):
        segment = F.when(dists[i] == best, F.lit(i)).otherwise(segment)
    return points.withColumn("segment", segment.cast("int")).withColumn("_d2", best)


def customer_segments(users: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """k-means segments of standardised customer features, run to a fixed point.

    Spark ML's k-means|| picks the starting centres; Lloyd rounds then run
    as distributed aggregations until no centre moves, so every centre is
    the mean of its members and every member is nearest to its own centre
    (ties to the lower segment). Only the k centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    dims = len(SEGMENT_FEATURES)
    points = standardized_features(users).checkpoint()
    if points.isEmpty():
        return points.select("id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=[f"z{i}" for i in range(dims)], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = _assign(points, centers, dims)
        means = (assigned.groupBy("segment").agg(*[F.avg(f"z{d}").alias(f"c{d}") for d in range(dims)])
                 .collect())
        new = [list(c) for c in centers]
        for row in means:
            new[row["segment"]] = [float(row[f"c{d}"]) for d in range(dims)]
        empty = sorted(set(range(len(centers))) - {row["segment"] for row in means})
        if empty:  # they start again at the customers farthest from their centres
            far = assigned.where("_d2 > 0").orderBy(F.desc("_d2"), "id").limit(len(empty)).collect()
            for segment, row in zip(empty, far):
                new[segment] = [float(row[f"z{d}"]) for d in range(dims)]
        moved = max(abs(a - b) for c_new, c_old in zip(new, centers) for a, b in zip(c_new, c_old))
        if moved <= 1e-9:
            break
        centers = new
    out = _assign(points, centers, dims)
    return out.select("id", "segment", F.sqrt("_d2").alias("distance"))
