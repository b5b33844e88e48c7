"""Which customers are likely to stop paying, learned from those who stopped before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import kept

FEATURES = ("recent_month", "recent_quarter", "recent_year", "payments", "silent_days", "known_days", "silent_gaps")


def customer_snapshots(payments: DataFrame, starts: list[dt.datetime], days: int) -> DataFrame:
    """(client_id, start, stopped, FEATURES): what was known of each customer at each start, and whether no payment came for `days`.

    Features use payments before the start only. All are on a log scale.
    """
    known = payments.where("date IS NOT NULL AND client_id IS NOT NULL")
    rows = known.select("client_id", F.explode(F.array(*map(F.lit, starts))).alias("start"), "date")
    ago = (F.unix_micros("start") - F.unix_micros("date")) / 86_400_000_000  # in days; not positive from the start on
    before = F.when(ago > 0, ago)
    counted = rows.groupBy("client_id", "start").agg(
        *[F.count_if(before <= span).alias(name) for name, span in (("recent_month", 30), ("recent_quarter", 90), ("recent_year", 365))],
        F.count(before).alias("payments"), F.min(before).alias("silent_days"), F.max(before).alias("known_days"),
        (F.count_if((ago <= 0) & (ago > -days)) == 0).cast("double").alias("stopped"))
    gaps = F.col("silent_days") * F.col("payments") / F.col("known_days")  # the silence in the customer's usual gaps
    found = counted.where("payments > 0").withColumn("silent_gaps", gaps)
    return found.select("client_id", "start", "stopped", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def churn_scores(payments: DataFrame, users: DataFrame, as_of: dt.datetime, days: int = 90, spans: int = 4) -> DataFrame:
    """(client_id, churn_score) for customers with payments before `as_of`: the chance of none in the `days` from then on.

    The model is trained on the last `spans` periods of `days` before `as_of`.
    Later payments have no influence. Where everybody or nobody stopped in
    those periods, or there is no history, all scores are that share, or 0.5.
    """
    past = payments.where(F.col("date") < F.lit(as_of))
    starts = [as_of - dt.timedelta(days=days * k) for k in range(spans + 1)]
    snapshots = kept(customer_snapshots(past, starts, days))  # small, and read by every step of the training
    now = snapshots.where(F.col("start") == F.lit(as_of)).join(users.select(F.col("id").alias("client_id")), "client_id", "left_semi")
    training = snapshots.where(F.col("start") < F.lit(as_of))
    share = training.agg(F.avg("stopped")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("client_id", F.lit(0.5 if share is None else share).alias("churn_score"))
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(labelCol="stopped", regParam=0.001)]
    scored = Pipeline(stages=steps).fit(training).transform(now)
    return scored.select("client_id", vector_to_array("probability")[1].alias("churn_score"))
