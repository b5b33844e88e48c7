"""How late payment records reach us, and whether all of them were stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.timeparts import utc_day


def _seconds(earlier: Column, later: Column) -> Column:
    """Whole seconds from `earlier` to `later`, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000).cast("long")


def late_arrival_report(receipts: DataFrame, payments: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of arrival: payments that came first on it, how late they were, and repeats of earlier ones.

    The 99th percentile is exact: delays are counted per value, and each value
    with its count is one row, however many payments share it.
    """
    times = receipts.where("received_at IS NOT NULL").groupBy("txn_id", "received_at").agg(F.count(F.lit(1)).alias("records"))
    known = times.join(payments.select(F.col("id").alias("txn_id"), "date"), "txn_id")
    first = F.min("received_at").over(Window.partitionBy("txn_id"))
    arrived = known.withColumn("first_at", first).withColumn("is_first", F.col("received_at") == F.col("first_at"))
    repeats = F.col("records") - F.col("is_first").cast("long")
    per_value = arrived.groupBy(
        utc_day(F.col("received_at")).alias("day"), F.when(F.col("is_first"), _seconds(F.col("date"), F.col("received_at"))).alias("delay"),
    ).agg(
        F.count_if("is_first").alias("payments"), F.sum(repeats).alias("repeats"),
        F.max(F.when(repeats > 0, _seconds(F.col("first_at"), F.col("received_at")))).alias("gap"),
    )
    delayed = F.when(F.col("delay").isNotNull(), F.col("payments")).otherwise(0)
    day = Window.partitionBy("day")
    ranked = per_value.withColumns({"up_to": F.sum(delayed).over(day.orderBy("delay")), "delays": F.sum(delayed).over(day)})
    return ranked.groupBy("day").agg(
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum(F.when(F.col("delay") > late_seconds, F.col("payments"))), F.lit(0)).alias("late"),
        F.min(F.when(100 * F.col("up_to") >= 99 * F.col("delays"), F.col("delay"))).alias("p99_delay"),
        F.max("delay").alias("max_delay"), F.sum("repeats").alias("repeats"), F.max("gap").alias("max_repeat_gap"),
    )


def reconcile_receipts(receipts: DataFrame, txns: DataFrame) -> DataFrame:
    """Payment ids whose numbers of received and stored records differ, with the time span of their receipts."""
    records = receipts.select("txn_id", "received_at", F.lit(True).alias("is_receipt")).unionByName(
        txns.select(F.col("id").alias("txn_id"), F.lit(False).alias("is_receipt")), allowMissingColumns=True)
    # Most payments have one record of each kind, so counting before the shuffle would only fill memory with ids.
    return records.repartition("txn_id").groupBy("txn_id").agg(
        F.count_if("is_receipt").alias("received"), F.count_if(~F.col("is_receipt")).alias("stored"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    ).where("received <> stored")
