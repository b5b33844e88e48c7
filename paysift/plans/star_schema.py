"""A star schema for reporting tools: one payment table whose references all resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.timeparts import utc_day
from paysift.operators import fraud
from paysift.operators.dedupe import dedupe_latest
from paysift.operators.enrich import category_lookup
from paysift.plans.batch_jobs import write_table
from paysift.session import stored
from paysift.sources.raw import SOURCE_ORDER

#: Unknown keys that every task can hold in memory.
BROADCAST_KEYS = 2_000_000


def merchants(payments: DataFrame) -> DataFrame:
    """One row per merchant with the place it names most often, the greatest one if several are as frequent."""
    places = payments.groupBy("merchant_id", "merchant_city", "merchant_state").agg(F.count(F.lit(1)).alias("n"))
    place = F.struct("merchant_city", "merchant_state")
    return places.groupBy("merchant_id").agg(F.max_by(place, F.struct("n", place)).alias("p")).select("merchant_id", "p.*")


def _references(payments: DataFrame, records: DataFrame, column: str, table: DataFrame, key: str) -> DataFrame:
    """`payments` with NULL in `column` where `table` has no such key.

    Keys that `table` lacks are few as a rule, and then the payments needn't be moved to find them.
    """
    known = table.select(F.col(key).alias("unknown_key"))
    used = records.select(F.col(column).alias("unknown_key")).where("unknown_key IS NOT NULL").distinct()
    unknown = stored(used.join(known, "unknown_key", "left_anti"))
    if unknown.count() <= BROADCAST_KEYS:
        unknown = F.broadcast(unknown)
    found = payments.join(unknown, F.col(column) == F.col("unknown_key"), "left")
    return found.withColumn(column, F.when(F.col("unknown_key").isNull(), F.col(column))).drop("unknown_key")


def build(spark: SparkSession, records: DataFrame, labels: DataFrame, users: DataFrame, cards: DataFrame, codes: DataFrame, path: str) -> DataFrame:
    """Writes customers, cards, merchants, categories and payments below `path`, and returns the payments.

    `records` are cleaned payments with their source order; the last one of each
    id counts. Each key of the other tables is kept once, and card numbers and
    security codes are left out.
    """
    def payments(*columns: str) -> DataFrame:
        return dedupe_latest(records.select("id", *columns, SOURCE_ORDER))

    tables = {
        "customers": users.dropDuplicates(["id"]),
        "cards": cards.drop("card_number", "cvv").dropDuplicates(["id"]),
        "merchants": merchants(payments("merchant_id", "merchant_city", "merchant_state")),
        "categories": category_lookup(codes).groupBy(F.col("code_value").alias("mcc")).agg(F.min("description").alias("description")),
    }
    for name, table in tables.items():
        write_table(table, f"{path}/{name}")
        tables[name] = spark.read.parquet(f"{path}/{name}")
    facts = payments("date", "client_id", "card_id", "merchant_id", "mcc", "amount", "use_chip", "errors")
    facts = fraud.attach_labels(facts, labels, "left").withColumn("day", utc_day(F.col("date")))
    for column, name, key in (("client_id", "customers", "id"), ("card_id", "cards", "id"), ("mcc", "categories", "mcc")):
        facts = _references(facts, records, column, tables[name], key)
    write_table(facts.select("id", "date", "day", "client_id", "card_id", "merchant_id", "mcc", "amount", "use_chip", "errors", "is_fraud"), f"{path}/payments")
    return spark.read.parquet(f"{path}/payments")
