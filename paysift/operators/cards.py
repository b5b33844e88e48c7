"""Card-level reports: expiry planning, dark-web exposure, chip misuse, inactivity.

Payments are reduced per card before they meet the card table, so each
join sees one row per card rather than one per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.recode import entry_mode
from paysift.functions.timeparts import whole_days_between
from paysift.operators.customers import AS_OF_EPOCH_SECONDS


def cards_by_expiry_month(cards: DataFrame, as_of_year: int = 2020, as_of_month: int = 1) -> DataFrame:
    """Cards and customers per expiry (year, month); `expired` before the as-of month."""
    valid = cards.where(F.col("month_expires").between(1, 12) & (F.col("year_expires") >= 1000))
    out = valid.groupBy("year_expires", "month_expires").agg(
        F.count(F.lit(1)).alias("cards"), F.countDistinct("client_id").alias("customers"))
    months = F.col("year_expires") * 12 + F.col("month_expires")
    return out.withColumn("expired", months < as_of_year * 12 + as_of_month)


def _per_card(txns: DataFrame) -> DataFrame:
    return txns.groupBy("card_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))


def dark_web_exposure(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Per customer with a card seen on the dark web: flagged cards, their payments and spend."""
    flagged = cards.where(F.col("card_on_dark_web")).select(F.col("id").alias("card_id"), "client_id")
    joined = flagged.join(_per_card(txns), "card_id", "left")
    return joined.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("flagged_cards"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("payments"),
        F.sum("_s").alias("total_spent"))


def swipes_on_chip_cards(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Chip cards that were swiped, with the number and value of swipes."""
    swipes = _per_card(txns.where(entry_mode(F.col("use_chip")) == "swipe transaction"))
    chip = cards.where(F.col("has_chip")).select(F.col("id").alias("card_id"), "client_id")
    return (chip.join(swipes, "card_id", "inner")
            .select("card_id", "client_id", F.col("_n").alias("swipes"), F.col("_s").alias("total_spent")))


def inactive_cards(cards: DataFrame, txns: DataFrame, as_of_epoch_seconds: int = AS_OF_EPOCH_SECONDS,
                   days: int = 90) -> DataFrame:
    """Cards with no payment in the `days` before the as-of instant."""
    as_of = F.timestamp_seconds(F.lit(as_of_epoch_seconds))
    cutoff = F.timestamp_seconds(F.lit(as_of_epoch_seconds - days * 86400))
    last = (txns.where(F.col("date") < as_of)
            .groupBy("card_id").agg(F.max("date").alias("last_payment")))
    joined = cards.select(F.col("id").alias("card_id"), "client_id").join(last, "card_id", "left")
    return (joined.where(F.col("last_payment").isNull() | (F.col("last_payment") < cutoff))
            .select("card_id", "client_id", "last_payment",
                    whole_days_between(F.col("last_payment"), as_of).alias("days_inactive")))
