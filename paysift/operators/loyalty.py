"""How customers come back and what they use together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.timeparts import utc_day, utc_month
from paysift.operators.enrich import category_lookup
from paysift.session import kept


def _of_known_customers(rows: DataFrame, users: DataFrame) -> DataFrame:
    return rows.join(users.select(F.col("id").alias("client_id")), "client_id", "left_semi")


def categories_bought_together(txns: DataFrame, codes: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs of categories that one customer used on one day, and their lift: how much more often than chance.

    A basket holds each category once, so repeated payments change nothing, and
    its pairs are bounded by the dictionary. Payments without a date, a known
    category or a known customer are left out.
    """
    used = txns.where("date IS NOT NULL").select("client_id", utc_day(F.col("date")).alias("day"), "mcc").distinct()
    named = _of_known_customers(used, users).join(category_lookup(codes).where("description IS NOT NULL"), F.col("mcc") == F.col("code_value"))
    baskets = named.groupBy("client_id", "day").agg(F.array_sort(F.collect_set("description")).alias("items"))
    # Every basket counts once for itself, for each of its categories, and for each pair.
    pairs = F.flatten(F.transform("items", lambda a: F.transform(
        F.filter("items", lambda b: b >= a), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("category_a"), F.lit(None).cast("string").alias("category_b")))
    counts = baskets.select(F.inline(F.concat(itself, pairs))).groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("baskets"))
    # As many rows as there are pairs of categories.
    total = F.max(F.when(F.col("category_a").isNull(), F.col("baskets"))).over(Window.partitionBy())
    counts = kept(counts.withColumn("total", total))
    single = counts.where("category_a = category_b")
    both = (counts.where("category_a < category_b")
            .join(single.select("category_a", F.col("baskets").alias("with_a")), "category_a")
            .join(single.select("category_b", F.col("baskets").alias("with_b")), "category_b"))
    return both.select(
        "category_a", "category_b", "baskets",
        (F.col("baskets").cast("double") * F.col("total") / F.col("with_a") / F.col("with_b")).alias("lift"))


def customer_retention_cohorts(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Customers still paying in each month after their first one, per month in which they began."""
    months = _of_known_customers(payments.where("date IS NOT NULL").select("client_id", utc_month(F.col("date")).alias("month")).distinct(), users)
    began = months.withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))  # one row per month at the most
    after = F.months_between("month", "cohort").cast("int")
    active = began.groupBy("cohort", after.alias("months_after")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_after", size.alias("cohort_customers"), "active_customers",
                         (F.col("active_customers") / size).alias("retention"))


def recurring_payments(payments: DataFrame, users: DataFrame, least_months: int = 6, tasks: int | None = None) -> DataFrame:
    """Runs of at least `least_months` consecutive months in each of which a customer paid the same merchant.

    The work is shared by `tasks`, or by as many as the session's shuffles have.
    """
    pair = "client_id", "merchant_id"
    paid = payments.where("date IS NOT NULL AND client_id IS NOT NULL").select(*pair, utc_month(F.col("date")).alias("month"), "amount")
    # Once dealt out by customer and merchant, payments needn't move again.
    dealt = paid.repartition(tasks, *pair) if tasks else paid.repartition(*pair)
    monthly = dealt.groupBy(*pair, "month").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_spent"))
    number = 12 * F.year("month") + F.month("month")
    # Within a run the month's number and its place in order rise together.
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("month"))
    runs = monthly.withColumn("run", number - place).groupBy(*pair, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("payments").alias("payments"), F.sum("total_spent").alias("total_spent"))
    return _of_known_customers(runs.where(F.col("months") >= least_months), users).drop("run")


def customer_lifetime_summary(payments: DataFrame, users: DataFrame, cards: DataFrame) -> DataFrame:
    """Every cleaned customer with the cards they hold and what they have paid so far."""
    refund = F.col("amount") < 0
    monthly = payments.where("client_id IS NOT NULL").groupBy("client_id", utc_month(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.min("date").alias("first_payment"), F.max("date").alias("last_payment"),
        F.sum("amount").alias("total_spent"), F.count_if(refund).alias("refunds"), F.sum(F.when(refund, -F.col("amount"))).alias("refunded"))
    paid = monthly.groupBy(F.col("client_id").alias("id")).agg(
        F.sum("payments").alias("payments"), F.min("first_payment").alias("first_payment"), F.max("last_payment").alias("last_payment"),
        F.count("month").alias("active_months"), F.sum("total_spent").alias("total_spent"),
        F.sum("refunds").alias("refunds"), F.sum("refunded").alias("refunded"))
    held = cards.groupBy(F.col("client_id").alias("id")).agg(F.count(F.lit(1)).alias("cards"))
    counts = ["cards", "payments", "active_months", "refunds", "refunded"]
    return users.join(held, "id", "left").join(paid, "id", "left").fillna(0, counts)
