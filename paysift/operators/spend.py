"""Spend reports over cleaned payments.

Every report is a grouped aggregation that Spark runs as a partial
(map-side) aggregate followed by one shuffle on the group keys, so a hot
merchant, customer or category is combined before it is shuffled. Where a
report also needs customer attributes, payments are first reduced per
customer and the join sees one row per customer, not one per payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.parsing import money_whole_dollars
from paysift.functions.recode import age_band, entry_mode, income_band
from paysift.functions.timeparts import utc_hour, utc_month, utc_weekday, utc_year
from paysift.operators.enrich import category_lookup


def _payments() -> Column:
    return F.count(F.lit(1)).alias("payments")


def _spent(c: str = "amount") -> Column:
    return F.sum(c).alias("total_spent")


def monthly_spend_by_category(with_cat: DataFrame) -> DataFrame:
    """Payments and spend per UTC calendar month and category name."""
    return (with_cat.where(F.col("date").isNotNull())
            .groupBy(utc_month(F.col("date")).alias("month"), "description")
            .agg(_payments(), _spent()))


def spend_by_merchant_state(txns: DataFrame) -> DataFrame:
    """Payments, spend and distinct paying customers per merchant state as stored."""
    return txns.groupBy("merchant_state").agg(
        _payments(), _spent(), F.countDistinct("client_id").alias("distinct_clients"))


def top_merchants_by_spend(txns: DataFrame, n: int = 100) -> DataFrame:
    """The `n` merchants with the highest spend, ranked 1..n (ties by merchant id)."""
    totals = (txns.groupBy("merchant_id").agg(_spent(), _payments())
              .where(F.col("total_spent").isNotNull()))
    order = [F.desc("total_spent"), F.asc("merchant_id")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "merchant_id", "total_spent", "payments")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order` (which must break ties).

    The filter on row_number lets Spark cut every group to k rows inside
    each map task before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))


def top_categories_per_age_group(txns: DataFrame, codes: DataFrame, users: DataFrame,
                                 k: int = 3) -> DataFrame:
    """For each age band, the k categories with the highest spend."""
    per_pair = (txns.where(F.col("client_id").isNotNull())
                .groupBy("client_id", "mcc").agg(F.sum("amount").alias("spent")))
    lookup = category_lookup(codes)
    with_desc = per_pair.join(lookup, per_pair["mcc"] == lookup["code_value"], "inner")
    customers = users.select(F.col("id").alias("client_id"),
                             age_band(F.col("current_age")).alias("age_group"))
    totals = (with_desc.join(customers, "client_id", "inner")
              .groupBy("age_group", "description").agg(F.sum("spent").alias("total_spent"))
              .where(F.col("total_spent").isNotNull() & F.col("description").isNotNull()))
    ranked = top_k_per_group(totals, ["age_group"], [F.desc("total_spent"), F.asc("description")], k)
    return ranked.select("age_group", "rank", "description", "total_spent")


def client_spend_summary(txns: DataFrame) -> DataFrame:
    """Per paying customer id: payments, spend, mean ticket, first/last payment, merchants."""
    return (txns.where(F.col("client_id").isNotNull())
            .groupBy("client_id").agg(
                _payments(), _spent(), F.avg("amount").alias("avg_amount"),
                F.min("date").alias("first_payment"), F.max("date").alias("last_payment"),
                F.countDistinct("merchant_id").alias("distinct_merchants")))


def client_monthly_spend(txns: DataFrame) -> DataFrame:
    """Spend per customer and UTC month, with the change from the previous active month.

    Payments are reduced to one row per (customer, month) first, so the
    per-customer window sees at most one row per month of the time span.
    """
    monthly = (txns.where(F.col("client_id").isNotNull() & F.col("date").isNotNull())
               .groupBy("client_id", utc_month(F.col("date")).alias("month"))
               .agg(_payments(), _spent()))
    w = Window.partitionBy("client_id").orderBy("month")
    return monthly.select("client_id", "month", "payments", "total_spent",
                          (F.col("total_spent") - F.lag("total_spent").over(w)).alias("change_from_previous"))


def spend_by_chip_mode(txns: DataFrame) -> DataFrame:
    """Payments, spend and mean ticket per entry mode (trimmed, lower-cased use_chip)."""
    return txns.groupBy(entry_mode(F.col("use_chip")).alias("entry_mode")).agg(
        _payments(), _spent(), F.avg("amount").alias("avg_amount"))


def refunds_by_category(with_cat: DataFrame) -> DataFrame:
    """Refund counts, refunded dollars and refund share per category name."""
    refund = F.col("amount") < 0
    return (with_cat.groupBy("description").agg(
                F.count("amount").alias("priced_payments"),
                F.count_if(refund).alias("refunds"),
                (-F.coalesce(F.sum(F.when(refund, F.col("amount"))), F.lit(0))).cast("bigint").alias("refunded"))
            .withColumn("refund_share", F.try_divide(F.col("refunds").cast("double"),
                                                     F.col("priced_payments").cast("double"))))


def spend_pivot_gender_by_category(groups: DataFrame) -> DataFrame:
    """Flagship groups pivoted to one spend column per gender code."""
    g = F.col("gender")
    other = g.isNull() | ~g.isin("M", "F")
    return groups.groupBy("description").agg(
        F.sum(F.when(g == "M", F.col("total_spent"))).alias("spent_m"),
        F.sum(F.when(g == "F", F.col("total_spent"))).alias("spent_f"),
        F.sum(F.when(other, F.col("total_spent"))).alias("spent_other"))


def spend_rollup_state_city(txns: DataFrame) -> DataFrame:
    """Spend per (state, city), per state, and overall, from one rollup.

    Payments are first reduced per (state, city) so the rollup expands the
    small per-city table instead of every payment.
    """
    cities = txns.groupBy("merchant_state", "merchant_city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    rolled = cities.rollup("merchant_state", "merchant_city").agg(
        F.sum("n").alias("payments"), F.sum("s").alias("total_spent"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "merchant_state", "merchant_city",
                         F.col("payments").cast("bigint").alias("payments"), "total_spent")


def spend_cube_gender_age_chip(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Spend for every subset of (gender, age band, entry mode), with grouping_id.

    Payments are reduced per (customer, entry mode) before the customer
    join, and the cube expands only the per-combination totals.
    """
    per_client = (txns.where(F.col("client_id").isNotNull())
                  .groupBy("client_id", entry_mode(F.col("use_chip")).alias("entry_mode"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    customers = users.select(F.col("id").alias("client_id"), "gender",
                             age_band(F.col("current_age")).alias("age_group"))
    combos = (per_client.join(customers, "client_id", "inner")
              .groupBy("gender", "age_group", "entry_mode")
              .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    cubed = combos.cube("gender", "age_group", "entry_mode").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").cast("bigint").alias("payments"), F.sum("s").alias("total_spent"))
    return cubed.select("gender", "age_group", "entry_mode", "grouping_id", "payments", "total_spent")


def category_share_within_gender(groups: DataFrame) -> DataFrame:
    """Each flagship group's share of its gender's total spend."""
    kept = groups.where(F.col("total_spent").isNotNull())
    w = Window.partitionBy("gender")
    return (kept.withColumn("gender_total", F.sum("total_spent").over(w))
            .withColumn("share", F.try_divide(F.col("total_spent").cast("double"),
                                              F.col("gender_total").cast("double")))
            .select("description", "gender", "total_spent", "gender_total", "share"))


def yearly_category_growth(with_cat: DataFrame) -> DataFrame:
    """Spend per category and UTC year with growth over the previous year."""
    yearly = (with_cat.where(F.col("date").isNotNull())
              .groupBy(utc_year(F.col("date")).alias("year"), "description").agg(_spent()))
    w = Window.partitionBy("description").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.when(prev_year == F.col("year") - 1, F.lag("total_spent").over(w))
    out = yearly.withColumn("previous_total", prev_total)
    growth = F.try_divide((F.col("total_spent") - F.col("previous_total")).cast("double"),
                          F.col("previous_total").cast("double"))
    return out.select(F.col("year").cast("int").alias("year"), "description", "total_spent",
                      "previous_total", growth.alias("growth"))


def hourly_weekday_profile(txns: DataFrame) -> DataFrame:
    """Payments, spend and mean ticket per UTC weekday (1 = Monday) and hour."""
    return (txns.where(F.col("date").isNotNull())
            .groupBy(utc_weekday(F.col("date")).alias("weekday"), utc_hour(F.col("date")).alias("hour"))
            .agg(_payments(), _spent(), F.avg("amount").alias("avg_amount")))


def top_clients_per_category(with_cat: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the highest spend in each category."""
    totals = (with_cat.where(F.col("client_id").isNotNull() & F.col("description").isNotNull())
              .groupBy("description", "client_id").agg(_spent())
              .where(F.col("total_spent").isNotNull()))
    ranked = top_k_per_group(totals, ["description"], [F.desc("total_spent"), F.asc("client_id")], k)
    return ranked.select("description", "rank", "client_id", "total_spent")


def client_category_affinity(with_cat: DataFrame) -> DataFrame:
    """Each customer's top category by spend and its share of the customer's spend."""
    per_cat = (with_cat.where(F.col("client_id").isNotNull() & F.col("description").isNotNull()
                              & F.col("amount").isNotNull())
               .groupBy("client_id", "description").agg(F.sum("amount").alias("spent")))
    whole = Window.partitionBy("client_id")
    ranked = (per_cat.withColumn("total_spent", F.sum("spent").over(whole))
              .withColumn("_r", F.row_number().over(whole.orderBy(F.desc("spent"), F.asc("description"))))
              .where(F.col("_r") == 1))
    return ranked.select("client_id", F.col("description").alias("top_description"),
                         F.col("spent").alias("top_spent"), "total_spent",
                         F.try_divide(F.col("spent").cast("double"),
                                      F.col("total_spent").cast("double")).alias("share"))


def error_names(errors: Column) -> Column:
    """Distinct error names of an errors entry: split at ',', trimmed, empty dropped."""
    pieces = F.transform(F.split(errors, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def error_type_counts(txns: DataFrame) -> DataFrame:
    """Payments and distinct cards per error name."""
    names = txns.select(F.explode(error_names(F.col("errors"))).alias("error_name"), "card_id")
    return names.groupBy("error_name").agg(_payments(), F.countDistinct("card_id").alias("distinct_cards"))


def has_error(errors: Column) -> Column:
    return errors.isNotNull() & (F.regexp_replace(errors, r"\s", "") != "")


def error_rate_by_category(with_cat: DataFrame) -> DataFrame:
    """Share of payments carrying an error, per category name."""
    return (with_cat.groupBy("description")
            .agg(_payments(), F.count_if(has_error(F.col("errors"))).alias("with_errors"))
            .withColumn("error_rate", F.col("with_errors").cast("double") / F.col("payments")))


def income_band_spend(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, payments and spend per yearly-income band (known customers only)."""
    per_client = (txns.where(F.col("client_id").isNotNull())
                  .groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    customers = users.select(F.col("id").alias("client_id"),
                             income_band(F.col("yearly_income")).alias("income_band"))
    banded = per_client.join(customers, "client_id", "inner")
    out = banded.groupBy("income_band").agg(
        F.countDistinct("client_id").alias("customers"),
        F.sum("n").cast("bigint").alias("payments"), F.sum("s").alias("total_spent"))
    return out.withColumn("spend_per_customer",
                          F.try_divide(F.col("total_spent").cast("double"), F.col("customers").cast("double")))


def merchant_profile(txns: DataFrame) -> DataFrame:
    """Per merchant: payments, customers, spend, mean ticket, online share and main code."""
    online = F.when(entry_mode(F.col("use_chip")) == "online transaction", 1.0).otherwise(0.0)
    base = txns.groupBy("merchant_id").agg(
        _payments(), F.countDistinct("client_id").alias("distinct_clients"), _spent(),
        F.avg("amount").alias("avg_amount"), F.avg(online).alias("online_share"))
    code_counts = (txns.where(F.col("mcc").isNotNull())
                   .groupBy("merchant_id", "mcc").agg(F.count(F.lit(1)).alias("n")))
    main = code_counts.groupBy("merchant_id").agg(
        F.max_by("mcc", F.struct("n", (-F.col("mcc")).alias("neg"))).alias("main_mcc"))
    return base.join(main, "merchant_id", "left")


def card_utilization_monthly(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Monthly spend per card against its credit limit (money rule on the limit)."""
    monthly = (txns.where(F.col("date").isNotNull())
               .groupBy("card_id", utc_month(F.col("date")).alias("month")).agg(_spent()))
    limits = cards.select(F.col("id").alias("card_id"),
                          money_whole_dollars("credit_limit").alias("credit_limit"))
    joined = monthly.join(limits, "card_id", "inner")
    return joined.select("card_id", "month", "total_spent", "credit_limit",
                         F.try_divide(F.col("total_spent").cast("double"),
                                      F.col("credit_limit").cast("double")).alias("utilization"))
