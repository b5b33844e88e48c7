"""The customer and spend marts and the risk summary.

Each mart is a DataFrame -> DataFrame function over cleaned inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.recode import AGE_BOUNDS, AGE_LABELS, age_band, risk_tier
from paysift.operators.enrich import category_lookup

SCORE_BOUND = 650
INCOME_BOUND = 60000


def retire_insights(users: DataFrame) -> DataFrame:
    """Years each customer has left until retirement; negative once past it."""
    return users.select(
        "id", "current_age", "retirement_age",
        F.try_subtract("retirement_age", "current_age").alias("years_to_retirement"))


def low_credit_high_income(users: DataFrame, score_bound: int = SCORE_BOUND,
                           income_bound: int = INCOME_BOUND) -> DataFrame:
    """Customers with a score strictly below and an income strictly above the bounds."""
    return (users
            .where((F.col("credit_score") < score_bound) & (F.col("yearly_income") > income_bound))
            .select("id", "yearly_income", "credit_score", "total_debt"))


def debt_to_income(debt: Column, income: Column) -> Column:
    """Debt divided by income as double; NULL when either is NULL or income is 0."""
    return F.try_divide(debt.cast("double"), income.cast("double"))


def user_level_risk(users: DataFrame, null_label: str | None = None) -> DataFrame:
    """Every cleaned customer with its debt-to-income ratio and risk tier."""
    ratio = debt_to_income(F.col("total_debt"), F.col("yearly_income"))
    return (users.withColumn("debt_to_income_ratio", ratio)
            .withColumn("risk_level", risk_tier(F.col("debt_to_income_ratio"), null_label=null_label)))


def risk_summary(risk: DataFrame) -> DataFrame:
    """Customers per risk tier with their mean credit score."""
    return risk.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("num_users"),
        F.avg("credit_score").alias("avg_credit_score"))


def age_insights(users: DataFrame, by_age: bool = False, null_label: str | None = None) -> DataFrame:
    """Counts and means per age band, ordered by band label (or by age with `by_age`)."""
    banded = users.withColumn("age_group", age_band(F.col("current_age"), null_label=null_label))
    out = banded.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("num_users"),
        F.avg("yearly_income").alias("avg_income"),
        F.avg("total_debt").alias("avg_debt"),
        F.avg("num_credit_cards").alias("avg_num_cards"),
        F.avg("credit_score").alias("avg_credit_score"))
    if by_age:
        position = F.lit(len(AGE_LABELS))
        for i, label in reversed(list(enumerate(AGE_LABELS))):
            position = F.when(F.col("age_group") == label, F.lit(i)).otherwise(position)
        return out.orderBy(position, "age_group")
    return out.orderBy("age_group")


def spend_by_category_gender(txns: DataFrame, codes: DataFrame, users: DataFrame,
                             amount: Column | None = None) -> DataFrame:
    """Unordered (description, gender, total_spent) groups of the flagship mart.

    Payments are first summed per (client_id, mcc) so the joins see one row
    per customer and code instead of one per payment; sums distribute over
    the joins, so duplicate codes or customers still multiply spend as a
    row-level join would, and an all-NULL group still sums to NULL.
    """
    amount = F.col("amount") if amount is None else amount
    per_pair = (txns.where(F.col("client_id").isNotNull())
                .groupBy("client_id", "mcc").agg(F.sum(amount).alias("spent")))
    lookup = category_lookup(codes)
    with_desc = per_pair.join(lookup, per_pair["mcc"] == lookup["code_value"], "left")
    customers = users.select(F.col("id").alias("client_id"), "gender")
    joined = with_desc.join(customers, "client_id", "inner")
    return joined.groupBy("description", "gender").agg(F.sum("spent").alias("total_spent"))


def sort_category_gender(df: DataFrame) -> DataFrame:
    """Ascending by description then gender, binary order, NULLs first."""
    return df.orderBy(F.asc_nulls_first("description"), F.asc_nulls_first("gender"))


def total_spent_by_category_gender(txns: DataFrame, codes: DataFrame, users: DataFrame) -> DataFrame:
    """Flagship mart: whole-dollar spend per category name and customer gender, ordered."""
    return sort_category_gender(spend_by_category_gender(txns, codes, users))


def total_spent_exact_money(txns: DataFrame, codes: DataFrame, users: DataFrame) -> DataFrame:
    """The flagship mart over exact decimal amounts (`amount` already exact)."""
    groups = spend_by_category_gender(txns, codes, users)
    return sort_category_gender(groups.withColumn("total_spent", F.col("total_spent").cast("decimal(28,2)")))


__all__ = [
    "retire_insights", "low_credit_high_income", "user_level_risk", "risk_summary", "age_insights",
    "spend_by_category_gender", "sort_category_gender", "total_spent_by_category_gender",
    "total_spent_exact_money", "debt_to_income", "SCORE_BOUND", "INCOME_BOUND", "AGE_BOUNDS",
]
