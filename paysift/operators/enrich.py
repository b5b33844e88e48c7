"""Joins that add the merchant category and the customer to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_lookup(codes: DataFrame) -> DataFrame:
    """(code_value, description) of the codes whose key reads as a number."""
    return (codes.select("code_value", "description")
            .where(F.col("code_value").isNotNull()))


def with_category(txns: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join payments to category descriptions on mcc = code value.

    A payment is repeated once per matching code (codes are not
    de-duplicated) and kept once with a NULL description when none match.
    """
    lookup = category_lookup(codes)
    joined = txns.join(lookup, txns["mcc"] == lookup["code_value"], "left")
    return joined.select(*[txns[c] for c in txns.columns], lookup["description"])


def with_customer(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join payments to customers on client_id = id.

    Payments whose customer is unknown or NULL are dropped. The customer's
    columns other than id follow the payment columns.
    """
    customer = users.withColumnRenamed("id", "client_id")
    joined = txns.join(customer, "client_id", "inner")
    user_cols = [c for c in users.columns if c != "id"]
    return joined.select(*txns.columns, *user_cols)
