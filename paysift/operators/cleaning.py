"""Cleaning of the staged tables: one projection each, every row kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.parsing import money_whole_dollars, split_part_number, whole_number
from paysift.functions.recode import recode_gender, yes_no_flag

USER_MONEY = ("per_capita_income", "yearly_income", "total_debt")


def clean_users(users: DataFrame) -> DataFrame:
    """Money text to whole-dollar int and gender words to codes, in place."""
    changes = {c: money_whole_dollars(c) for c in USER_MONEY}
    changes["gender"] = recode_gender(F.col("gender"))
    return users.withColumns(changes)


def clean_cards(cards: DataFrame, fix_open_month: bool = True) -> DataFrame:
    """Strip '$' from the limit, split month/year text, and flag yes/no columns.

    The four date parts are appended after the 13 staged columns. With
    `fix_open_month=False` the account-opening month repeats the year part,
    as an older version of this job did.
    """
    return cards.withColumns({
        "credit_limit": F.translate("credit_limit", "$", ""),
        "has_chip": yes_no_flag(F.col("has_chip"), "YES", "NO"),
        "card_on_dark_web": yes_no_flag(F.col("card_on_dark_web"), "Yes", "No"),
        "month_expires": split_part_number("expires", 0),
        "year_expires": split_part_number("expires", 1),
        "month_acct_open": split_part_number("acct_open_date", 0 if fix_open_month else 1),
        "year_acct_open": split_part_number("acct_open_date", 1),
    })


def clean_transactions(txns: DataFrame) -> DataFrame:
    """Amount text to whole-dollar int, in place; every row kept."""
    return txns.withColumn("amount", money_whole_dollars("amount"))


def code_values(codes: DataFrame) -> DataFrame:
    """Staged codes with `code_value`, the key read as a whole number."""
    return codes.withColumn("code_value", whole_number("mcc_code"))
