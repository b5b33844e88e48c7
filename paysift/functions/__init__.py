"""Column -> Column builders: parsing rules, recodes and UTC calendar parts."""

from paysift.functions.parsing import (
    integer_text,
    money_exact,
    money_whole_dollars,
    split_part_number,
    whole_number,
)
from paysift.functions.recode import (
    age_band,
    entry_mode,
    income_band,
    label_is_fraud,
    recode_gender,
    retirement_horizon,
    risk_tier,
    yes_no_flag,
)

__all__ = [
    "integer_text", "money_exact", "money_whole_dollars", "split_part_number", "whole_number",
    "age_band", "entry_mode", "income_band", "label_is_fraud", "recode_gender",
    "retirement_horizon", "risk_tier", "yes_no_flag",
]
