"""Categorical recodes: gender codes, yes/no flags, bands and tiers.

Each builder takes its tokens, bounds and labels as parameters whose
defaults are the business values, and returns one `when` chain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender words recoded to one-letter codes; any other value passes through.
GENDER_CODES = {"Male": "M", "Female": "F"}

# Upper bounds (exclusive) and labels of the customer age bands; ages at or
# above the last bound, and unknown ages, fall in the open band.
AGE_BOUNDS = (30, 50, 65)
AGE_LABELS = ("Under 30", "30-49", "50-64")
AGE_OPEN_LABEL = "65+"

# Debt-to-income thresholds (strictly above) and their tiers, highest first;
# everything else, an unknown ratio included, is the default tier.
RISK_THRESHOLDS = ((0.6, "High Risk"), (0.4, "Medium Risk"))
RISK_DEFAULT = "Low Risk"

# Yearly-income bands: lower bounds (inclusive) and labels, ascending.
INCOME_BANDS = ((30000, "30k-60k"), (60000, "60k-100k"), (100000, "100k+"))
INCOME_LOWEST = "under 30k"
INCOME_UNKNOWN = "unknown"

# Years-to-retirement horizons: inclusive upper bounds and labels.
HORIZON_BANDS = ((0, "retired"), (10, "1-10"), (20, "11-20"), (30, "21-30"))
HORIZON_OPEN = "31+"
HORIZON_UNKNOWN = "unknown"


def recode_gender(c: Column, codes: Mapping[str, str] = GENDER_CODES) -> Column:
    """Exact-match recode of gender words; other values and NULL unchanged."""
    out = None
    for word, code in codes.items():
        out = (F.when(c == word, F.lit(code)) if out is None
               else out.when(c == word, F.lit(code)))
    return c if out is None else out.otherwise(c)


def yes_no_flag(c: Column, yes: str, no: str) -> Column:
    """True for exactly `yes`, false for exactly `no`, NULL otherwise."""
    return F.when(c == yes, F.lit(True)).when(c == no, F.lit(False))


def age_band(age: Column, bounds: Sequence[int] = AGE_BOUNDS,
             labels: Sequence[str] = AGE_LABELS, open_label: str = AGE_OPEN_LABEL,
             null_label: str | None = None) -> Column:
    """Band of an age; a NULL age joins the open band unless `null_label`."""
    out = F.when(age.isNull(), F.lit(null_label)) if null_label is not None else None
    for bound, label in zip(bounds, labels):
        out = F.when(age < bound, F.lit(label)) if out is None else out.when(age < bound, F.lit(label))
    return out.otherwise(F.lit(open_label))


def risk_tier(ratio: Column, thresholds: Sequence[tuple[float, str]] = RISK_THRESHOLDS,
              default: str = RISK_DEFAULT, null_label: str | None = None) -> Column:
    """Tier of a debt-to-income ratio; NULL is the default tier unless `null_label`."""
    out = F.when(ratio.isNull(), F.lit(null_label)) if null_label is not None else None
    for bound, label in thresholds:
        out = F.when(ratio > bound, F.lit(label)) if out is None else out.when(ratio > bound, F.lit(label))
    return out.otherwise(F.lit(default))


def income_band(income: Column) -> Column:
    """Yearly-income band; NULL income is its own band."""
    out = F.when(income.isNull(), F.lit(INCOME_UNKNOWN))
    for bound, label in reversed(INCOME_BANDS):
        out = out.when(income >= bound, F.lit(label))
    return out.otherwise(F.lit(INCOME_LOWEST))


def retirement_horizon(years: Column) -> Column:
    """Band of years left to retirement; NULL is its own band."""
    out = F.when(years.isNull(), F.lit(HORIZON_UNKNOWN))
    for bound, label in HORIZON_BANDS:
        out = out.when(years <= bound, F.lit(label))
    return out.otherwise(F.lit(HORIZON_OPEN))


def entry_mode(use_chip: Column) -> Column:
    """Entry mode: `use_chip` trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(use_chip, r"^\s+|\s+$", ""))


def label_is_fraud(label: Column) -> Column:
    """True for a 'yes' label, false for 'no' (trimmed, any case), else NULL."""
    token = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    return F.when(token == "yes", F.lit(True)).when(token == "no", F.lit(False))
