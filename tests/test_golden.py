"""Hand-worked golden case for the marts: boundaries, NULL paths and joins.

All rows here are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift.operators import cleaning, marts
from paysift.sources import schemas
from paysift.sources.raw import bind_declared

USERS = [
    (1, 29, 65, "Male", "$60001", "$0", 649, 1),
    (2, 30, 65, "Female", "$60000", "$36000", 600, 2),
    (3, 49, 60, "Female", "$100000", "$40000", 650, 4),
    (4, 50, 67, "male", "$80000", "$60000", 500, 3),
    (5, 64, 62, None, "$0", "$500", 700, 1),
    (6, 65, 65, "Male", "$70,000", "$1000", 610, 5),
    (7, None, 66, "Female", "$50000", "$25000", None, 2),
]
CODES = [("5411", "Grocery"), ("5499", "Grocery"), ("5812", "Dining"), ("x", "Broken key")]
TXNS = [(1, 1, "$14.57", 5411), (2, 6, "$1.99", 5499), (3, 2, "$-77.99", 5812), (4, 3, "$100.00", 5812),
        (5, 1, "$20.50", 9999), (6, 1, "$5.00", None), (7, 99, "$500.00", 5411), (8, 5, "$8.10", 5411),
        (9, 4, "abc", 5812)]


def _inputs(spark):
    users = spark.createDataFrame(
        [(i, a, r, None, None, g, None, None, None, None, inc, debt, s, n) for i, a, r, g, inc, debt, s, n in USERS],
        "id bigint, current_age int, retirement_age int, birth_year int, birth_month int, gender string, "
        "address string, latitude string, longitude string, per_capita_income string, yearly_income string, "
        "total_debt string, credit_score int, num_credit_cards int")
    users = cleaning.clean_users(bind_declared(users, schemas.USERS))
    codes = cleaning.code_values(spark.createDataFrame(CODES, schemas.MCC))
    txns = spark.createDataFrame(
        [(i, None, c, 1, a, None, 1, None, None, None, m, None) for i, c, a, m in TXNS],
        "id bigint, date timestamp, client_id bigint, card_id bigint, amount string, use_chip string, "
        "merchant_id bigint, merchant_city string, merchant_state string, zip string, mcc int, errors string")
    txns = cleaning.clean_transactions(bind_declared(txns, schemas.TRANSACTIONS))
    return users, codes, txns


def test_per_user_marts(spark, ansi):
    users, _, _ = _inputs(spark)
    retire = {r["id"]: r["years_to_retirement"] for r in marts.retire_insights(users).collect()}
    assert retire == {1: 36, 2: 35, 3: 11, 4: 17, 5: -2, 6: 0, 7: None}
    segment = sorted(r["id"] for r in marts.low_credit_high_income(users).collect())
    assert segment == [1, 4]
    risk = {r["id"]: (r["debt_to_income_ratio"], r["risk_level"]) for r in marts.user_level_risk(users).collect()}
    assert risk == {1: (0.0, "Low Risk"), 2: (0.6, "Medium Risk"), 3: (0.4, "Low Risk"), 4: (0.75, "High Risk"),
                    5: (None, "Low Risk"), 6: (None, "Low Risk"), 7: (0.5, "Medium Risk")}


def test_spend_mart_in_order(spark, ansi):
    users, codes, txns = _inputs(spark)
    rows = [tuple(r) for r in marts.total_spent_by_category_gender(txns, codes, users).collect()]
    assert rows == [(None, "M", 25), ("Dining", "F", 23), ("Dining", "male", None), ("Grocery", None, 8),
                    ("Grocery", "M", 15)]


def test_age_bands_in_label_order(spark, ansi):
    users, _, _ = _inputs(spark)
    rows = [tuple(r) for r in marts.age_insights(users).collect()]
    assert rows == [("30-49", 2, 80000.0, 38000.0, 3.0, 625.0), ("50-64", 2, 40000.0, 30250.0, 2.0, 600.0),
                    ("65+", 2, 50000.0, 13000.0, 3.5, 610.0), ("Under 30", 1, 60001.0, 0.0, 1.0, 649.0)]
    by_age = [r["age_group"] for r in marts.age_insights(users, by_age=True).collect()]
    assert by_age == ["Under 30", "30-49", "50-64", "65+"]


def test_risk_summary(spark, ansi):
    users, _, _ = _inputs(spark)
    rows = {r["risk_level"]: (r["num_users"], r["avg_credit_score"])
            for r in marts.risk_summary(marts.user_level_risk(users)).collect()}
    assert rows == {"High Risk": (1, 500.0), "Low Risk": (4, 652.25), "Medium Risk": (2, 600.0)}


def test_spend_sums_to_payments_with_customer(spark, ansi):
    users, codes, txns = _inputs(spark)
    total = marts.spend_by_category_gender(txns, codes, users).agg(F.sum("total_spent")).first()[0]
    known = txns.join(users.select(F.col("id").alias("client_id")), "client_id").agg(F.sum("amount")).first()[0]
    assert total == known
