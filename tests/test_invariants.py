"""Laws that hold over whole sample tables, NULLs and repeats included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paysift import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_band_and_tier_counts_add_up(spark, root):
    users = spark.read.parquet(f"{root}/bank_users.parquet").count()
    assert queries.age_insights(spark, root).agg(F.sum("num_users")).first()[0] == users
    assert queries.risk_summary(spark, root).agg(F.sum("num_users")).first()[0] == users
    assert queries.debt_to_income_histogram(spark, root).agg(F.sum("customers")).first()[0] == users
    assert queries.retirement_horizon_segments(spark, root).agg(F.sum("customers")).first()[0] == users


def test_category_join_keeps_rows_when_codes_are_distinct(spark, root):
    codes = queries.codes(spark, root).where(F.col("code_value").isNotNull())
    distinct = codes.select("code_value").distinct().count() == codes.count()
    payments = spark.read.parquet(f"{root}/card_txns.parquet").count()
    joined = queries.transactions_with_category(spark, root).count()
    assert (joined == payments) if distinct else (joined >= payments)


def test_flagship_adds_up_to_customer_join(spark, root):
    flagship = queries.flagship_groups(spark, root).agg(F.sum("total_spent")).first()[0]
    joined = queries.transactions_with_customer(spark, root).agg(F.sum("amount")).first()[0]
    assert flagship == joined


def test_rollup_levels_agree(spark, root):
    r = queries.spend_rollup_state_city(spark, root)
    by_level = {row["level"]: (row["p"], row["s"]) for row in
                r.groupBy("level").agg(F.sum("payments").alias("p"), F.sum("total_spent").alias("s")).collect()}
    assert by_level["all"] == by_level["state"] == by_level["city"]


def test_pivot_adds_up_to_flagship(spark, root):
    pivot = queries.spend_pivot_gender_by_category(spark, root)
    total = pivot.agg(F.sum(F.coalesce("spent_m", F.lit(0)) + F.coalesce("spent_f", F.lit(0))
                            + F.coalesce("spent_other", F.lit(0)))).first()[0]
    flagship = queries.flagship_groups(spark, root).agg(F.sum("total_spent")).first()[0]
    assert total == flagship


def test_shares_add_to_one(spark, root):
    shares = queries.category_share_within_gender(spark, root)
    for row in shares.groupBy("gender").agg(F.sum("share").alias("s"), F.first("gender_total").alias("t")).collect():
        if row["t"]:
            assert abs(row["s"] - 1.0) < 1e-9


def test_dedupe_ids_unique_and_complete(spark, root):
    deduped = queries.dedupe_transactions(spark, root)
    raw_ids = spark.read.parquet(f"{root}/card_txns.parquet").select("id").distinct().count()
    assert deduped.count() == deduped.select("id").distinct().count() == raw_ids


def test_partitions_add_up(spark, root):
    parts = queries.partitioned_payment_export(spark, root)
    assert parts.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{root}/card_txns.parquet").count()
