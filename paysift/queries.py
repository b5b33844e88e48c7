"""Named reports over a raw folder.

Each function takes a SparkSession and the folder holding the raw tables
(bank_users, cards, card_txns, mcc_docs, fraud_label_docs as Parquet) and
returns the report as a lazy DataFrame. Jobs that write (staging, marts,
exports, streams) write below the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as dt
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import recode
from paysift.functions.parsing import money_exact, money_whole_dollars, whole_number
from paysift.operators import (arrivals, cards as card_ops, churn, cleaning, customers, dedupe, enrich, forecast, loyalty,
                               marts, quality, sketches, spend)
from paysift.plans import batch_jobs, star_schema
from paysift.session import work_dir
from paysift.sources import documents
from paysift.sources.raw import SOURCE_ORDER, RawTables, shuffle_tasks, table_path


# ---------------------------------------------------------------- inputs

def users_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers: money as whole dollars, gender codes."""
    return cleaning.clean_users(RawTables(spark, root).users())


def cards_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned cards: stripped limit, month/year parts, boolean flags."""
    return cleaning.clean_cards(RawTables(spark, root).cards())


def txns_clean(spark: SparkSession, root: str, with_source_order: bool = False) -> DataFrame:
    """Cleaned payments (amount as whole dollars), every row kept."""
    return cleaning.clean_transactions(RawTables(spark, root).transactions(with_source_order))


def codes(spark: SparkSession, root: str) -> DataFrame:
    """Category codes with their numeric value and description."""
    return cleaning.code_values(documents.mcc_codes(RawTables(spark, root).mcc_docs()))


def labels(spark: SparkSession, root: str) -> DataFrame:
    """Fraud labels: one row per payment-id key, last written label."""
    return documents.fraud_labels(RawTables(spark, root).label_docs())


def payments_deduped(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One cleaned row per payment id: the last in source order.

    Naming the needed `columns` besides id keeps the others out of the scan and the shuffle.
    """
    payments = txns_clean(spark, root, with_source_order=True)
    return dedupe.dedupe_latest(payments.select("id", *columns, SOURCE_ORDER) if columns else payments,
                                tasks=shuffle_tasks(spark, table_path(root, "card_txns")))


def txns_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments with their category description."""
    return enrich.with_category(txns_clean(spark, root), codes(spark, root))


def flagship_groups(spark: SparkSession, root: str) -> DataFrame:
    """Unordered (description, gender, total_spent) groups of the flagship mart."""
    return marts.spend_by_category_gender(txns_clean(spark, root), codes(spark, root),
                                          users_clean(spark, root))


# ---------------------------------------------------------------- staging

def stage_users(spark: SparkSession, root: str) -> DataFrame:
    """Stage the customer source with its declared types."""
    return _staged(spark, root, "users", RawTables(spark, root).users())


def stage_cards(spark: SparkSession, root: str) -> DataFrame:
    """Stage the card source with its declared types."""
    return _staged(spark, root, "cards", RawTables(spark, root).cards())


def stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stage the payment source with its declared types, repeats kept."""
    return _staged(spark, root, "transaction", RawTables(spark, root).transactions())


def stage_mcc_codes(spark: SparkSession, root: str) -> DataFrame:
    """Stage the category dictionary: one row per code key."""
    return _staged(spark, root, "mcc", documents.mcc_codes(RawTables(spark, root).mcc_docs()))


def stage_fraud_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stage the fraud labels: one row per payment-id key."""
    return _staged(spark, root, "fraud_labels", labels(spark, root))


# ---------------------------------------------------------------- cleaning and joins

def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers, every row and column kept."""
    return users_clean(spark, root)


def clean_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned cards with four appended date parts."""
    return cards_clean(spark, root)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments, every row kept."""
    return txns_clean(spark, root)


def transactions_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned payment with its category description (left join)."""
    return txns_with_category(spark, root)


def transactions_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Payments with their cleaned customer; unknown customers dropped."""
    return enrich.with_customer(txns_clean(spark, root), users_clean(spark, root))


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment id, keeping the latest correction."""
    return payments_deduped(spark, root)


# ---------------------------------------------------------------- marts

def retire_insights(spark: SparkSession, root: str) -> DataFrame:
    """Publish years to retirement per customer."""
    return _published(spark, root, "retire_insights", marts.retire_insights(users_clean(spark, root)))


def low_credit_high_income(spark: SparkSession, root: str) -> DataFrame:
    """Publish customers with a low score and a high income."""
    return _published(spark, root, "low_credit_score_x_high_income",
                      marts.low_credit_high_income(users_clean(spark, root)))


def user_level_risk(spark: SparkSession, root: str) -> DataFrame:
    """Publish every customer with debt-to-income ratio and risk tier."""
    return _published(spark, root, "user_level_risk", marts.user_level_risk(users_clean(spark, root)))


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers and mean credit score per risk tier."""
    return marts.risk_summary(marts.user_level_risk(users_clean(spark, root)))


def age_insights(spark: SparkSession, root: str) -> DataFrame:
    """Publish counts and means per age band, ordered by band label."""
    published = _published(spark, root, "age_insights", marts.age_insights(users_clean(spark, root)))
    return published.orderBy("age_group")


def total_spent_by_category_gender(spark: SparkSession, root: str) -> DataFrame:
    """Publish the flagship spend per category and gender, ordered."""
    published = _published(spark, root, "total_spent_sex_mcc", flagship_groups(spark, root))
    return marts.sort_category_gender(published)


def total_spent_exact_money(spark: SparkSession, root: str) -> DataFrame:
    """Flagship spend with exact cents and thousands separators accepted."""
    txns = RawTables(spark, root).transactions().withColumn("amount", money_exact("amount"))
    return marts.total_spent_exact_money(txns, codes(spark, root), users_clean(spark, root))


# ---------------------------------------------------------------- spend reports

def monthly_spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Payments and spend per UTC month and category."""
    return spend.monthly_spend_by_category(txns_with_category(spark, root))


def forecast_category_spend(spark: SparkSession, root: str, as_of: dt.date = dt.date(2019, 10, 1)) -> DataFrame:
    """Expected spend per category in the three months from `as_of`, learned from the months before."""
    return forecast.forecast_category_spend(monthly_spend_by_category(spark, root), as_of)


def spend_by_merchant_state(spark: SparkSession, root: str) -> DataFrame:
    """Payments, spend and distinct customers per merchant state."""
    return spend.spend_by_merchant_state(txns_clean(spark, root))


def top_merchants_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The 100 merchants with the highest spend."""
    return spend.top_merchants_by_spend(txns_clean(spark, root))


def top_categories_per_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Top three categories by spend in each age band."""
    return spend.top_categories_per_age_group(txns_clean(spark, root), codes(spark, root),
                                              users_clean(spark, root))


def client_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spending profile per paying customer id."""
    return spend.client_spend_summary(txns_clean(spark, root))


def client_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer and month with the change from the previous active month."""
    return spend.client_monthly_spend(txns_clean(spark, root))


def spend_by_chip_mode(spark: SparkSession, root: str) -> DataFrame:
    """Payments, spend and mean ticket per entry mode."""
    return spend.spend_by_chip_mode(txns_clean(spark, root))


def refunds_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Refund counts, refunded dollars and refund share per category."""
    return spend.refunds_by_category(txns_with_category(spark, root))


def spend_pivot_gender_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Flagship spend pivoted to one column per gender code."""
    return spend.spend_pivot_gender_by_category(flagship_groups(spark, root))


def spend_rollup_state_city(spark: SparkSession, root: str) -> DataFrame:
    """Spend per city with state subtotals and a grand total."""
    return spend.spend_rollup_state_city(txns_clean(spark, root))


def spend_cube_gender_age_chip(spark: SparkSession, root: str) -> DataFrame:
    """Spend for every subset of gender, age band and entry mode."""
    return spend.spend_cube_gender_age_chip(txns_clean(spark, root), users_clean(spark, root))


def category_share_within_gender(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its gender's spend."""
    return spend.category_share_within_gender(flagship_groups(spark, root))


def yearly_category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Spend per category and year with growth over the previous year."""
    return spend.yearly_category_growth(txns_with_category(spark, root))


def hourly_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payments, spend and mean ticket per UTC weekday and hour."""
    return spend.hourly_weekday_profile(txns_clean(spark, root))


def top_clients_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The five customers with the highest spend per category."""
    return spend.top_clients_per_category(txns_with_category(spark, root))


def client_category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's top category and its share of their spend."""
    return spend.client_category_affinity(txns_with_category(spark, root))


def error_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payments and distinct cards per error name."""
    return spend.error_type_counts(RawTables(spark, root).transactions())


def error_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of payments carrying an error, per category."""
    return spend.error_rate_by_category(txns_with_category(spark, root))


def income_band_spend(spark: SparkSession, root: str) -> DataFrame:
    """Customers, payments and spend per yearly-income band."""
    return spend.income_band_spend(txns_clean(spark, root), users_clean(spark, root))


def merchant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: payments, customers, spend, online share, main code."""
    return spend.merchant_profile(txns_clean(spark, root))


def card_utilization_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly card spend as a share of its credit limit."""
    return spend.card_utilization_monthly(txns_clean(spark, root), RawTables(spark, root).cards())



# ---------------------------------------------------------------- customers and cards

def card_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stated card count differs from cards on file."""
    raw = RawTables(spark, root)
    return quality.card_count_mismatch(raw.users(), raw.cards())


def card_profile_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Card holdings per customer."""
    return quality.card_profile_per_customer(RawTables(spark, root).users(), cards_clean(spark, root))


def retirement_horizon_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers and means per retirement horizon."""
    return customers.retirement_horizon_segments(users_clean(spark, root))


def debt_to_income_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Customers per debt-to-income bucket of width 0.1."""
    return customers.debt_to_income_histogram(marts.user_level_risk(users_clean(spark, root)))


def cards_by_expiry_month(spark: SparkSession, root: str) -> DataFrame:
    """Cards and customers per expiry month, flagged when already expired."""
    return card_ops.cards_by_expiry_month(cards_clean(spark, root))


def dark_web_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Customers with dark-web cards and the payments on those cards."""
    return card_ops.dark_web_exposure(cards_clean(spark, root), txns_clean(spark, root))


def swipes_on_chip_cards(spark: SparkSession, root: str) -> DataFrame:
    """Chip cards that were swiped, with swipe counts and value."""
    return card_ops.swipes_on_chip_cards(cards_clean(spark, root), txns_clean(spark, root))


def inactive_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards with no payment in the 90 days before 2020-01-01."""
    return card_ops.inactive_cards(RawTables(spark, root).cards(), RawTables(spark, root).transactions())


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per paying customer."""
    return customers.rfm_scores(payments_deduped(spark, root, "client_id", "date", "amount"))


def churn_scores(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Each customer's chance to make no payment in the 90 days from `as_of`."""
    return churn.churn_scores(payments_deduped(spark, root, "client_id", "date"), RawTables(spark, root).users(), as_of)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five k-means segments of standardised customer features."""
    return customers.customer_segments(users_clean(spark, root))


# ---------------------------------------------------------------- sequences


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that a customer paid in at least six consecutive months."""
    return loyalty.recurring_payments(payments_deduped(spark, root, "client_id", "merchant_id", "date", "amount"),
                                      RawTables(spark, root).users(), tasks=shuffle_tasks(spark, table_path(root, "card_txns")))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with their cards and lifetime payment history."""
    return loyalty.customer_lifetime_summary(payments_deduped(spark, root, "client_id", "date", "amount"),
                                             users_clean(spark, root), RawTables(spark, root).cards())


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers still paying in each month after their first, per starting month."""
    return loyalty.customer_retention_cohorts(payments_deduped(spark, root, "client_id", "date"), RawTables(spark, root).users())


def categories_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Merchant categories that the same customer uses on the same day, with their lift."""
    raw = RawTables(spark, root)
    return loyalty.categories_bought_together(raw.transactions(), codes(spark, root), raw.users())


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Delays and repeats of payment records per day of arrival."""
    receipts = spark.read.parquet(table_path(root, "txn_receipts"))
    return arrivals.late_arrival_report(receipts, payments_deduped(spark, root, "date"))


def reconcile_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Payments with more or fewer received records than stored ones."""
    return arrivals.reconcile_receipts(spark.read.parquet(table_path(root, "txn_receipts")), RawTables(spark, root).transactions())


# ---------------------------------------------------------------- fraud


# ---------------------------------------------------------------- quality and audits

def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Check every payment; write clean and quarantine tables."""
    raw = RawTables(spark, root)
    flagged = quality.validate_transactions(raw.transactions(), raw.users(), raw.cards(), codes(spark, root))
    routed = batch_jobs.route_validated(spark, flagged, work_dir(spark, root, "validated"))
    return routed.select("id", F.col("is_valid").cast("boolean").alias("is_valid"),
                         F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and ids per kind of broken reference."""
    raw = RawTables(spark, root)
    return quality.orphan_reference_report(spark, raw.transactions(), raw.users(), raw.cards(),
                                           codes(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every raw column."""
    tables = {name: spark.read.parquet(table_path(root, name)) for name in ("bank_users", "cards", "card_txns")}
    return quality.column_profile(tables)


def mcc_dictionary_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the category dictionary's keys and their use."""
    raw = RawTables(spark, root)
    return quality.mcc_dictionary_audit(raw.mcc_docs(), raw.transactions())


def label_docs_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of each fraud-label document."""
    raw = RawTables(spark, root)
    return quality.label_docs_audit(raw.label_docs(), raw.transactions())


def masked_card_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the card table without secrets."""
    return batch_jobs.export_masked_cards(spark, root, work_dir(spark, root, "exports", "masked_cards"))


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_clients_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per merchant."""
    return sketches.approx_distinct_clients_per_merchant(RawTables(spark, root).transactions())


def approx_amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, p90 and p99 amounts per category."""
    return sketches.approx_amount_quantiles(txns_with_category(spark, root))


def exact_amount_median_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact median amount per category."""
    return sketches.exact_amount_median(txns_with_category(spark, root))


def heavy_hitter_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants with at least one percent of all payments."""
    return sketches.heavy_hitter_merchants(RawTables(spark, root).transactions())


def stratified_sample_by_category(spark: SparkSession, root: str, fraction: float = 0.01,
                                  seed: int = 7) -> DataFrame:
    txns = txns_clean(spark, root, with_source_order=True)
    with_cat = enrich.with_category(txns, codes(spark, root))
    sample = sketches.stratified_sample(with_cat, "description", fraction, seed,
                                        identity=[F.col(SOURCE_ORDER), F.col("description")])
    return sample.drop(SOURCE_ORDER)


# ---------------------------------------------------------------- jobs that write

def _published(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    path = work_dir(spark, root, "marts", name)
    batch_jobs.write_table(df, path)
    return spark.read.parquet(path)


def _staged(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    path = work_dir(spark, root, "staging", name)
    batch_jobs.write_table(df, path)
    return spark.read.parquet(path)


def ingest_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Stage all five sources; row count per staged table."""
    return batch_jobs.stage_tables(spark, RawTables(spark, root).frames(), work_dir(spark, root, "staging"))


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Stage, then publish the five marts; row count per mart and the summary."""
    staging = work_dir(spark, root, "staging")
    batch_jobs.stage_tables(spark, RawTables(spark, root).frames(), staging)
    report, _ = batch_jobs.build_marts(spark, staging, work_dir(spark, root, "marts"))
    return report


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Whole daily run: staging, then marts; row count per table written."""
    return batch_jobs.refresh(spark, RawTables(spark, root).frames(), work_dir(spark, root, "refresh"))


def publish_marts_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five marts as SQL tables; counts read back."""
    frames = batch_jobs.mart_frames(RawTables(spark, root).frames())
    return batch_jobs.publish_marts_to_warehouse(spark, frames, "paysift_marts",
                                                 work_dir(spark, root, "warehouse"))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write customer, card, merchant, category and payment tables for reporting tools; the payments read back."""
    return star_schema.build(spark, txns_clean(spark, root, with_source_order=True), labels(spark, root), users_clean(spark, root),
                             cards_clean(spark, root), codes(spark, root), work_dir(spark, root, "star_schema"))


def partitioned_payment_export(spark: SparkSession, root: str) -> DataFrame:
    """Write payments partitioned by UTC year and month; rows per partition."""
    return batch_jobs.export_partitioned_payments(spark, txns_clean(spark, root),
                                                  work_dir(spark, root, "exports", "payments_by_month"))


# ---------------------------------------------------------------- streams


# ---------------------------------------------------------------- single rules as reports
# Each applies one cleaning rule or band to its whole table and shows the
# input beside the result, so a rule can be inspected on real data.

def parse_user_money(spark: SparkSession, root: str) -> DataFrame:
    """The money rule on the customer money columns."""
    raw = RawTables(spark, root).users()
    return raw.select("id", *[money_whole_dollars(c).alias(c) for c in cleaning.USER_MONEY])


def parse_transaction_amount(spark: SparkSession, root: str) -> DataFrame:
    """The money rule on payment amounts, beside the source text."""
    raw = RawTables(spark, root).transactions()
    return raw.select("id", F.col("amount").alias("amount_text"), money_whole_dollars("amount").alias("amount"))


def strip_credit_limit(spark: SparkSession, root: str) -> DataFrame:
    """Card limits with '$' removed."""
    return cards_clean(spark, root).select("id", "credit_limit")


def recode_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender codes beside the source text."""
    raw = RawTables(spark, root).users()
    return raw.select("id", F.col("gender").alias("gender_text"), recode.recode_gender(F.col("gender")).alias("gender"))


def split_card_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Expiry month and year parts."""
    return cards_clean(spark, root).select("id", "expires", "month_expires", "year_expires")


def split_account_open(spark: SparkSession, root: str) -> DataFrame:
    """Account-opening month and year parts."""
    return cards_clean(spark, root).select("id", "acct_open_date", "month_acct_open", "year_acct_open")


def flag_has_chip(spark: SparkSession, root: str) -> DataFrame:
    """Chip flag beside the source text."""
    raw = RawTables(spark, root).cards()
    return raw.select("id", F.col("has_chip").alias("has_chip_text"),
                      recode.yes_no_flag(F.col("has_chip"), "YES", "NO").alias("has_chip"))


def flag_dark_web(spark: SparkSession, root: str) -> DataFrame:
    """Dark-web flag beside the source text."""
    raw = RawTables(spark, root).cards()
    return raw.select("id", F.col("card_on_dark_web").alias("card_on_dark_web_text"),
                      recode.yes_no_flag(F.col("card_on_dark_web"), "Yes", "No").alias("card_on_dark_web"))


def cast_mcc_key(spark: SparkSession, root: str) -> DataFrame:
    """Category keys with their numeric value."""
    return codes(spark, root).select("mcc_code", "code_value", "description")


def cast_label_key(spark: SparkSession, root: str) -> DataFrame:
    """Label keys with their numeric payment id."""
    return labels(spark, root).select("transaction_id", whole_number("transaction_id", "bigint").alias("payment_id"),
                                      "label")


def years_to_retirement(spark: SparkSession, root: str) -> DataFrame:
    """Years left until retirement per customer."""
    return marts.retire_insights(users_clean(spark, root)).select("id", "years_to_retirement")


def age_band(spark: SparkSession, root: str) -> DataFrame:
    """Age band per customer."""
    return users_clean(spark, root).select("id", "current_age",
                                          recode.age_band(F.col("current_age")).alias("age_group"))


def debt_to_income(spark: SparkSession, root: str) -> DataFrame:
    """Debt-to-income ratio per customer."""
    return marts.user_level_risk(users_clean(spark, root)).select(
        "id", "total_debt", "yearly_income", "debt_to_income_ratio")


def risk_tier(spark: SparkSession, root: str) -> DataFrame:
    """Risk tier per customer."""
    return marts.user_level_risk(users_clean(spark, root)).select("id", "debt_to_income_ratio", "risk_level")


# ---------------------------------------------------------------- ordered marts with their position

def _with_position(df: DataFrame, order: list) -> DataFrame:
    """Number the rows of a small, sorted mart 1..n in that order.

    The marts numbered here have one row per category and gender or per age
    band, so the single window over them stays small.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def sort_category_gender(spark: SparkSession, root: str) -> DataFrame:
    order = [F.asc_nulls_first("description"), F.asc_nulls_first("gender")]
    return _with_position(flagship_groups(spark, root), order).orderBy("position")


def sort_age_group(spark: SparkSession, root: str) -> DataFrame:
    return _with_position(marts.age_insights(users_clean(spark, root)), [F.asc("age_group")]).orderBy("position")


def scan_staged_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Stage all sources, then read the five staged tables back: (table_name, row_count)."""
    staging = work_dir(spark, root, "staging")
    batch_jobs.stage_tables(spark, RawTables(spark, root).frames(), staging)
    tables = batch_jobs.read_staging(spark, staging)
    counted = [t.select(F.lit(name).alias("table_name")).groupBy("table_name").count()
               for name, t in tables.items()]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out.withColumnRenamed("count", "row_count")
