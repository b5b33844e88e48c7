"""Data-quality checks, audits and profiles of the raw and staged tables.

Reference checks are left joins against distinct key sets, so a payment row
is never multiplied by a repeated dimension key. Profiles unpivot columns
into (column, value) pairs and count them with map-side combining, so no
column's values are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.parsing import money_whole_dollars, whole_number
from paysift.functions.recode import label_is_fraud
from paysift.sources import documents

VALIDATION_RULES = ("missing_date", "bad_amount", "unknown_client", "unknown_card", "unknown_mcc")

ORPHAN_CHECKS = ("null_client", "unknown_client", "unknown_card", "card_of_other_client",
                 "null_mcc", "unknown_mcc", "card_without_customer")


def _key_set(df: DataFrame, col: Column | str, name: str, flag: str) -> DataFrame:
    c = F.col(col) if isinstance(col, str) else col
    return df.select(c.alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(flag, F.lit(True))


def flag_references(txns: DataFrame, users: DataFrame, cards: DataFrame, codes: DataFrame) -> DataFrame:
    """Payments with `_client_known`, `_card_known`, `_card_client` and `_mcc_known`."""
    known_clients = _key_set(users, "id", "client_id", "_client_known")
    card_owner = (cards.where(F.col("id").isNotNull())
                  .groupBy(F.col("id").alias("card_id"))
                  .agg(F.lit(True).alias("_card_known"), F.min("client_id").alias("_card_client"),
                       F.max("client_id").alias("_card_client_max")))
    known_codes = _key_set(codes, "code_value", "mcc", "_mcc_known")
    out = (txns.join(known_clients, "client_id", "left")
           .join(card_owner, "card_id", "left")
           .join(known_codes, "mcc", "left"))
    return out.select(*txns.columns, *[F.coalesce(F.col(f), F.lit(False)).alias(f)
                                       for f in ("_client_known", "_card_known", "_mcc_known")],
                      "_card_client", "_card_client_max")


def validate_transactions(txns: DataFrame, users: DataFrame, cards: DataFrame, codes: DataFrame) -> DataFrame:
    """Every payment row with `is_valid` and the ordered list of rules it fails.

    `txns` holds staged (text) amounts; other columns as staged.
    """
    flagged = flag_references(txns, users, cards, codes)
    checks = [
        (F.col("date").isNull(), "missing_date"),
        (money_whole_dollars("amount").isNull(), "bad_amount"),
        (~F.col("_client_known"), "unknown_client"),
        (~F.col("_card_known"), "unknown_card"),
        (~F.col("_mcc_known"), "unknown_mcc"),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]),
                       lambda r: r.isNotNull())
    out = flagged.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)
    return out.select(*txns.columns, "is_valid", "reasons")


def orphan_reference_report(spark: SparkSession, txns: DataFrame, users: DataFrame,
                            cards: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows and distinct ids per reference problem; all seven checks, zeros included."""
    flagged = flag_references(txns, users, cards, codes)
    differs = (F.col("_card_known") & F.col("client_id").isNotNull()
               & ((F.col("_card_client") != F.col("client_id"))
                  | (F.col("_card_client_max") != F.col("client_id"))))
    tx_checks = [
        (F.col("client_id").isNull(), "null_client"),
        (F.col("client_id").isNotNull() & ~F.col("_client_known"), "unknown_client"),
        (~F.col("_card_known"), "unknown_card"),
        (differs, "card_of_other_client"),
        (F.col("mcc").isNull(), "null_mcc"),
        (F.col("mcc").isNotNull() & ~F.col("_mcc_known"), "unknown_mcc"),
    ]
    hits = flagged.select("id", F.explode(F.filter(
        F.array(*[F.when(c, F.lit(n)) for c, n in tx_checks]), lambda x: x.isNotNull())).alias("check_name"))
    known_clients = _key_set(users, "id", "client_id", "_known")
    card_hits = (cards.join(known_clients, "client_id", "left").where(F.col("_known").isNull())
                 .select("id", F.lit("card_without_customer").alias("check_name")))
    counted = hits.unionByName(card_hits).groupBy("check_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
    names = spark.createDataFrame([(n,) for n in ORPHAN_CHECKS], "check_name string")
    return (names.join(counted, "check_name", "left")
            .select("check_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids")))


def _as_text(df: DataFrame, name: str) -> Column:
    """A column's value as text; instants as microseconds, which no time zone repeats."""
    value = F.col(f"`{name}`")
    return (F.unix_micros(value) if isinstance(df.schema[name].dataType, T.TimestampType) else value).cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts and exact distinct values of every column.

    Values are compared as their string form (exact for text, integers and
    timestamps). Each table is unpivoted to (column, value) and counted per
    distinct pair, then per column.
    """
    profiles = []
    for table, df in tables.items():
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"),
                     F.lit(isinstance(df.schema[c].dataType, T.StringType)).alias("is_text"))
            for c in df.columns])
        cells = df.select(F.explode(pairs).alias("p")).select("p.*")
        per_value = cells.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
        blank = F.col("is_text") & F.col("value").isNotNull() & (F.regexp_replace("value", r"\s", "") == "")
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
            F.count("value").alias("distinct_count"))
        profiles.append(prof.select(F.lit(table).alias("table_name"), "column_name",
                                    *[F.col(c).cast("bigint").alias(c)
                                      for c in ("rows", "null_count", "blank_count", "distinct_count")]))
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def mcc_dictionary_audit(docs: DataFrame, txns: DataFrame) -> DataFrame:
    """Per distinct code key: kept description, times written, numeric value,
    keys sharing the description and payment rows using the code."""
    entries = documents.code_entries(docs)
    per_key = entries.groupBy("mcc_code").agg(
        F.max_by("description", F.struct("doc_name", "pos")).alias("description"),
        F.count(F.lit(1)).cast("int").alias("occurrences"))
    per_key = per_key.withColumn("code_value", whole_number("mcc_code"))
    # The dictionary is bounded, so one window over its keys is small.
    per_key = per_key.withColumn(
        "sharing_codes", F.count(F.lit(1)).over(Window.partitionBy("description")).cast("bigint"))
    usage = txns.where(F.col("mcc").isNotNull()).groupBy(F.col("mcc").alias("code_value")).agg(
        F.count(F.lit(1)).alias("payment_rows"))
    out = per_key.join(usage, "code_value", "left")
    return out.select("mcc_code", "description", "occurrences", "code_value", "sharing_codes",
                      F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"))


def label_docs_audit(docs: DataFrame, txns: DataFrame) -> DataFrame:
    """Per label document: target present, pairs, distinct and repeated keys,
    yes/no/other labels (last written per key) and keys matching no payment."""
    target = documents.label_target()
    with_target = docs.select("doc_name", target.alias("t"))
    entries = (with_target.where(F.col("t").isNotNull())
               .select("doc_name", F.posexplode("t").alias("pos", "transaction_id", "label")))
    per_key = entries.groupBy("doc_name", "transaction_id").agg(
        F.count(F.lit(1)).alias("writes"), F.max_by("label", "pos").alias("label"))
    payment_ids = (txns.select(F.col("id").cast("string").alias("transaction_id"))
                   .distinct().withColumn("_matched", F.lit(True)))
    per_key = per_key.join(payment_ids, "transaction_id", "left")
    fraud = label_is_fraud(F.col("label"))
    per_doc = per_key.groupBy("doc_name").agg(
        F.sum("writes").alias("pairs"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("writes") > 1).alias("repeated_keys"),
        F.count_if(fraud.eqNullSafe(True)).alias("yes_labels"),
        F.count_if(fraud.eqNullSafe(False)).alias("no_labels"),
        F.count_if(fraud.isNull()).alias("other_labels"),
        F.count_if(F.col("_matched").isNull()).alias("unmatched_keys"))
    counts = ["pairs", "distinct_keys", "repeated_keys", "yes_labels", "no_labels", "other_labels",
              "unmatched_keys"]
    out = with_target.select("doc_name", F.col("t").isNotNull().alias("has_target")).join(
        per_doc, "doc_name", "left")
    return out.select("doc_name", "has_target",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def card_count_mismatch(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Customers whose stated card count differs from the cards on file."""
    on_file = cards.groupBy(F.col("client_id").alias("id")).agg(F.count(F.lit(1)).alias("on_file"))
    joined = (users.where(F.col("num_credit_cards").isNotNull())
              .join(on_file, "id", "left")
              .withColumn("on_file", F.coalesce("on_file", F.lit(0)).cast("bigint")))
    return (joined.where(F.col("on_file") != F.col("num_credit_cards"))
            .select("id", F.col("num_credit_cards").alias("stated"), "on_file",
                    (F.col("on_file") - F.col("num_credit_cards")).cast("bigint").alias("difference")))


def mask_cards(cards_text: DataFrame) -> DataFrame:
    """Cards without secrets: no security code, only the last four card digits.

    `cards_text` holds card_number as source text.
    """
    number = F.regexp_replace("card_number", r"^\s+|\s+$", "")
    last4 = F.when(F.length(number) >= 4, F.substring(number, -4, 4))
    return cards_text.select("id", "client_id", "card_brand", "card_type", "expires",
                             last4.alias("card_last4"))


def card_profile_per_customer(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Per customer: cards by type, total parsed limit, oldest account year, dark-web flag."""
    per_client = cards.groupBy(F.col("client_id").alias("id")).agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("card_type") == "Credit").alias("credit_cards"),
        F.count_if(F.col("card_type").startswith("Debit")).alias("debit_cards"),
        F.sum(money_whole_dollars("credit_limit")).alias("total_limit"),
        F.min("year_acct_open").alias("first_open_year"),
        F.max("card_on_dark_web").alias("any_dark_web"))
    out = users.select("id").join(per_client, "id", "left")
    return out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("cards", "credit_cards", "debit_cards")],
                      "total_limit", "first_open_year", "any_dark_web")
