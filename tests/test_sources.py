"""Raw sources: CSV and Parquet landing copies stage to the same rows, JSON
files read as documents, duplicate keys keep the last value, and the
lossless schema keeps what the declared one drops."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, normalized
from paysift import queries
from paysift.sources import documents, schemas
from paysift.sources.raw import read_documents, read_raw, source_file_frames, table_path


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_csv_and_parquet_stage_alike(spark, tmp_path):
    root = data_dir("odd")
    for raw_name, schema in (("bank_users", schemas.USERS), ("cards", schemas.CARDS)):
        src = spark.read.parquet(table_path(root, raw_name))
        csv_path = str(tmp_path / raw_name)
        # Header names differ on purpose: columns bind by position.
        renamed = src.toDF(*[f"c{i}" for i in range(len(src.columns))])
        (renamed.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(csv_path))
        from_csv = read_raw(spark, csv_path, schema, fmt="csv")
        from_parquet = read_raw(spark, table_path(root, raw_name), schema)
        # Empty text becomes NULL in CSV, so compare with empty text as NULL.
        blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                         if t == "string" else F.col(c) for c, t in schemas.columns(schema)]
        assert _rows(from_csv.select(*blank_to_null)) == _rows(from_parquet.select(*blank_to_null))


def test_json_files_as_documents(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    # Made-up category documents for the test; the later file overrides code 2.
    (folder / "a.json").write_text('{"1": "One", "2": "Two", "1": "Uno"}')
    (folder / "b.json").write_text('{"2": " Dos "}')
    docs = read_documents(spark, str(folder), fmt="json")
    got = {r["mcc_code"]: r["description"] for r in documents.mcc_codes(docs).collect()}
    assert got == {"1": "Uno", "2": " Dos "}


def test_label_documents_ignore_siblings(spark):
    # Made-up label documents for the test.
    docs = spark.createDataFrame(
        [("p1", '{"source": "x", "target": {"10": "No", "11": "Yes", "10": " YES"}, "rows": 3}'),
         ("p2", '{"target": {"11": "no"}}')], schemas.DOCUMENTS)
    got = {r["transaction_id"]: r["label"] for r in documents.fraud_labels(docs).collect()}
    assert got == {"10": " YES", "11": "no"}


def test_lossless_keeps_coordinates_and_card_numbers(spark):
    root = data_dir("sf0.001")
    declared = read_raw(spark, table_path(root, "cards"), schemas.CARDS)
    kept = read_raw(spark, table_path(root, "cards"), schemas.lossless(schemas.CARDS))
    assert declared.where(F.col("card_number").isNotNull()).count() == 0
    assert kept.where(F.length("card_number") == 16).count() > 0
    users = read_raw(spark, table_path(root, "bank_users"), schemas.lossless(schemas.USERS))
    assert users.where(F.col("latitude") != F.floor("latitude")).count() > 0


def test_staging_keeps_every_row(spark):
    root = data_dir("odd")
    for raw_name, schema in (("bank_users", schemas.USERS), ("cards", schemas.CARDS),
                             ("card_txns", schemas.TRANSACTIONS)):
        raw = spark.read.parquet(table_path(root, raw_name))
        staged = read_raw(spark, table_path(root, raw_name), schema)
        assert staged.count() == raw.count()
        assert _rows(staged.select("id")) == _rows(raw.select("id"))


# Made-up bodies; none of them is valid JSON as a whole.
@pytest.mark.parametrize("body", [
    '%s junk', '%s] junk', '%s]', '%s, {"end": "x"}] junk', '%s, 5', '%s, ', '[%s', '%s%s', "", '%s}', "{'1': 'a'}", '{"1": "a",}',
])
def test_invalid_documents_fail(spark, body):
    for read, whole in ((documents.mcc_codes, '{"1": "a"}'), (documents.fraud_labels, '{"target": {"1": "No"}}')):
        good = spark.createDataFrame([("d", whole)], schemas.DOCUMENTS)
        assert read(good).count() == 1
        with pytest.raises(Exception, match="not a JSON object|no 'target' object"):
            read(spark.createDataFrame([("d", body.replace("%s", whole))], schemas.DOCUMENTS)).collect()


def test_label_keys_as_numbers(spark, tmp_path):
    # Made-up labels; keys are read as whole numbers, cut toward zero.
    target = {"12.7": "No", "-3.9": "Yes", " 8 ": "No", "x": "No", "": "No", "99999999999": "Yes", "1e3": "No"}
    spark.createDataFrame([("d", json.dumps({"target": target}))], schemas.DOCUMENTS).write.parquet(str(tmp_path / "fraud_label_docs.parquet"))
    got = {r["transaction_id"]: r["payment_id"] for r in queries.cast_label_key(spark, str(tmp_path)).collect()}
    assert got == {"12.7": 12, "-3.9": -3, " 8 ": 8, "x": None, "": None, "99999999999": 99999999999, "1e3": None}


def test_source_files_load_as_declared(spark, tmp_path):
    """Real CSV and JSON files, made up for the test: quotes, commas, NULLs and numbers that don't fit."""
    (tmp_path / "users_data.csv").write_text(
        'id,current_age,retirement_age,birth_year,birth_month,gender,address,latitude,longitude,per_capita_income,yearly_income,total_debt,'
        'credit_score,num_credit_cards\n7,40,66,1980,1,Male,"4 ""Old"" Rd, \\ Unit 2 ",34.15,-117,$10,"$20,000",,700,\n')
    (tmp_path / "cards_data.csv").write_text("id,client_id\n1,7\n")
    (tmp_path / "transactions_data.csv").write_text(
        "id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors\n"
        '5,2010-01-01 00:01:00,7,1,$-77.00,Swipe Transaction,9,Beulah,ND,58523.0,5499,""\n')
    (tmp_path / "mcc_codes.json").write_text('{"5499": "Food, etc."}')
    (tmp_path / "train_fraud_labels.json").write_text('{"target": {"5": "No"}}')
    frames = source_file_frames(spark, str(tmp_path))
    got = {name: [tuple(r) for r in frame.collect()] for name, frame in frames.items()}
    assert got["users"] == [(7, 40, 66, 1980, 1, "Male", '4 "Old" Rd, \\ Unit 2 ', None, -117, "$10", "$20,000", None, 700, None)]
    assert got["cards"][0][:3] == (1, 7, None) and len(got["cards"][0]) == 13
    (payment,) = normalized(got["transaction"])
    assert payment == (5, "2010-01-01T00:01:00+00:00", 7, 1, "$-77.00", "Swipe Transaction", 9, "Beulah", "ND", None, 5499, None)
    assert got["mcc"] == [("5499", "Food, etc.")] and got["fraud_labels"] == [("5", "No")]
