"""Key-value JSON documents turned into rows, inside Spark.

The category dictionary is one JSON object from code text to description;
fraud labels are JSON objects whose member 'target' maps payment-id text to
a label. Each document is parsed by `from_json` in the task that reads it,
exploded with its member positions, and reduced per key so the value
written last wins (later doc_name first, then later position). Nothing is
parsed on the driver, and the work spreads over documents and keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_if_null(value: Column, message: str, name: str = "doc_name") -> Column:
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(message), F.col(name)))).otherwise(value)


def whole_document(body: Column | str, kind: str) -> Column:
    """A body's one JSON value as type `kind`, a map or struct with text member 'end'; NULL unless it is valid as a whole.

    The parser stops behind the first complete value, so the body is followed by
    an element that holds the body's own hash: text that closes the array early,
    or adds elements, can't bring that element forth.
    """
    body = F.col(body) if isinstance(body, str) else body
    digest = F.sha2(body, 256)
    closed = F.concat(F.lit("["), body, F.lit(', {"end": "'), digest, F.lit('"}]'))
    values = F.from_json(closed, f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when((F.size(values) == 2) & (F.get(values, F.lit(1))["end"] == digest), F.get(values, F.lit(0)))


def code_entries(docs: DataFrame) -> DataFrame:
    """Every member written in the category documents, repeats included.

    Columns: doc_name, pos, mcc_code, description. A body that is not a JSON
    object fails the job.
    """
    members = fail_if_null(whole_document("body", "map<string,string>"),
                           "category document is not a JSON object: ")
    return docs.select("doc_name", F.posexplode(members).alias("pos", "mcc_code", "description"))


def mcc_codes(docs: DataFrame) -> DataFrame:
    """One row per distinct code key with the description written last."""
    return (code_entries(docs)
            .groupBy("mcc_code")
            .agg(F.max_by("description", F.struct("doc_name", "pos")).alias("description")))


def label_target(body: Column | str = "body") -> Column:
    """The 'target' member of a label document as map<string,string>, NULL if absent."""
    return whole_document(body, "struct<target: map<string,string>, end: string>").getField("target")


def label_entries(docs: DataFrame) -> DataFrame:
    """Every member written under 'target', repeats included.

    Columns: doc_name, pos, transaction_id, label. A document without a
    'target' object, or with invalid JSON, fails the job.
    """
    target = fail_if_null(label_target(), "fraud label document has no 'target' object: ")
    return docs.select("doc_name", F.posexplode(target).alias("pos", "transaction_id", "label"))


def fraud_labels(docs: DataFrame) -> DataFrame:
    """One row per distinct payment-id key with the label written last.

    Nearly all keys are distinct, so they are dealt out first; combining them
    where they are read would sort all labels of an input split in memory.
    """
    return (label_entries(docs).repartition("transaction_id")
            .groupBy("transaction_id")
            .agg(F.max_by("label", F.struct("doc_name", "pos")).alias("label")))
