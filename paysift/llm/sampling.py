"""Bounded, reproducible samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def unit_hash(column: str) -> Column:
    """A number in [0, 1) that depends only on the column's value."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(_STEPS)) / F.lit(_STEPS)


def class_sample(rows: DataFrame, label: str, size: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About `size` rows of each value of `label`, chosen by the hash of `key`; and the rows each value has."""
    counts = {r[0]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chosen = [(F.col(label) == F.lit(value)) & (unit_hash(key) < F.lit(size / n)) for value, n in counts.items()]
    return rows.where(reduce(or_, chosen, F.lit(False))), counts


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[DataFrame, dict]:
    """doc_id, text and label of about `size` labelled documents per label value, and the values' row counts."""
    sample, counts = class_sample(labels.select("doc_id", label), label, size)
    # The sample's size is bounded by `size`, so it can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), counts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[pd.DataFrame, dict]:
    """The same sample on the driver, in order of doc_id; a null text is empty."""
    sample, counts = labelled_documents(docs, labels, label, size)
    rows = sample.toPandas().sort_values(["doc_id", label], kind="stable").reset_index(drop=True)
    return rows.assign(text=rows["text"].fillna("")), counts
