"""Approximate summaries meet their stated error bounds; the sample is
deterministic and within its count bounds; exact median matches pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import data_dir
from paysift import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_approx_distinct_within_five_percent(spark, root):
    got = queries.approx_distinct_clients_per_merchant(spark, root).toPandas().set_index("merchant_id")
    raw = spark.read.parquet(f"{root}/card_txns.parquet").toPandas()
    exact = raw.groupby("merchant_id")["client_id"].nunique()
    err = (got["distinct_clients"] - exact.loc[got.index]).abs()
    assert (err <= np.ceil(0.05 * exact.loc[got.index])).all()
    assert (got["payments"] == raw.groupby("merchant_id").size().loc[got.index]).all()


def test_quantiles_within_rank_error(spark, root):
    got = queries.approx_amount_quantiles_by_category(spark, root).toPandas()
    data = queries.txns_with_category(spark, root).toPandas().dropna(subset=["amount"])
    for _, row in got.iterrows():
        desc = row["description"]
        vals = np.sort((data[data["description"].isna()] if desc is None
                        else data[data["description"] == desc])["amount"].values)
        n = len(vals)
        assert n == row["payments"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = np.searchsorted(vals, row[col], "left"), np.searchsorted(vals, row[col], "right")
            assert hi > lo
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_exact_median(spark, root):
    got = queries.exact_amount_median_by_category(spark, root).toPandas()
    data = queries.txns_with_category(spark, root).toPandas().dropna(subset=["amount"])
    for _, row in got.iterrows():
        desc = row["description"]
        vals = (data[data["description"].isna()] if desc is None else data[data["description"] == desc])["amount"]
        assert row["median_amount"] == float(np.median(vals.values))


def test_heavy_hitters_bounds(spark, root):
    got = queries.heavy_hitter_merchants(spark, root).toPandas().set_index("merchant_id")
    raw = spark.read.parquet(f"{root}/card_txns.parquet").toPandas()
    n, exact = len(raw), raw.groupby("merchant_id").size()
    assert set(exact[exact >= 0.01 * n].index) <= set(got.index)
    assert (exact.loc[got.index] >= 0.005 * n).all()
    est = got["estimated_payments"]
    assert ((est <= exact.loc[got.index]) & (est >= exact.loc[got.index] - 0.001 * n)).all()


def test_stratified_sample(spark, root):
    first = queries.stratified_sample_by_category(spark, root)
    rows = first.toPandas()
    again = queries.stratified_sample_by_category(spark, root).toPandas()
    assert sorted(map(str, rows.itertuples(index=False))) == sorted(map(str, again.itertuples(index=False)))
    full = queries.txns_with_category(spark, root).toPandas()
    sizes = full["description"].fillna("<null>").value_counts()
    kept = rows["description"].fillna("<null>").value_counts()
    for desc, n in sizes.items():
        k = kept.get(desc, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
