"""Fraud scores reach the stated held-out quality; k-means ends at a fixed point."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paysift import queries
from paysift.operators import churn, customers


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    # average ranks of ties
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j + 2) / 2
        i = j + 1
    pos = labels.astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_kmeans_fixed_point(spark):
    root = data_dir("sf0.01")
    seg = queries.customer_segments(spark, root).toPandas().set_index("id")
    from paysift.operators.customers import standardized_features

    z = standardized_features(queries.users_clean(spark, root)).toPandas().set_index("id").loc[seg.index]
    centres = z.groupby(seg["segment"]).mean()
    assert sorted(centres.index) == list(range(5))
    d = np.stack([((z.values - centres.loc[k].values) ** 2).sum(axis=1) for k in range(5)], axis=1)
    best = d.min(axis=1)
    assert np.all(d[np.arange(len(d)), seg["segment"].values] <= best + 1e-6)
    assert np.allclose(np.sqrt(d[np.arange(len(d)), seg["segment"].values]), seg["distance"].values, atol=1e-6)


def test_no_customers_have_no_segments(spark):
    nobody = queries.users_clean(spark, data_dir("sf0.001")).where("false")
    assert customers.customer_segments(nobody).collect() == []


AS_OF = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)


def test_churn_scores_rank_customers_who_stop(spark):
    root = data_dir("sf0.01")
    scores = queries.churn_scores(spark, root).toPandas()
    payments = queries.payments_deduped(spark, root, "client_id", "date")
    users = queries.users_clean(spark, root)
    later = payments.where((F.col("date") >= F.lit(AS_OF)) & (F.col("date") < F.lit(AS_OF + dt.timedelta(days=90))))
    active = {r[0] for r in later.select("client_id").distinct().collect()}
    stopped = ~scores["client_id"].isin(active)
    assert stopped.sum() > 20 and _auc(scores["churn_score"].values, stopped.values) >= 0.8
    assert scores["churn_score"].between(0, 1).all() and scores["client_id"].is_unique
    past = payments.where(F.col("date") < F.lit(AS_OF))
    assert set(scores["client_id"]) == {r[0] for r in past.join(users, F.col("client_id") == users["id"], "left_semi").select("client_id").distinct().collect()}
    without = churn.churn_scores(past, users, AS_OF).toPandas()  # what comes later has no influence
    assert np.allclose(without.set_index("client_id")["churn_score"].sort_index(), scores.set_index("client_id")["churn_score"].sort_index())


def test_churn_without_examples(spark):
    # Made-up payments: nobody has stopped before, or there is no history to learn from.
    users = spark.createDataFrame([(1,), (2,)], "id long")
    steady = [(c, AS_OF - dt.timedelta(days=d)) for c in (1, 2, 3) for d in range(1, 500, 30)]
    for rows, want in ((steady, {1: 0.0, 2: 0.0}), ([(1, AS_OF - dt.timedelta(days=1)), (2, AS_OF)], {1: 0.5}), ([], {})):
        table = spark.createDataFrame(rows, "client_id long, date timestamp")
        assert {r["client_id"]: r["churn_score"] for r in churn.churn_scores(table, users, AS_OF).collect()} == want
