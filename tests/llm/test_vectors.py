"""Near-duplicate vectors and hard negatives against brute force over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift.llm import hard_negatives, near_vectors

SCHEMA = "vec_id long, label int, embedding array<double>"


@pytest.fixture(scope="module")
def clusters():
    """300 vectors around 12 centres at several distances, and exact copies of some."""
    random = np.random.default_rng(5)
    centres = random.standard_normal((12, 16))
    spread = random.choice([0.02, 0.1, 0.25], size=300)[:, None]
    vectors = centres[random.integers(0, 12, 300)] + spread * random.standard_normal((300, 16))
    vectors[250:] = vectors[:50]
    return [(int(i) * 3 + 1, int(i) % 4, row.tolist()) for i, row in enumerate(vectors)]


def _linked(rows, cosine):
    """(links, component) per id, by comparing all pairs."""
    vectors = np.array([v for _, _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    ids, names = [i for i, _, _ in rows], list(range(len(rows)))
    while True:
        moved = [min([names[i]] + [names[j] for j in np.flatnonzero(near[i])]) for i in range(len(rows))]
        if moved == names:
            return {i: (int(near[n].sum()), ids[names[n]]) for n, i in enumerate(ids)}
        names = moved


@pytest.mark.parametrize("block", [2048, 7])
def test_near_vectors_match_brute_force(spark, clusters, block, monkeypatch):
    monkeypatch.setattr(near_vectors.in_blocks, "__defaults__", (block,))  # small blocks split every group
    found = near_vectors.near_vector_groups(spark.createDataFrame(clusters, SCHEMA))
    want = _linked(clusters, 0.95)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == want
    assert 0 < sum(links > 0 for links, _ in want.values()) < len(want)


def test_vectors_without_direction_link_with_nothing(spark):
    rows = [
        (1, 0, None), (2, 0, [0.0, 0.0]), (3, 0, [float("nan"), 1.0]), (4, 0, [None, 1.0]), (5, 0, [float("inf"), 1.0]),
        (6, 0, []), (7, 0, [1.0, 2.0]), (7, 0, [1.0, 2.0]), (None, 0, [2.0, 4.0]), (9, 0, [1.0, 2.0, 0.0]), (10, 0, [1e200, 2e200]),
    ]
    clashing = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit(1)).withColumn("component", F.lit(2))
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in near_vectors.near_vector_groups(clashing).collect())
    alone = [(i, 0, i) for i in (1, 2, 3, 4, 5, 6, 9)]
    assert found == sorted(alone + [(0, 3, 7), (7, 3, 7), (7, 3, 7), (10, 3, 7)])


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vector_groups(empty).collect() == []
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 2 == 0).collect() == []


def test_table_layout_keeps_misses_rare():
    for count in (0, 1_000, 10**6, 10**9):
        bits, tables = near_vectors.table_layout(count, 0.95, 1e-6)
        same = (1 - np.arccos(0.95) / np.pi) ** bits
        assert (1 - same) ** tables <= 1e-6


def _mined(rows, every, positives=5, negatives=3):
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v in rows}
    label, found = {i: l for i, l, _ in rows}, set()
    for a in (i for i in whole if i % every == 0):
        order = sorted(((-int(whole[a] @ v), i) for i, v in whole.items() if i != a))
        for minus, p in [(s, i) for s, i in order if label[i] == label[a]][:positives]:
            inside = [(s, i) for s, i in order if label[i] != label[a] and -50 * minus <= -100 * s <= -95 * minus]
            found |= {(a, p, rank + 1, i, -minus, -s) for rank, (s, i) in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize("sizes", [(8192, 512), (40, 9)])
def test_hard_negatives_match_brute_force(spark, clusters, sizes, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", sizes[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", sizes[1])
    found = hard_negatives.hard_negatives(spark.createDataFrame(clusters, SCHEMA), F.col("vec_id") % 5 == 0)
    want = _mined(clusters, 5)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 100


def test_blocks_meet_when_each_has_a_task_of_its_own(spark, clusters, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = hard_negatives.hard_negatives(spark.createDataFrame(clusters, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {tuple(r) for r in found} == _mined(clusters, 5)


@pytest.mark.parametrize("size", [3e5, 3e6, 5e6])
def test_large_components_are_scored_exactly(spark, size):
    """Above 2^53 doubles skip whole numbers."""
    vectors = size * np.random.default_rng(4).uniform(0.6, 1, (60, 4)) * [1, 1, 1, -1]
    rows = [(i, i % 3, row.tolist()) for i, row in enumerate(vectors)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    want = _mined(rows, 5)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 50


def test_search_leaves_low_rows_unread():
    """One row is far ahead of all others, so the ends of the lists settle the answer."""
    vectors = np.random.default_rng(2).integers(-5, 6, (1000, 3)).astype(float)
    vectors[17] = (900, 900, 900)
    lists = hard_negatives.SortedLists(pd.DataFrame({"row": range(1000), "vec_id": range(1000), "label": 0, "vector": list(vectors)}))
    low = np.setdiff1d(np.arange(1000), lists.order[-16:])
    lists.vectors[low] = np.nan  # would spoil the scores if it were read
    (best,) = lists.search(np.ones(3), np.ones(1000, bool), [(float("-inf"), float("inf"))], 1)
    assert best.to_numpy().tolist() == [[17, 2700]]


def test_anchors_are_scored_together(monkeypatch):
    """A group of anchors needs no more products of matrices than one anchor alone."""
    vectors = np.random.default_rng(3).integers(-50, 51, (500, 8)).astype(float)
    lists = hard_negatives.SortedLists(pd.DataFrame({"row": range(500), "vec_id": range(500), "label": 0, "vector": list(vectors)}))
    windows, wanted = [(-(10**6), 10**6), (100, 4000)], np.arange(500) % 3 > 0
    alone = [[best.to_numpy().tolist() for best in lists.search(anchor, wanted, windows, 4)] for anchor in vectors[:100]]
    calls, scores = [], lists.scores
    monkeypatch.setattr(lists, "scores", lambda *given: calls.append(1) or scores(*given))
    found = lists.search_together(vectors[:100], np.tile(wanted, (100, 1)), [windows] * 100, 4)
    assert len(calls) <= 5
    together = [[found.loc[(found["asking"] == a) & (found["window"] == w), ["vec_id", "score"]].to_numpy().tolist() for w in (0, 1)] for a in range(100)]
    products = vectors[:100].astype(int) @ vectors.astype(int).T
    best = [[[i, p[i]] for i in sorted(np.flatnonzero(wanted & (p <= high)), key=lambda i: (-p[i], i))[:4]] for p in products for _, high in windows]
    assert alone == together == [best[2 * a : 2 * a + 2] for a in range(100)]


def test_rows_that_take_no_part_in_mining(spark):
    rows = [
        (10, 1, [1.0, 0.0]), (11, 1, [0.9, 0.0]), (12, 2, [0.8, 0.0]), (13, 2, [0.8, 0.0]), (13, 2, [0.8, 0.0]),
        (14, None, [0.8, 0.0]), (15, 2, None), (16, 2, [None, 1.0]), (None, 2, [0.8, 0.0]), (17, 2, [0.8]), (20, 3, [0.0, 0.0]),
    ]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(0)), F.col("vec_id") % 10 == 0)
    assert sorted((r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"]) for r in found.collect()) == [
        (10, 11, 1, 12), (10, 11, 2, 13), (10, 11, 3, 13)
    ]
