"""Hard negatives for training embeddings, found with Fagin's threshold algorithm.

For an anchor, rows of its own label with the highest inner products are its
positives. Rows of other labels that score a little below a positive are hard
negatives: a model finds them hard to tell apart. Each positive opens a window
of scores, and the best rows inside it are wanted.

The rows are dealt into blocks, and each block keeps one list per dimension,
sorted by component. A search reads all lists from the end that suits the sign
of the anchor's component. Rows that turn up are scored exactly. No unread row
can score more than the sum over the components last read (the threshold), so
the search ends once that sum falls strictly below the last score wanted in
every window. The best rows of all blocks together are the answer.

Anchors are searched for in groups that read the lists together, so that one
matrix product scores the rows that turn up for the whole group. In vectors of
many independent components the threshold falls late and nearly all pairs of an
anchor and a row are scored. Memory stays bounded by the size of the blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.lineage import saved
from paysift.llm.near_vectors import is_finite

#: Rows per block, anchors that meet a block in one task, and anchors that are searched for together.
BLOCK_ROWS, BLOCK_ANCHORS, TOGETHER = 8192, 4096, 128

#: Scores are whole numbers of 64 bits; those that would lie further from 0 count as this far from it.
FURTHEST = 2**63 - 1


class SortedLists:
    """Vectors of whole numbers with one list per dimension, sorted by component."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.keys, self.ids, self.labels = (rows[name].to_numpy() for name in ("row", "vec_id", "label"))
        self.vectors = np.stack(rows["vector"].to_list())  # whole numbers, held exactly
        self.largest = np.abs(self.vectors).max(axis=1, initial=0)
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.places = np.empty_like(self.order)  # of each row in each list
        np.put_along_axis(self.places, self.order, np.arange(len(rows))[:, None], axis=0)

    def scores(self, rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products of each anchor with `rows`."""
        most = self.largest[rows].max(initial=0) * np.abs(anchors).max(initial=0) * anchors.shape[1]
        if most < 2**53:
            return (anchors @ self.vectors[rows].T).astype(np.int64)
        return np.stack([self.large_scores(rows, anchor) for anchor in anchors])

    def large_scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products of one anchor with `rows`, of which some may be too large for doubles."""
        vectors, most = self.vectors[rows], self.largest[rows] * np.abs(anchor).max(initial=0) * len(anchor)
        small, large = most < 2**53, most >= 2**62  # sums of doubles are exact below 2^53
        if small.all():
            return (vectors @ anchor).astype(np.int64)
        found, between = np.empty(len(rows), np.int64), ~small & ~large
        found[small] = vectors[small] @ anchor
        found[between] = vectors[between].astype(np.int64) @ anchor.astype(np.int64)
        whole = [int(x) for x in anchor]
        found[large] = [max(-FURTHEST, min(FURTHEST, sum(int(x) * y for x, y in zip(row, whole)))) for row in vectors[large]]
        return found

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], most: int) -> list[pd.DataFrame]:
        """(vec_id, score) of the `most` best rows with a score in each window (low, high); ties by smaller id.

        Rows that are not marked in `wanted` are passed over.
        """
        found = self.search_together(anchor[None], wanted[None], [windows], most)
        return [found.loc[found["window"] == number, ["vec_id", "score"]] for number in range(len(windows))]

    def search_together(self, anchors: np.ndarray, wanted: np.ndarray, windows: list[list[tuple[int, int]]], most: int) -> pd.DataFrame:
        """(asking, window, vec_id, score): what `search` finds for each of `anchors`, with its place among them.

        `wanted` has a row and `windows` a list for each anchor.
        """
        size, lists = len(self.ids), np.arange(anchors.shape[1])
        # Sorted access: each list is read from the end with the largest products, or from both if the anchors' signs differ.
        falling, rising = (anchors > 0).any(axis=0), (anchors <= 0).any(axis=0)
        turn = np.minimum((size - 1 - self.places[:, falling]).min(axis=1, initial=size), self.places[:, rising].min(axis=1, initial=size))
        rows = np.argsort(turn, kind="stable")  # as they turn up
        turn, ids, wanted = turn[rows], self.ids[rows], wanted[:, rows]
        scores, found = np.empty((len(anchors), size), np.int64), [[] for _ in anchors]
        lows = np.array([max(low for low, _ in each) for each in windows])
        asking, read, end = np.arange(len(anchors)), 0, min(16, size)
        while True:
            # Random access: the exact scores of the rows that are new.
            before, read = read, int(np.searchsorted(turn, end))
            scores[asking, before:read] = self.scores(rows[before:read], anchors[asking])
            last = np.where(anchors[asking] > 0, self.vectors[self.order[size - end], lists], self.vectors[self.order[end - 1], lists])
            products = last * anchors[asking]
            threshold = products.sum(axis=1) + np.abs(products).sum(axis=1) * len(lists) * 2.0**-52  # never too low by rounding
            if read == size:
                threshold[:] = -np.inf  # no row is left
            # The last score wanted is no higher than the best one read or the window's low end.
            near = threshold < np.maximum(scores[asking, :read].max(axis=1), lows[asking])
            settled = np.full(len(asking), read == size)
            for place in np.flatnonzero(near | settled):
                one = asking[place]
                found[one], least = _best_in_windows(ids[:read], scores[one, :read], wanted[one, :read], windows[one], most)
                settled[place] |= threshold[place] < least
            asking = asking[~settled]
            if not len(asking):
                break
            end = min(3 * end, size)
        parts = [(one, number, *best) for one, each in enumerate(found) for number, best in enumerate(each)]
        counts = [len(part[2]) for part in parts]
        return pd.DataFrame({
            "asking": np.repeat([part[0] for part in parts], counts), "window": np.repeat([part[1] for part in parts], counts),
            "vec_id": np.concatenate([part[2] for part in parts]), "score": np.concatenate([part[3] for part in parts]),
        })


def _best_in_windows(
    ids: np.ndarray, scores: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], most: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """(ids, scores) of the `most` best wanted rows in each window, and the score that others must reach to change any."""
    lowest = min((low for low, high in windows if low <= high), default=np.inf)
    inside = np.flatnonzero(wanted & (scores >= lowest))
    best = inside[np.lexsort((ids[inside], -scores[inside]))]
    ids, scores = ids[best], scores[best]
    found, least = [], np.inf
    for low, high in windows:
        first, last = np.searchsorted(-scores, -high, "left"), np.searchsorted(-scores, -low, "right")
        chosen = slice(first, max(first, min(last, first + most)))
        found.append((ids[chosen], scores[chosen]))
        if low <= high:
            least = min(least, scores[first + most - 1] if last - first >= most else low)
    return found, least


def best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor, window, place, vec_id, score): the `most` best of `rows` in each window of each anchor.

    Both tables have (row, vec_id, label, vector); `anchors` also has `windows`,
    an array of (low, high). Each block of anchors meets each block of rows in a
    task of its own, which returns `most` rows per window at the most.
    """
    row_blocks, anchor_blocks = (max(1, -(-table.count() // size)) for table, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    # Both tables need keys of one type: equal numbers of other types are sent to other tasks.
    dealt = {name: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int") for name, blocks in (("rows", row_blocks), ("anchors", anchor_blocks))}

    def search(lists: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        by_length = {length: SortedLists(alike) for length, alike in lists.groupby(lists["vector"].map(len))}
        for length, alike in asking.groupby(asking["vector"].map(len)):
            block = by_length.get(length)
            for start in range(0, len(alike) if block else 0, TOGETHER):
                some = alike.iloc[start : start + TOGETHER]
                keys, labels = some["row"].to_numpy(), some["label"].to_numpy()[:, None]
                wanted = (block.labels == labels) & (block.keys != keys[:, None]) if same_label else block.labels != labels
                windows = [[(window["low"], window["high"]) for window in each] for each in some["windows"]]
                best = block.search_together(np.stack(some["vector"].to_list()), wanted, windows, most)
                found.append(best.assign(anchor=keys[best["asking"]]).drop(columns="asking"))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "window", "vec_id", "score"])

    left = rows.select("*", dealt["rows"].alias("block"), F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("asked"))
    anchors = anchors.toDF(*anchors.columns)  # columns of its own, as both tables may come from one
    right = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("block"), dealt["anchors"].alias("asked"))
    found = left.groupBy("block", "asked").cogroup(right.groupBy("block", "asked")).applyInPandas(
        search, "anchor long, window int, vec_id long, score long"
    )
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from `rows(vec_id, label, embedding)`.

    Components are rounded down to whole steps of 1 / `scale`, and scores are
    exact inner products of these whole numbers, of 64 bits. The `positives` best other rows of an
    anchor's label are its positives. For each of them, the `negatives` best rows
    of other labels that score within `percent` of the positive are returned.
    Rows without an id or label, and those whose vector is null, empty or has a
    component that is null or, in these steps, not finite, take no part. Vectors of different lengths
    never meet. Repeated rows count as rows of their own; other columns are ignored.
    """
    def whole_steps(x: Column) -> Column:
        steps = x.cast("double") * scale
        return F.when(F.abs(steps) < 2.0**53, F.floor(steps).cast("double")).otherwise(steps)  # larger doubles have no fraction

    stepped = rows.select("vec_id", "label", F.transform("embedding", whole_steps).alias("vector"), is_anchor.alias("is_anchor"))
    usable = stepped.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("vector"))
    numbered = saved(usable.select(F.monotonically_increasing_id().alias("row"), "*"))
    anchors, rows = numbered.where("is_anchor").drop("is_anchor"), numbered.drop("is_anchor")

    everything = F.array(F.struct(F.lit(-FURTHEST).alias("low"), F.lit(FURTHEST).alias("high")))
    alike = saved(best_rows(rows, anchors.withColumn("windows", everything), True, positives))
    shares = [F.col("score").cast("decimal(20,0)") * share / 100 for share in percent]
    low, high = F.ceil(shares[0]).cast("long"), F.floor(shares[1]).cast("long")
    # One window per positive, in their order; at most `positives` for each anchor.
    windows = alike.groupBy(F.col("anchor").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("windows")
    )
    unlike = best_rows(rows, anchors.join(windows, "row"), False, negatives)
    pairs = alike.select("anchor", (F.col("place") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        unlike.join(pairs, ["anchor", "window"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
        .select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
    )
