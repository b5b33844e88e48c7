"""Near-duplicate embeddings by random-hyperplane hashing, exact checks and connected components.

A random hyperplane puts two vectors on different sides with a chance of their
angle over pi. A table of `bits` hyperplanes therefore gives two near vectors
the same key fairly often, and enough tables make it practically certain. The
tables only have to find links that connect each group of near vectors. Within
the groups found, all pairs are compared exactly to count links.

Equal vectors are compared once, whatever their number. Large buckets and large
groups are cut into blocks, and each pair of blocks is a task of its own, so no
task holds more than two blocks and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import connected_components
from paysift.llm.lineage import saved

#: Most vectors of a bucket or group that one block holds.
BLOCK = 2048


def table_layout(count: int, cosine: float, miss: float) -> tuple[int, int]:
    """(bits, tables) for `count` vectors: about 256 unrelated ones share a bucket, and two vectors
    at exactly `cosine` have no bucket in common with a chance of at most `miss`."""
    bits = min(32, max(4, int(np.ceil(np.log2(max(count, 1) / 256)))))
    same = (1 - np.arccos(cosine) / np.pi) ** bits
    return bits, 1 if same == 1 else int(np.ceil(np.log(miss) / np.log1p(-same)))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length 1."""
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One key per row and table: the sides of the table's hyperplanes on which the row lies."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    sides = (unit_rows(vectors) @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64)) | np.arange(tables, dtype=np.int64) << 32


def is_finite(vector: str) -> Column:
    """Whether a vector has components, none of them null or non-finite; false for null."""
    every = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(every & (F.size(vector) > 0), F.lit(False))


def has_direction(vector: str) -> Column:
    """Whether a vector is finite and not all zero."""
    return is_finite(vector) & F.exists(vector, lambda x: x != 0)


def in_blocks(members: DataFrame, group: str, vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """`members(group, node)` with their vectors, once for each pair of blocks that the member has a part in.

    Groups of one are left out. `pair` names the two blocks, and `side` says in which of them the member is.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("node", group), parts).cast("int")
    placed = members.join(sizes, group).select(group, "node", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    pair = F.struct(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return placed.select("node", pair.alias("pair"), (F.col("own") > F.col("other")).cast("int").alias("side")).join(vectors, "node")


def per_pair(blocks: DataFrame, compare: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Applies `compare` to each pair of blocks with its unit vectors; vectors of other lengths are never near."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, alike in group.groupby(group["vector"].map(len)):
            found.append(compare(alike, unit_rows(np.stack(alike["vector"].to_list()))))
        return pd.concat(found)

    return blocks.groupBy("pair").applyInPandas(run, schema)


def spanning_links(nodes: np.ndarray, units: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each group of near vectors, one fewer than the group has members."""
    left = np.flatnonzero(np.concatenate([
        (units[at : at + 512] @ units.T >= cosine).sum(axis=1) > 1 for at in range(0, len(units), 512)
    ]))  # most vectors of a bucket are near none but themselves
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            some, reached = reached[:512], reached[512:]
            near = units[left] @ units[some].T >= cosine
            hit = near.any(axis=1)
            yield nodes[left[hit]], nodes[some[near[hit].argmax(axis=1)]]
            reached, left = np.concatenate([reached, left[hit]]), left[~hit]


def near_vector_groups(rows: DataFrame, cosine: float = 0.95, miss: float = 1e-6, seed: int = 1) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of `rows(vec_id, embedding)`.

    n_links counts the other rows whose vectors have a cosine of at least
    `cosine` with this one, equal vectors included, and component_id is the
    smallest vec_id that links reach. A pair may be missed with a chance of
    `miss` if nothing else connects it. Vectors that are null or zero, or have
    null or non-finite components, link with nothing. Repeated rows count as
    rows of their own; other columns are ignored.
    """
    text = F.concat_ws("-", F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.lit(seed), "embedding")))
    named = saved(rows.select("vec_id", "embedding", F.when(has_direction("embedding"), text).alias("node")))
    nodes = saved(
        named.where("node IS NOT NULL").groupBy("node")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("vector"))
    )
    bits, tables = table_layout(nodes.count(), cosine, miss)

    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(vectors), dtype=object)
        for length, alike in vectors.groupby(vectors.map(len)):
            for at in range(0, len(alike), 1024):
                some = alike.iloc[at : at + 1024]
                found[some.index] = list(bucket_keys(np.stack(some.to_list()), bits, tables, seed + length))
        return found

    def links(group: pd.DataFrame, units: np.ndarray) -> pd.DataFrame:
        ids = group["node"].to_numpy()
        pairs = [pd.DataFrame({"a": a, "b": b}) for a, b in spanning_links(ids, units, cosine)]
        return pd.concat(pairs) if pairs else pd.DataFrame({"a": [], "b": []}, dtype=object)

    def counts(group: pd.DataFrame, units: np.ndarray) -> pd.DataFrame:
        side, copies, near = group["side"].to_numpy(), group["copies"].to_numpy(), np.zeros(len(group), np.int64)
        low, high = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if group["pair"].iloc[0]["low"] == group["pair"].iloc[0]["high"]:
            high = low
        for at in range(0, len(low), 512):
            some = low[at : at + 512]
            linked = units[some] @ units[high].T >= cosine
            if high is low:
                linked[np.arange(len(some)), np.arange(at, at + len(some))] = False
                near[some] += linked @ copies[high]
            else:
                near[some] += linked @ copies[high]
                near[high] += copies[some] @ linked
        return pd.DataFrame({"node": group["node"], "near": near})

    vectors = nodes.select("node", "copies", "vector")
    keyed = saved(nodes.select("node", F.explode(keys("vector")).alias("key")))
    edges = per_pair(in_blocks(keyed, "key", vectors), links, "a string, b string").distinct()
    groups = saved(connected_components(edges).withColumnsRenamed({"id": "node"}))
    near = per_pair(in_blocks(groups, "component", vectors), counts, "node string, near long").groupBy("node").agg(F.sum("near").alias("near"))
    first = nodes.join(groups, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = nodes.select("node", "copies", "first_id").join(groups.join(first, "component").join(near, "node"), "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return named.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
