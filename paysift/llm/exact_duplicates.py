"""Exact duplicates through a minimal perfect hash over digests seen before.

The index of earlier texts is cut into shards by digest. In each shard a
minimal perfect hash gives every known digest its own slot; the slot holds the
full digest, the smallest doc_id with that text and the number of copies. A
digest that arrives later is looked up in one slot and compared byte for byte:
equal digests repeat a known text, others are new and form groups of their own.

The hash has levels of bits. A digest takes the place that its level's hash
names unless another one wants the same place; those that collide go on to the
next level. A digest's slot is the number of taken places before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.lineage import saved

SPACES = r"[\x20\x09-\x0D]+"
#: Stands for a missing id; no id is larger.
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class PerfectHash:
    """Slots 0 to n-1 for n different digests; `levels` holds each level's taken places, in order of slot."""

    sizes: tuple[int, ...]
    levels: tuple[np.ndarray, ...]

    @staticmethod
    def place(words: np.ndarray, level: int, size: int) -> np.ndarray:
        """Where a level puts digests, given as rows of four 64-bit words."""
        odd = np.uint64(0x9E3779B97F4A7C15 + 2 * level & 0xFFFFFFFFFFFFFFFF | 1)
        mixed = (words[:, level % 4] ^ words[:, (level + 1) % 4] >> np.uint64(level % 31 + 1)) * odd
        return (mixed >> np.uint64(20)) % np.uint64(size)

    @classmethod
    def build(cls, words: np.ndarray, room: float = 1.5) -> PerfectHash:
        sizes, levels = [], []
        while len(words):
            size = int(len(words) * room) + 1
            places = cls.place(words, len(sizes), size)
            _, back, wanted = np.unique(places, return_inverse=True, return_counts=True)
            alone = wanted[back] == 1
            levels.append(np.sort(places[alone]))
            sizes.append(size)
            words = words[~alone]
        return cls(tuple(sizes), tuple(levels))

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each digest; one that was not built in gets any slot, or -1."""
        found, left, before = np.full(len(words), -1), np.arange(len(words)), 0
        for level, (size, taken) in enumerate(zip(self.sizes, self.levels)):
            places = self.place(words[left], level, size)
            at = np.searchsorted(taken, places)
            hit = np.append(taken, np.uint64(size))[at] == places
            found[left[hit]] = before + at[hit]
            left, before = left[~hit], before + len(taken)
        return found


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def text_digest() -> Column:
    """SHA-256 of the column `text` with every run of ASCII white space as one space; null is empty."""
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    return F.unhex(F.sha2(normal.cast("binary"), 256))


def text_groups(known: DataFrame, arriving: DataFrame, shards: int) -> DataFrame:
    """(digest, keep_id, group_size) of all texts in two tables of (doc_id, digest).

    Both sides are first reduced to one row per digest, so that a text with
    very many copies is a single row when shards meet. Whether a text has an id
    at all is a column of its own: a column of numbers with a null would reach
    pandas as floats, which round large ids.
    """

    both = known.select("doc_id", "digest", F.lit(False).alias("late")).union(arriving.select("doc_id", "digest", F.lit(True)))
    reduced = both.groupBy("digest", "late").agg(
        F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("keep_id"), (F.count("doc_id") > 0).alias("has_id"), F.count(F.lit(1)).alias("group_size")
    )

    def look_up(shard: pd.DataFrame) -> pd.DataFrame:
        columns = ["digest", "keep_id", "has_id", "group_size"]
        index, rows = shard[~shard["late"]], shard[shard["late"]]
        if not len(index) or not len(rows):
            return shard[columns]
        words, wanted = _words(index["digest"]), _words(rows["digest"])
        perfect = PerfectHash.build(words)
        slots = perfect.slots(words)
        held = np.empty(len(slots), dtype=np.int64)  # the index row in each slot
        held[slots] = np.arange(len(slots))
        at = perfect.slots(wanted)
        row = held[np.maximum(at, 0)]
        repeat = (at >= 0) & (words[row] == wanted).all(axis=1)
        known_rows = index[columns].reset_index(drop=True)
        more = rows.loc[repeat, columns].set_index(row[repeat])
        known_rows.loc[more.index, "group_size"] += more["group_size"]
        known_rows.loc[more.index, "keep_id"] = np.minimum(known_rows.loc[more.index, "keep_id"], more["keep_id"])
        known_rows.loc[more.index, "has_id"] |= more["has_id"]
        return pd.concat([known_rows, rows.loc[~repeat, columns]])

    sharded = reduced.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    groups = sharded.groupBy("shard").applyInPandas(look_up, "digest binary, keep_id long, has_id boolean, group_size long")
    return groups.select("digest", F.when(F.col("has_id"), F.col("keep_id")).alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, shard_rows: int = 50_000) -> DataFrame:
    """(doc_id, digest, keep_id, group_size) for every row of `docs(doc_id, text)`.

    keep_id is the smallest doc_id with an equal text. The lower half of the
    range of doc_id counts as seen before, the rest as arriving. Rows without a
    doc_id arrive too; a group of only such rows has no keep_id. Repeated rows
    count as copies. Other columns are ignored.
    """
    digests = saved(docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest")))
    low, high, rows = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    earlier = F.coalesce(F.col("doc_id") <= (low or 0) + ((high or 0) - (low or 0)) // 2, F.lit(False))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(4 * tasks, rows // shard_rows)
    groups = text_groups(digests.where(earlier), digests.where(~earlier), shards)
    return digests.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
