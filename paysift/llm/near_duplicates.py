"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

Each document gets a fingerprint whose bits are majority votes of its word
shingles' hashes. Fingerprints within `max_bits` differing bits are linked, and
documents linked directly or through others form one group.

Links are found without comparing all pairs. A fingerprint is cut into two
23-bit segments and an 18-bit tail. The binary Golay code puts every 23-bit
word within three bits of exactly one codeword, so decoding a segment and its
one-bit neighbours gives up to six codeword indices, and segments that differ
in at most two bits share one of them. With at most four differing bits in all,
the pigeonhole principle leaves only these cases, each with its own kind of key:

* a segment is equal: the segment itself;
* the tail is equal: the tail with codewords of the segment that has at most two errors;
* segments and tail all differ: the first segment has at most two errors and the
  other 41 bits at most three, so two of their five blocks are equal: the first
  segment's codewords with each pair of blocks.

Fingerprints that share a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import connected_components
from paysift.llm.lineage import saved

#: Generator x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the (23, 12) Golay code.
GENERATOR = 0b101011100011
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, as an unsigned number.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle hashes them all at once; without words the
    fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    count = len(words) - span + 1
    votes, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, count, 1 << 16):  # very long texts in bounded pieces
        pairs = zip(starts[at : min(at + (1 << 16), count)].tolist(), ends[at + span - 1 :].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in pairs], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


class GolayDecoder:
    """Finds the codeword within three bits of any 23-bit word."""

    def __init__(self) -> None:
        single = []
        for bit in range(23):
            rest = 1 << bit
            for high in range(22, 10, -1):
                if rest >> high & 1:
                    rest ^= GENERATOR << (high - 11)
            single.append(rest)
        self._remainder = np.zeros(1 << 12, dtype=np.uint32)  # of the upper 12 bits
        for bit in range(12):
            self._remainder[1 << bit : 2 << bit] = self._remainder[: 1 << bit] ^ np.uint32(single[11 + bit])
        self._errors = np.zeros(1 << 11, dtype=np.uint32)
        for weight in (1, 2, 3):
            for bits in combinations(range(23), weight):
                syndrome = 0
                for bit in bits:
                    syndrome ^= single[bit]
                self._errors[syndrome] = sum(1 << bit for bit in bits)

    def index(self, words: np.ndarray) -> np.ndarray:
        """The 12-bit index of the codeword nearest to each word."""
        syndrome = self._remainder[words >> 11] ^ (words & 0x7FF)
        return (words ^ self._errors[syndrome]) >> 11

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, index) for the codewords of each word and its 23 one-bit neighbours, each once."""
        flips = np.concatenate(([0], 1 << np.arange(23))).astype(np.uint32)
        found = np.sort(self.index(words[:, None] ^ flips[None, :]), axis=1)
        fresh = np.ones(found.shape, dtype=bool)
        fresh[:, 1:] = found[:, 1:] != found[:, :-1]
        rows, _ = np.nonzero(fresh)
        return rows, found[fresh]


#: Low bit and width of the five blocks that follow the first segment.
BLOCKS = ((23, 9), (32, 8), (40, 8), (48, 8), (56, 8))


def link_keys(prints: np.ndarray, decoder: GolayDecoder) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): any two fingerprints with at most four differing bits share a key."""
    first = (prints & np.uint64(0x7FFFFF)).astype(np.uint32)
    second = (prints >> np.uint64(23) & np.uint64(0x7FFFFF)).astype(np.uint32)
    tail = prints >> np.uint64(46)
    everyone = np.arange(len(prints))
    parts = [(everyone, first), (everyone, second)]
    rows, codes = decoder.near(first)
    others, other_codes = decoder.near(second)
    parts += [(rows, tail[rows] << np.uint64(12) | codes), (others, tail[others] << np.uint64(12) | other_codes)]
    blocks = [prints >> np.uint64(low) & np.uint64((1 << width) - 1) for low, width in BLOCKS]
    for one, two in combinations(blocks, 2):
        parts.append((rows, (one << np.uint64(8) | two)[rows] << np.uint64(12) | codes))
    keys = [values.astype(np.uint64) | np.uint64(kind << 40) for kind, (_, values) in enumerate(parts)]
    return np.concatenate([r for r, _ in parts]), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each group of near fingerprints, one fewer than the group has members."""
    left = prints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            size = max(1, (1 << 21) // len(left))
            block, reached = reached[:size], reached[size:]
            near = np.bitwise_count(left[:, None] ^ block[None, :]) <= max_bits
            hit = near.any(axis=1)
            yield left[hit], block[near[hit].argmax(axis=1)]
            reached, left = np.concatenate([reached, left[hit]]), left[~hit]


def links_in_order(keys: np.ndarray, prints: np.ndarray, max_bits: int, small: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys; the rows are in order of key."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(keys)])))
    found = [(prints[:0], prints[:0])]
    in_small = np.repeat(sizes <= small, sizes)
    for step in range(1, small):  # all pairs of the small groups at once
        alike = (keys[step:] == keys[:-step]) & in_small[step:]
        a, b = prints[step:][alike], prints[:-step][alike]
        near = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[near], b[near]))
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        found.extend(spanning_links(prints[start : start + size], max_bits))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, simhash, text_hash) of every document; the 64 bits are held in a signed long.

    Only texts go through pandas, which would round large ids next to a null.
    """

    @F.pandas_udf("long")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("long"), sign("text").alias("simhash"), F.xxhash64("text").alias("text_hash"))


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) pairs of the column `simhash` that join all fingerprints within `max_bits` of each other."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints with at most 4 differing bits")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = GolayDecoder()
        for batch in batches:
            prints = batch["simhash"].to_numpy(np.int64)
            for at in range(0, len(prints), 2000):
                part = prints[at : at + 2000]
                rows, keys = link_keys(part.view(np.uint64), decoder)
                yield pd.DataFrame({"key": keys.view(np.int64), "simhash": part[rows]})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy(np.int64)])
            prints = np.concatenate([prints, batch["simhash"].to_numpy(np.int64).view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            yield link_frame(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield link_frame(keys, prints)

    def link_frame(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        a, b = links_in_order(keys, prints, max_bits) if len(keys) else (prints, prints)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    keyed = distinct.select("simhash").mapInPandas(spread, "key long, simhash long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(verify, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, simhash, component_id, text_hash) for every row of `docs(doc_id, text)`.

    component_id is the smallest doc_id that links reach; text_hash, the XXH64
    of the text in Spark, tells rows apart whose doc_id repeats. Null texts are empty,
    and all texts without words link with each other. Repeated rows come back
    as often as they occur; other columns are ignored.
    """
    signed = saved(fingerprints(docs, shingle_words))
    distinct = saved(signed.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(distinct, max_bits).distinct()).withColumnRenamed("id", "simhash")
    least = distinct.join(groups, "simhash").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = distinct.join(groups.join(least, "component"), "simhash", "left").select(
        "simhash", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return signed.join(named, "simhash").select("doc_id", "simhash", "component_id", "text_hash")
