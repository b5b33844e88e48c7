"""Finds benchmark passages inside documents.

A document overlaps a benchmark item where it repeats a window of consecutive
item words. The search is a prefix-filtered join: for a window to occur, its
rarest word must, so each window is looked up by that word alone. Word counts
over all documents say which word is rarest. A match must leave room for the
window before and after it in the document, and is then verified word by word
in both directions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keeps digits, lower-cased ASCII letters and non-ASCII bytes; everything else ends a word.
_KEEP = bytes(
    c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
OVERLAP = "n_words long, n_hit long, spans array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_KEEP).split()


@dataclass(frozen=True)
class WindowIndex:
    """Benchmark items, and for each anchor word the item positions where a window has it as its rarest."""

    names: list[str]
    items: list[list[bytes]]
    anchors: dict[bytes, list[tuple[int, int]]]
    window: int

    @classmethod
    def build(cls, names: list[str], items: list[list[bytes]], counts: dict[bytes, int], window: int) -> WindowIndex:
        anchors = defaultdict(set)
        for number, words in enumerate(items):
            span = min(window, len(words))
            for start in range(len(words) - span + 1 if words else 0):
                at = min(range(start, start + span), key=lambda i: (counts.get(words[i], 0), words[i], i))
                anchors[words[at]].add((number, at))
        return cls(names, items, {word: sorted(places) for word, places in anchors.items()}, window)

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of `words` that repeat a window, and the names of the items they come from."""
        spans, found, checked = [], set(), {}
        for at, word in enumerate(words):
            for number, place in self.anchors.get(word, ()):
                item, shift = self.items[number], at - place
                span = min(self.window, len(item))
                room = min(len(words), len(item) + shift) - max(0, shift)
                if room < span or checked.get((number, shift), -1) > at:
                    continue
                low, high = at, at + 1
                while low > max(0, shift) and words[low - 1] == item[low - 1 - shift]:
                    low -= 1
                while high < min(len(words), len(item) + shift) and words[high] == item[high - shift]:
                    high += 1
                checked[number, shift] = high
                if high - low >= span:
                    spans.append((low, high))
                    found.add(self.names[number])
        return spans, found


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching ranges joined, as start, end, start, end, ..."""
    flat: list[int] = []
    for low, high in sorted(spans):
        if flat and low <= flat[-1]:
            flat[-1] = max(flat[-1], high)
        else:
            flat += [low, high]
    return flat


def word_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often all documents use each word of a bounded vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(filter(vocabulary.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    counted = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counted.collect()}


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 1_000_000) -> DataFrame:
    """`docs` with a struct column `overlap`: n_words, n_hit, spans and items.

    `items(item_id, text)` are searched in blocks of about `block_words` words,
    which bounds what a task holds; each block is searched in all documents. An
    item shorter than the window counts as a window of its own; an item without
    words or id never matches. Null texts have no words. Rows of `docs` keep
    their other columns; an existing `overlap` is replaced.
    """
    named = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    letters = named.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(letters / 6 / block_words))
    found = docs.withColumn("overlap", F.lit(None).cast(f"struct<{OVERLAP.replace(' ', ':').replace(',:', ',')}>"))
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        texts = [words_of(row["text"]) for row in rows]
        counts = word_counts(docs, frozenset(word for words in texts for word in words)) if rows else {}
        index = WindowIndex.build([row["item_id"] for row in rows], texts, counts, window)
        found = found.withColumn("overlap", _searcher(index)("text", "overlap.spans", "overlap.items"))
    return found


def _searcher(index: WindowIndex):
    @F.pandas_udf(OVERLAP)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, earlier, known in batches:
            rows = []
            for text, old, names in zip(texts, earlier, known):
                words = words_of(text)
                spans, items = index.overlaps(words)
                if old is not None:
                    spans += zip(old[::2], old[1::2])
                    items.update(names)
                flat = merged(spans)
                rows.append((len(words), sum(flat[1::2]) - sum(flat[::2]), np.array(flat, dtype=np.int32), sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return search


def is_contaminated(share: int = 20):
    """True where benchmark windows cover at least one `share`-th of a document's words."""
    return (F.col("overlap.n_hit") > 0) & (share * F.col("overlap.n_hit") >= F.col("overlap.n_words"))
