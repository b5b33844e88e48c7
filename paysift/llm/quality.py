"""Quality scores from a generalised additive model with pairwise interactions.

Whole texts are measured by a few shares and means. Each measure is cut into
bins, and cyclic boosting with shallow trees learns one value per bin; pairs of
measures that explain what is left get a small table of their own. A text's
score is the logistic of the sum of its bins' values, so every measure's
influence can be read off its table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.sampling import labelled_documents

MEASURES = (
    "log_words", "word_length", "upper_share", "symbol_share", "digit_share",
    "distinct_words", "top_word_share", "repeated_lines", "line_length", "other_script_share",
)
_KIND = np.zeros(256, dtype=np.int64)  # 0 other, then:
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), (9, 10, 11, 12, 13, 32), range(128, 256)), 1):
    _KIND[list(_bytes)] = _kind
BREAKS = re.compile(rb"[.,;:!?]")


def measures(text: str | None) -> list[float]:
    """The MEASURES of a text; all zero when it has no words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    other, upper, lower, digits, spaces, foreign = np.bincount(_KIND, weights=counts, minlength=6)
    visible = len(data) - spaces
    used = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = other - sum(counts[c] for c in b".,'")
    return [
        float(np.log1p(len(words))), visible / len(words), upper / max(1, upper + lower), symbols / visible,
        digits / visible, len(used) / len(words) ** 0.9, max(used.values()) / len(words),
        1 - len(set(lines)) / len(lines), float(np.log1p(len(data) / len(lines))), foreign / visible,
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges per measure, a value per bin, and for some pairs a value per two coarse bins."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]
    intercept: float
    coarse: int

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, rows[:, i], side="right") for i, edge in enumerate(self.edges)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        bins = self.bins(rows)
        total = self.intercept + sum(table[bins[:, i]] for i, table in enumerate(self.tables))
        for (a, b), table in self.pairs.items():
            total = total + table[bins[:, a] // self.coarse, bins[:, b] // self.coarse]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float) -> np.ndarray:
    """Newton steps of a tree over ordered bins: each split is where it lowers the loss most."""
    step = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(gradient) < 2:
        return step
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gradient.sum() - left_g, weight.sum() - left_w
    gain = left_g**2 / (left_w + 1.0) + right_g**2 / (right_w + 1.0)
    gain[(left_w < least) | (right_w < least)] = -1
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] < 0:
        return step
    return np.concatenate([
        _leaves(gradient[:cut], weight[:cut], depth - 1, least), _leaves(gradient[cut:], weight[cut:], depth - 1, least),
    ])


def train(rows: np.ndarray, good: np.ndarray, bins: int = 32, coarse: int = 4, rounds: int = 150,
          rate: float = 0.1, interactions: int = 5, least: float = 1.0) -> AdditiveModel:
    """Boosts the measures in turn, then the pairs with the strongest joint remainder.

    With one class only, every text gets about that class's share as its score.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(0) for column in rows.T]
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(edges, np.zeros((rows.shape[1], bins)), {}, float(np.log(share / (1 - share))), coarse)
    if not 0 < good.sum() < len(good):
        return model
    at = model.bins(rows)
    total = np.full(len(rows), model.intercept)

    def remainder(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(places, good - p, size), np.bincount(places, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _leaves(*remainder(at[:, i], bins), depth=2, least=least)
            table += step
            total += step[at[:, i]]

    side = -(-bins // coarse)
    cells = {(a, b): at[:, a] // coarse * side + at[:, b] // coarse for a, b in combinations(range(rows.shape[1]), 2)}

    def strength(pair: tuple[int, int]) -> float:
        gradient, weight = remainder(cells[pair], side * side)
        return float((gradient**2 / (weight + 1.0)).sum())

    for pair in sorted(cells, key=strength, reverse=True)[:interactions]:
        model.pairs[pair] = np.zeros((side, side))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            gradient, weight = (x.reshape(side, side) for x in remainder(cells[pair], side * side))
            halves = _leaves(gradient.sum(axis=1), weight.sum(axis=1), 1, least)
            cut = int(np.argmax(halves != halves[0])) or side
            step = rate * np.concatenate([
                np.tile(_leaves(part_g.sum(axis=0), part_w.sum(axis=0), 1, least), (len(part_g), 1))
                for part_g, part_w in ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:])) if len(part_g)
            ])
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> AdditiveModel:
    """Trains on about `per_class` labelled documents of each quality, weighted back to their true shares."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([measures(text) for text in batch["text"]], columns=MEASURES, dtype=float)
            yield rows.assign(quality=batch["quality"].to_numpy(), doc_id=batch["doc_id"].to_numpy())

    sample, counts = labelled_documents(docs, labels, "quality", per_class)
    schema = ", ".join(f"{name} double" for name in MEASURES) + ", quality int, doc_id long"
    sample = sample.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int")).mapInPandas(measure, schema)
    rows = sample.toPandas().sort_values(["doc_id", "quality"], kind="stable")
    model = train(rows[list(MEASURES)].to_numpy(float), rows["quality"].to_numpy(float))
    drawn = {value: min(n, per_class) for value, n in counts.items()}
    shift = np.log(((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5)) / ((drawn.get(1, 0) + 0.5) / (drawn.get(0, 0) + 0.5)))
    return AdditiveModel(model.edges, model.tables, model.pairs, model.intercept + float(shift), model.coarse)


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """`docs(text)` with a column `quality_score` from 0 to 1; null texts count as empty."""

    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([measures(text) for text in texts], dtype=float).reshape(-1, len(MEASURES))
            yield pd.Series(model.scores(rows))

    return docs.withColumn("quality_score", apply("text"))
