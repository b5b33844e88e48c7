"""Toxicity scores by compression distance.

Two zstandard dictionaries are built from labelled text: one holds the words
of ordinary text, the other holds the same words plus those that toxic text
uses far more often. A window of text that compresses shorter with the toxic
dictionary than with the ordinary one contains something close to toxic
wording, inflected forms included. How many bytes a window must gain to count,
and for how much, is calibrated on labelled text; a document's score is the
calibrated probability given the gains of all its windows.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.sampling import labelled_texts

#: Runs of ASCII letters and non-ASCII characters, in UTF-8.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Gains of this many bytes or more are counted together.
TOP_GAIN = 12
#: Stems of toxic words have this many bytes or more.
SHORTEST_STEM = 4
#: A form of a toxic stem needs this many uses to stand in the dictionary itself; rarer ones blur the calibration.
FREQUENT_FORM = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, window layout, and the calibrated weight of each gain in bytes."""

    ordinary: bytes
    toxic: bytes
    window: int
    overlap: int
    weights: tuple[float, ...]
    slope: float
    intercept: float

    def counter(self) -> GainCounter:
        return GainCounter(self.ordinary, self.toxic, self.window, self.overlap)

    def scores(self, texts: Iterable[str | None], gains: GainCounter | None = None) -> Iterator[float]:
        """Probability of toxicity for each text; None counts as the empty text."""
        gains = gains or self.counter()
        weights = np.array(self.weights)
        for text in texts:
            evidence = _bounded(gains(text or "") @ weights)
            yield _logistic(self.slope * evidence + self.intercept)


class GainCounter:
    """Counts a text's windows by the bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes, window: int, overlap: int):
        params = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, search_log=5, min_match=4,
            strategy=zstandard.STRATEGY_LAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self._compress = []
        for content in (ordinary, toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=params)
            self._compress.append(zstandard.ZstdCompressor(dict_data=words, compression_params=params).compress)
        self._window, self._step = window, window - overlap

    def __call__(self, text: str) -> np.ndarray:
        data = b" " + text.encode("utf-8", "replace").lower() + b" "
        ordinary, toxic = self._compress
        counts = [0] * (TOP_GAIN + 1)
        for start in range(0, max(1, len(data) - self._window + self._step), self._step):
            part = data[start : start + self._window]
            saved = min(len(ordinary(part)), len(part) + 1) - len(toxic(part))  # raw blocks jump past that length
            counts[min(max(saved, 0), TOP_GAIN)] += 1
        return np.array(counts, dtype=float)


def _bounded(evidence):
    """Keeps a few mislabelled long texts from ruling the calibration."""
    return np.clip(evidence, -4, 12)


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def class_words(texts: list[str], toxic: list[bool], ratio: float, support: float, common: int) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary: shared words, then those of the class.

    Toxic words are given by their stems, so that forms never seen in training match too, and by their
    frequent forms, which save more bytes. A word counts once for each different word before it, so that
    one passage copied into many documents weighs no more than a single use.
    """
    before: tuple[dict, dict] = defaultdict(set), defaultdict(set)
    for text, label in zip(texts, toxic, strict=True):
        words = WORD.findall(text.encode("utf-8", "replace").lower())
        for previous, word in zip([b"", *words], words):
            before[label][word].add(previous)
    uses = [Counter({w: len(p) for w, p in side.items()}) for side in before]
    total = [max(1, sum(side.values())) for side in uses]
    typical = tuple(typical_stems(uses, total, ratio, max(6, support * sum(toxic))))
    usual = [w for w, _ in sorted(uses[0].items(), key=lambda x: (-x[1], x[0])) if not (w + b" ").startswith(typical)]
    frequent = max(FREQUENT_FORM, support * sum(toxic))
    forms = sorted((n, w) for w, n in uses[1].items() if n >= frequent and (w + b" ").startswith(typical))
    own = b" ".join([*(w for _, w in forms if w + b" " not in typical), *(stem.strip() for stem in typical)])
    # Other ordinary words, equally long together, so that match distances agree.
    tail = b" ".join(reversed(usual[common:]))[-len(own) :].rjust(len(own)) if own else b""
    shared = b" ".join(reversed(usual[:common])) + b" "
    return shared + tail + b" ", shared + own + b" "


def typical_stems(uses: list[Counter], total: list[int], ratio: float, least: float) -> list[bytes]:
    """Beginnings of words that toxic text uses at least `ratio` times as often as ordinary text, the most used last.

    The shortest such beginning stands for all its words, and grows as long as nearly all of them share the
    next letter; a whole word ends in a space.
    """
    stems = []
    for side in uses:
        counts: Counter = Counter()
        for word, n in side.items():
            for end in range(SHORTEST_STEM, len(word) + 2):
                counts[(word + b" ")[:end]] += n
        stems.append(counts)
    chosen: dict[bytes, int] = {}
    for stem, n in sorted(stems[1].items(), key=lambda x: (len(x[0]), x[0])):
        if any(stem[:end] in chosen for end in range(SHORTEST_STEM, len(stem))):
            if n >= 0.9 * chosen.get(stem[:-1], math.inf):
                del chosen[stem[:-1]]
                chosen[stem] = n
        elif n >= least and n / total[1] >= ratio * (stems[0][stem] + 0.5) / total[0]:
            chosen[stem] = n
    return sorted(chosen, key=lambda stem: (chosen[stem], stem))


def train(texts: list[str], toxic: list[bool], window: int = 64, overlap: int = 16,
          ratio: float = 20.0, support: float = 0.025, common: int = 2500) -> ToxicityModel:
    """Builds the dictionaries from one half of the texts and calibrates gains on the other, then on both.

    Without any toxic (or any ordinary) text the model gives every text the same score.
    """
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    prior = math.log(share / (1 - share))
    if not 0 < sum(toxic) < len(toxic):
        return ToxicityModel(b"a", b"a", window, overlap, (0.0,) * (TOP_GAIN + 1), 1.0, prior)
    counts = np.zeros((len(texts), TOP_GAIN + 1))
    for fold in (0, 1):  # gains of texts that the dictionaries have not seen
        rows = [i for i in range(len(texts)) if i % 2 != fold]
        seen = class_words([texts[i] for i in rows], [toxic[i] for i in rows], ratio, support, common)
        gains = GainCounter(*seen, window, overlap)
        for i in range(fold, len(texts), 2):
            counts[i] = gains(texts[i])
    label = np.array(toxic, dtype=bool)
    rates = []
    for side in (counts[~label], counts[label]):
        share_of = side / np.maximum(side.sum(axis=1, keepdims=True), 1)  # each text weighs the same
        rates.append((share_of.sum(axis=0) + 0.01) / (len(side) + 0.01 * (TOP_GAIN + 1)))
    weights = np.maximum.accumulate(np.log(rates[1] / rates[0]))
    slope, intercept = _fit_logistic(_bounded(counts @ weights), label, prior)
    return ToxicityModel(*class_words(texts, toxic, ratio, support, common), window, overlap, tuple(weights), slope, intercept)


def _fit_logistic(x: np.ndarray, label: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope (not negative) and intercept by Newton steps with a small ridge."""
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.array([0.0, prior])

    def loss(b: np.ndarray) -> float:
        z = features @ b
        return float(np.logaddexp(0, z).sum() - z[label].sum() + 5e-3 * (b**2).sum())

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (label - p) - 1e-2 * beta
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        step, before = np.linalg.solve(hessian, gradient), loss(beta)
        while loss(beta + step) > before and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Trains on about `per_class` labelled documents of each class; scores keep the classes' true shares."""
    rows, counts = labelled_texts(docs, labels, "toxic", per_class)
    model = train(rows["text"].tolist(), (rows["toxic"] == 1).tolist())
    drawn = {value: min(n, per_class) for value, n in counts.items()}
    odds = [(part.get(1, 0) + 0.5) / (part.get(0, 0) + 0.5) for part in (counts, drawn)]
    return replace(model, intercept=model.intercept + math.log(odds[0] / odds[1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs(text)` with a column `toxicity` from 0 to 1; null texts count as empty."""

    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = model.counter()
        for texts in batches:
            yield pd.Series(list(model.scores(texts, gains)), dtype=float)

    return docs.withColumn("toxicity", apply("text"))
