"""Language identification with string kernels.

The kernel of two texts counts the different character n-grams of one to three
letters that both contain (a blended spectrum of presences), over the root of
the product of their own counts. Ridge regression in that kernel, one language
against the rest, is fitted on labelled texts through a Nystroem approximation
with a few landmark texts. As the kernel is a product of presence vectors, the
landmarks fold into one weight per n-gram and language, and a batch of texts
is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.sampling import labelled_documents

#: Presence vectors have this many places, shared by n-grams with equal hashes.
PLACES = 1 << 15
LONGEST = 3
UNDETERMINED = "und"


def lettered(text: str | None) -> bool:
    """Whether a text has a letter; numerals such as ² and ½ are none."""
    return bool(text) and any(map(str.isalpha, text))


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams occur in the lower-cased text; every run of other than letters counts as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    seen = np.zeros(PLACES, dtype=bool)
    for start in range(0, len(codes), 1 << 20):  # very long texts in pieces that overlap
        piece = codes[start : start + (1 << 20) + LONGEST - 1].astype(np.uint64)
        letters = (piece >= 0xAA) | ((piece >= 97) & (piece <= 122))
        piece = np.where(letters, piece, np.uint64(32))
        piece = piece[np.concatenate(([True], letters[1:] | letters[:-1]))]
        mixed = np.zeros(len(piece), dtype=np.uint64)
        for length in range(1, LONGEST + 1):
            if len(piece) < length:
                break
            mixed = (mixed[: len(piece) - length + 1] + piece[length - 1 :] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            seen[mixed >> np.uint64(49)] = True
    return seen


@dataclass(frozen=True)
class LanguageModel:
    """One weight per n-gram place and language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score from 0 to 1 of each text; `und` and 0 for texts without a letter."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if lettered(text)] if self.languages else []
        for at in range(0, len(known), 256):
            rows = known[at : at + 256]
            seen = np.stack([presence(texts[i]) for i in rows]).astype(np.float32)
            values = np.clip(seen @ self.weights / np.sqrt(seen.sum(axis=1, keepdims=True)), 1e-6, None)
            best = values.argmax(axis=1)
            scores[rows] = values.max(axis=1) / values.sum(axis=1)
            for i, language in zip(rows, best):
                names[i] = self.languages[language]
        return names, scores


def _unit(packed: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, from packed bits."""
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def train(packed: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Fits the regression on packed presence vectors; every k-th text is a landmark.

    Vectors are unpacked a few at a time. Without texts the model knows no language.
    """
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((PLACES, 0), dtype=np.float32))
    order = np.argsort(np.array(languages), kind="stable")  # so that each language has its share of landmarks
    chosen = _unit(packed[order[:: max(1, len(packed) // landmarks)]])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    kernel = np.concatenate([_unit(packed[at : at + 128]) @ chosen.T for at in range(0, len(packed), 128)])
    features = kernel @ project
    targets = (np.array(languages)[:, None] == np.array(names)).astype(float)
    share = 1 / targets.sum(axis=0)[targets.argmax(axis=1)]  # each language weighs the same
    weighted = features * share[:, None]
    solution = np.linalg.solve(features.T @ weighted + ridge * np.eye(features.shape[1]) / len(packed), weighted.T @ targets)
    return LanguageModel(names, (chosen.T @ (project @ solution).astype(np.float32)))


def fit(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Trains on about `per_language` rows of each value of `docs.lang`, chosen by the hash of doc_id."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[lettered(t) for t in batch["text"]]]
            packed = [np.packbits(presence(text)).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "seen": packed})

    sample, _ = labelled_documents(docs, docs, "lang", per_language)
    rows = sample.select(F.col("doc_id").cast("long"), "text", "lang").mapInPandas(read, "doc_id long, lang string, seen binary")
    rows = rows.toPandas().sort_values(["doc_id", "lang"], kind="stable")
    seen = np.frombuffer(b"".join(rows["seen"]), dtype=np.uint8).reshape(len(rows), PLACES // 8)
    return train(seen, rows["lang"].tolist())


def has_letter(text: str) -> Column:
    """Whether the column `text` has a letter, as `identify` needs; null has none."""

    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([lettered(t) for t in texts], dtype=bool)

    return search(text)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with the columns lang_pred and lang_score; equal columns of `docs` are replaced.

    A text that is null or has no letter gets `und` and 0.
    """

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "lang_score": scores})

    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    predict = predict.asNondeterministic()  # else a filter on the language would run it twice
    found = docs.select(*kept, predict("text").alias("_language"))
    return found.select(*kept, "_language.lang_pred", "_language.lang_score")
