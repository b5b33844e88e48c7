"""Turns raw documents into a training mix: one language pass, two de-duplications, decontamination, mixing.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
with the columns of `docs`; the last one adds a copy number. `run` writes every
stage's result as Parquet in the shared checkpoint folder and reads it again
for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import decontamination, exact_duplicates, language, mixing, near_duplicates
from paysift.session import checkpoint_root


def _renamed(docs: DataFrame, *taken: str) -> DataFrame:
    """`docs` with other names for the columns that an operator would replace."""
    return docs.withColumnsRenamed({name: f"{name} as given" for name in taken})


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops null texts and those without a letter. Fills in a missing lang, unless no document has one to learn from."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(language.has_letter("text"))
    given = _renamed(docs, "lang_pred", "lang_score")
    found = language.identify(given, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*given.columns).toDF(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keeps one row with the smallest doc_id, and one without an id if there is any."""
    given = _renamed(docs, "digest")
    found = exact_duplicates.exact_duplicates(docs).where("doc_id <> keep_id").select("doc_id", "digest")
    single = given.withColumn("digest", exact_duplicates.text_digest()).dropDuplicates(["doc_id", "digest"])
    return single.join(found, ["doc_id", "digest"], "left_anti").select(*given.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by near fingerprints, keeps the one with the smallest doc_id; documents without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    repeats = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("repeat_id"), "text_hash")
    # The text counts as well, since one doc_id may stand for several documents.
    same = (docs["doc_id"] == F.col("repeat_id")) & F.xxhash64(docs["text"]).eqNullSafe(F.col("text_hash"))
    return docs.join(repeats, same, "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats items of the benchmark table in `folder`."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    given = _renamed(docs, "overlap")
    clean = decontamination.benchmark_overlap(given, items).where(~decontamination.is_contaminated())
    return clean.select(*given.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their target shares; `copy` numbers a document's copies from 1.

    Documents without words are not part of the mix. A column `copy` of `docs` is returned as `copy as given`.
    """
    given = _renamed(docs, "mix")
    copies = F.sequence(F.lit(1), "mix.copies")
    mixed = mixing.with_copies(given).where("mix.copies > 0").select(*given.columns, F.explode(copies))
    return mixed.toDF(*_renamed(docs, "copy").columns, "copy")


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in `folder`."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    work = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
