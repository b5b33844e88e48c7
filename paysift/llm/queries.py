"""Whole-table runs of the text operators, as functions of (spark, folder).

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id,
toxic, quality), `benchmark` (item_id, text), `pages` (page_id, html) and
`embeddings` (vec_id, embedding, label), each as a Parquet table named after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import decontamination
from paysift.llm import exact_duplicates as exact
from paysift.llm import chat, hard_negatives, language, lineage, mixing, near_vectors, quality, secrets, toxicity, warc
from paysift.llm import fill_in_middle as middles
from paysift.llm import near_duplicates as near


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A stable part number of a document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    model = language.fit(docs.where(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays among equal texts, white space aside."""
    found = exact.exact_duplicates(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: 4-word shingles, at most 4 differing bits."""
    groups = near.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13-word windows of benchmark items."""
    found = decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with sources weighted 5, 2 and 1 in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per pattern and the places of all findings."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == secrets.KINDS.index(kind))).cast("long")

    patterns = F.filter("secrets", lambda s: s["rank"] < secrets.KINDS.index("entropy"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secrets.listed(patterns), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(_fold(3) != 1))
    scored = toxicity.score(docs, model).select("doc_id", "held_out", F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    model = quality.fit(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    scored = quality.score(docs, model).select("doc_id", "held_out", F.col("quality_score").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives and reports each record as read back from them."""
    return warc.read_records(warc.archive_pages(_table(spark, folder, "pages")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Packs conversations into training sequences, stores these, and reports each conversation as read back."""
    ranks = chat.vocabulary()
    return chat.conversations_in(lineage.saved(chat.pack(turns, ranks)), ranks)


def filled_in_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Reorders every document for fill-in-the-middle training, restores it, and reports both texts' digests."""
    trip = middles.round_trip(middles.rearranged(_table(spark, folder, "documents")))
    return trip.withColumnRenamed("lines", "n")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with a cosine of 0.95 or more."""
    found = near_vectors.near_vector_groups(_table(spark, folder, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row has its label moved on by one, to make wrong labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)
