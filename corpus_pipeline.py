"""Prepare a document corpus for training, from raw documents to packed sequences.

``run(spark, folder)`` applies the stages in turn to ``folder/documents.parquet``.
Each stage takes all documents that the one before it kept; its result is written
as Parquet and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import exact_dedup, language_id, mixing, near_duplicates, packing
from fleetwatch.llm.tokens import vocabulary
from fleetwatch.session import configure, work_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Whole rows of the documents in ``kept``, each once even if its row is repeated."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in which no language prevails."""
    found = language_id.classify(docs, language_id.train(docs))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact_dedup.find_copies(docs).where("kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, near_duplicates.link(docs).where("doc_id = component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources get their weights, in training order.

    Documents stay whole: one that the mix takes in part counts if half of it is taken.
    """
    mix = mixing.mix(docs).dropDuplicates(["doc_id"]).where("size > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    places = mix.select("doc_id", F.explode(F.slice("positions", F.lit(1), times)).alias("position"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(places, "doc_id")
    return rows.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2048 tokens, resembling documents together."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), length=2048, end_id=1)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    work = work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{place}")
        docs = spark.read.parquet(f"{work}/{place}")
    return docs
