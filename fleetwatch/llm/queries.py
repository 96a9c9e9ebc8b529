"""Ready-to-run jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import (
    chat_format,
    exact_dedup,
    hard_negatives,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    quality,
    sharding,
    token_files,
    vector_search,
)
from fleetwatch.llm.tokens import vocabulary
from fleetwatch.session import configure, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal row counts that keep equal texts together."""
    return sharding.shard(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, and when."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "positions")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what reading them back gives."""
    path = work_dir(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=0)
    return token_files.checksums(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), length=2048, end_id=1)


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(_fold(4) != 2))
    return language_id.predict(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train(docs, labels.where(_fold(5) != 0))
    return quality.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates.link(_table(spark, folder, "documents"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document has."""
    return line_dedup.remove_repeated(_table(spark, folder, "documents"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The runs of every document and what is left of it without their repeats."""
    return periodic_runs.summary(periodic_runs.collapse(docs))


def formatted_chats(events: DataFrame) -> DataFrame:
    """Write the conversations of an event log as training text and list what reading it back gives."""
    path = work_dir(events.sparkSession, "chats")
    chat_format.render(chat_format.messages(events)).write.parquet(path)
    return chat_format.summary(chat_format.read_turns(events.sparkSession.read.parquet(path)))


def training_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five nearest positives of every fiftieth vector."""
    return hard_negatives.mine(vectors, vectors.where("vec_id % 50 = 0"), positives=5, negatives=3)
