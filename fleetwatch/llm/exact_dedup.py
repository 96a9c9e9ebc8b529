"""Exact de-duplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.common import SPACE, identified, run_folder, stored


class DigestIndex:
    """Digests of all texts seen so far, in a table bucketed and sorted by digest.

    The table lies at ``path`` and outlives the session; opening the same path
    again continues it.  ``buckets`` is fixed when the table is made: choose it so
    that a bucket of 40-byte rows fits a task (256 buckets for about ten billion
    texts).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.buckets = buckets
        self.name = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.spark = spark

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, found: DataFrame) -> None:
        """Add the digests of ``found`` that the index lacks.

        Only the new side is shuffled, into the index's own buckets; the sorted
        buckets are merged as they lie.
        """
        new = found.join(self.table().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        (
            new.repartition(self.buckets, "digest")
            .write.format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .option("path", self._location())
            .saveAsTable(self.name)
        )

    def _location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.name}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]


def find_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """For every document, the one that stays of all with an equal text.

    Texts are equal when they are identical after each run of white space is
    replaced by one space.  The smallest ``doc_id`` of a batch stays, unless the
    index knows the text from an earlier batch: then that earlier document stays
    and all of this batch go.  Returns ``doc_id, keep_id, group_size`` (rows of
    this batch with the text), ``kept`` and ``text_sha256``.  Rows that repeat a
    ``doc_id`` with the same text all get the same answer.

    A text that a third of all rows share is counted before the shuffle, and the
    last join is an ordinary sort-merge join of two shuffled tables, of which
    adaptive execution splits large partitions.
    """
    folder = run_folder(docs, "exact-dedup")
    index = index or DigestIndex(docs.sparkSession, f"{folder}/index")
    text = F.regexp_replace("text", SPACE, " ")
    digests = stored(identified(docs).select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), folder, "digests")
    groups = stored(
        digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), folder, "groups"
    )
    index.append(groups)
    keepers = stored(groups.drop("keep_id").join(index.table().hint("merge"), "digest"), folder, "keepers")
    return digests.join(keepers, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
