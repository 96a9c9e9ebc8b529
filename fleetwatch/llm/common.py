"""Helpers that several operators share: intermediate tables and running totals."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.session import work_dir

# White space is the six ASCII characters; a word is a run of anything else.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and whole ``text`` of every row that has an id; null texts are empty."""
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written below a run's shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the work
    before them, and later steps read the rows instead of computing them again.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, keys: list[str], size: Column, folder: str, name: str, bucket_bytes: int = 512 << 20) -> DataFrame:
    """``df`` written below a run's shared folder in buckets of ``keys``, and read back.

    Joins on exactly these keys then read the rows where they lie; only the other side
    is shuffled.  ``size`` gives the bytes of a row, and a bucket holds about
    ``bucket_bytes`` or less.  The table's entry in the catalog is named at random.
    """
    spark, table = df.sparkSession, f"clustered_{uuid.uuid4().hex}"
    total = df.agg(F.sum(size)).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / bucket_bytes))
    df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).option("path", f"{folder}/{name}").saveAsTable(table)
    return spark.table(table)


def run_folder(df: DataFrame, job: str) -> str:
    """A fresh folder for one run in the shared folder of the session.

    Every step of a run is written there, so Spark may delete a query's shuffle files as
    soon as the query ends; otherwise they would add up until the session does.
    """
    df.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return work_dir(df.sparkSession, job)


def running_total(
    df: DataFrame, order: list[Column], value: Column, folder: str, name: str, group: str | None = None
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows ahead of a row, whatever their number.

    Rows are dealt out by range, so that neither the whole table nor a large
    ``group`` meets in one task.  Totals inside a range and totals of the ranges
    ahead add up to the result.  ``order`` must be a total order; with ``group``
    (a column without nulls) the sum starts anew for every group.
    """
    keys = [F.col(group)] if group else []
    ranged = stored(
        df.withColumn("_value", value.cast("long")).repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()),
        folder,
        name,
    )
    by = ["_range", *([group] if group else [])]
    ahead = Window.partitionBy(*by[1:]).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy(*by).agg(F.sum("_value").alias("_sum")).select(*by, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(bases, by)
        .withColumn("before", F.col("_base") + F.col("_inside"))
        .select(*df.columns, "before")
    )
