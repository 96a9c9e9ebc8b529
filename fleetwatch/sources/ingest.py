"""Landing snapshot tables: declared schemas, quarantine, exact de-duplication, dated partitions.

``ingest_snapshots`` reads the six landed snapshot tables with their declared
schemas, sends invalid rows (missing key, or a negative counter) to a
quarantine with the table name and reason, keeps one copy of each identical
valid row, drops rows already stored by an earlier run (matched by key, date
and a fingerprint of the whole row, reading only the stored dates being
landed), and appends the rest
to ``<out>/<table>`` partitioned by ``snapshot_date`` (the UTC date of
``snapshot_ts``) and ``run``.  The report counts the rows of its run where they
were written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetwatch.operators.telemetry import row_fingerprint
from fleetwatch.schemas import SNAPSHOT_TABLES, TABLES
from fleetwatch.session import configure, work_dir
from fleetwatch.sources.tables import read_if_present, read_table

# Counters each source defines as non-negative.
NON_NEGATIVE = {
    "scan_snapshots": ["blks_hit", "blks_read"],
    "pg_activity": [],
    "pg_statements": ["calls", "mean_exec_time", "max_exec_time", "total_exec_time", "rows"],
    "pg_table_stats": ["n_live_tup", "n_dead_tup", "seq_scan", "idx_scan"],
    "mssql_sessions": [],
    "mssql_query_stats": ["execution_count", "total_elapsed_time"],
}

REPORT_COLUMNS = ["table_name", "snapshot_date", "rows_read", "rows_quarantined", "duplicates_dropped", "rows_written"]


def invalid_reason(table: str) -> Column:
    """The first reason a row of ``table`` is invalid, or null for a valid row."""
    e = F.when(F.col("connection_id").isNull(), F.lit("connection_id is null")).when(
        F.col("snapshot_ts").isNull(), F.lit("snapshot_ts is null")
    )
    for c in NON_NEGATIVE[table]:
        e = e.when(F.col(c) < 0, F.lit(f"{c} is negative"))
    return e


def ingest_table(spark: SparkSession, landing: str, out: str, table: str) -> DataFrame:
    """Ingest one landed snapshot table; returns its per-date report rows."""
    raw = read_table(spark, landing, table).withColumn("_reason", invalid_reason(table))
    raw = raw.withColumn("snapshot_date", F.to_date("snapshot_ts"))
    cols = TABLES[table].names
    bad = raw.filter(F.col("_reason").isNotNull()).select(F.lit(table).alias("table_name"), F.col("_reason").alias("reason"), *cols)
    quarantine = f"{out.rstrip('/')}/_quarantine/{table}"
    known = read_if_present(spark, quarantine, bad.schema)
    if known is not None:  # rows that an earlier run put aside stay there once
        bad = bad.withColumn("_row", row_fingerprint(bad)).join(known.select(row_fingerprint(known).alias("_row")), "_row", "left_anti").drop("_row")
    bad.write.mode("append").parquet(quarantine)
    valid = raw.filter(F.col("_reason").isNull()).select(*cols, "snapshot_date")
    target = f"{out.rstrip('/')}/{table}"
    keyed = valid.select("*", row_fingerprint(valid.select(*cols)).alias("_row"))
    new = keyed.dropDuplicates(["connection_id", "snapshot_ts", "_row"])
    stored = read_if_present(spark, target, StructType([*TABLES[table].fields, StructField("snapshot_date", DateType())]))
    if stored is not None:
        # only the stored dates being landed are read (the join is on the partition column)
        seen = stored.select("connection_id", "snapshot_ts", "snapshot_date", row_fingerprint(stored.select(*cols)).alias("_row"))
        new = new.join(seen, ["snapshot_date", "connection_id", "snapshot_ts", "_row"], "left_anti")
    run = f"r{uuid.uuid4().hex}"
    new.select(*cols, "snapshot_date", F.lit(run).alias("run")).write.mode("append").partitionBy("snapshot_date", "run").parquet(target)
    new = spark.read.schema("snapshot_date date, run string").parquet(target).where(F.col("run") == run)
    read = raw.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined")
    )
    written = new.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_written"))
    r = read.join(written, "snapshot_date", "left").withColumn("rows_written", F.coalesce("rows_written", F.lit(0)))
    return r.select(
        F.lit(table).alias("table_name"),
        "snapshot_date",
        F.col("rows_read").cast("long"),
        F.col("rows_quarantined").cast("long"),
        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_written")).cast("long").alias("duplicates_dropped"),
        F.col("rows_written").cast("long"),
    )


def ingest_snapshots(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Ingest all six snapshot tables from ``landing`` into ``out``; returns the report.

    ``out`` defaults to a fresh folder below the session's checkpoint folder.
    Running it again over the same landing folder writes no new rows, nor puts any aside again.
    """
    configure(spark)
    out = out or work_dir(spark, "snapshots")
    report = None
    for t in SNAPSHOT_TABLES:
        r = ingest_table(spark, landing, out, t)
        report = r if report is None else report.unionByName(r)
    return report


def _ingest_report_sql() -> str:
    parts = []
    for table in SNAPSHOT_TABLES:
        bad = " OR ".join(["connection_id IS NULL", "snapshot_ts IS NULL"] + [f"{c} < 0" for c in NON_NEGATIVE[table]])
        parts.append(
            f"""
SELECT '{table}' AS table_name, d AS snapshot_date, count(*) AS rows_read,
       count(*) FILTER (WHERE bad) AS rows_quarantined,
       count(*) FILTER (WHERE NOT bad) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x
                                          WHERE CAST(x.snapshot_ts AS DATE) IS NOT DISTINCT FROM t.d
                                            AND NOT coalesce({bad.replace('connection_id', 'x.connection_id')}, false))) AS duplicates_dropped,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x
                              WHERE CAST(x.snapshot_ts AS DATE) IS NOT DISTINCT FROM t.d
                                AND NOT coalesce({bad.replace('connection_id', 'x.connection_id')}, false))) AS rows_written
FROM (SELECT CAST(snapshot_ts AS DATE) AS d, coalesce({bad}, false) AS bad FROM {table}) t
GROUP BY d"""
        )
    return "\nUNION ALL\n".join(parts)


INGEST_SNAPSHOTS_SQL = _ingest_report_sql()
