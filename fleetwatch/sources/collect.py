"""Collecting statistics views from monitored targets over JDBC.

Each registered target's system views are read with a JDBC query and stamped
with the target's id and the collection time; a target that cannot be read
yields a header row with an empty ``sources_read`` list instead of failing the
collection.  For a large fleet the collector lands these rows as files (one
folder per table) and every job reads the landed files: one JDBC relation per
target would make one very large plan.  The JDBC drivers of the targets must be
on the cluster's classpath.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The statistics each engine provides, as the query each source runs.
PG_SOURCES = {
    "activity": (
        "SELECT pid, usename, application_name, state, wait_event_type, wait_event, query_start, state_change, "
        "xact_start, query, pg_blocking_pids(pid) AS blocking_pids FROM pg_stat_activity"
    ),
    "statements": (
        "SELECT queryid, query, calls, mean_exec_time, max_exec_time, total_exec_time, rows FROM pg_stat_statements"
    ),
    "table_stats": (
        "SELECT schemaname, relname, n_live_tup, n_dead_tup, seq_scan, idx_scan, last_vacuum, last_autovacuum "
        "FROM pg_stat_user_tables"
    ),
    "database": "SELECT sum(blks_hit) AS blks_hit, sum(blks_read) AS blks_read FROM pg_stat_database",
}
MSSQL_SOURCES = {
    "sessions": (
        "SELECT s.session_id, s.is_user_process, s.status, r.blocking_session_id, "
        "CONVERT(VARCHAR(128), r.sql_handle, 1) AS sql_handle, t.text AS sql_text "
        "FROM sys.dm_exec_sessions s LEFT JOIN sys.dm_exec_requests r ON r.session_id = s.session_id "
        "OUTER APPLY sys.dm_exec_sql_text(r.sql_handle) t"
    ),
    "query_stats": (
        "SELECT CONVERT(VARCHAR(128), q.sql_handle, 1) AS sql_handle, q.execution_count, q.total_elapsed_time, "
        "t.text AS sql_text FROM sys.dm_exec_query_stats q OUTER APPLY sys.dm_exec_sql_text(q.sql_handle) t"
    ),
    "counters": (
        "SELECT cntr_value AS buffer_cache_hit_ratio FROM sys.dm_os_performance_counters "
        "WHERE counter_name = 'Buffer cache hit ratio'"
    ),
}


def jdbc_url(db_type: str, host: str, port: int, db_name: str) -> str:
    if db_type == "postgresql":
        return f"jdbc:postgresql://{host.strip()}:{port}/{db_name}"
    return f"jdbc:sqlserver://{host.strip()}:{port};databaseName={db_name};encrypt=true;trustServerCertificate=true"


def target_url(target: dict) -> str:
    return jdbc_url(target["db_type"], target["host"], target["port"], target["db_name"])


def engine_sources(db_type: str) -> dict[str, str]:
    return PG_SOURCES if db_type == "postgresql" else MSSQL_SOURCES


def read_source(spark: SparkSession, url: str, query: str, user: str, password: str) -> DataFrame:
    """One JDBC read of one target's view."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("user", user)
        .option("password", password)
        .load()
    )


def collect_target_stats(
    spark: SparkSession,
    targets: list[dict],
    passwords: dict[str, str],
    as_of: dt.datetime,
    url_for: Callable[[dict], str] = target_url,
    sources_for: Callable[[str], dict[str, str]] = engine_sources,
) -> dict[str, DataFrame]:
    """Read every source of every target; returns per-source rows stamped with K and the scan headers.

    ``targets`` are registry rows (id, db_type, host, port, db_name,
    username); ``passwords`` maps id to the decrypted password.  Each read is
    probed once; a source that fails is left out of that target's
    ``sources_read`` and the collection goes on.  Column names are lowered.
    """
    out: dict[str, list[DataFrame]] = {}
    headers = []
    for t in targets:
        read_ok = []
        for name, query in sources_for(t["db_type"]).items():
            try:
                df = read_source(spark, url_for(t), query, t["username"], passwords.get(t["id"], ""))
                df = df.select(
                    F.lit(t["id"]).alias("connection_id"),
                    F.lit(as_of).cast("timestamp").alias("snapshot_ts"),
                    *[F.col(c).alias(c.lower()) for c in df.columns],
                )
                df.limit(1).collect()
                out.setdefault(name, []).append(df)
                read_ok.append(name)
            except Exception:
                continue
        headers.append((t["id"], as_of, read_ok))
    result = {}
    for name, parts in out.items():
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p, allowMissingColumns=True)
        result[name] = u
    result["scan_snapshots"] = spark.createDataFrame(
        headers, "connection_id string, snapshot_ts timestamp, sources_read array<string>"
    )
    return result
