"""Which snapshots are scanned, and the per-scan health metrics.

A scan is one snapshot header of ``scan_snapshots`` (one row per K; repeated
rows are copies).  The registry is joined by connection id; Spark picks the
join strategy from the registry's measured size (adaptive execution turns the
join into a broadcast when the registry is small, a shuffle join otherwise).
Each metric is an aggregate grouped by K and left-joined to the scan list, so
every statistics table is shuffled once by K.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.numeric import pct_exact
from fleetwatch.operators.telemetry import K, distinct_rows


def snapshot_headers(snapshots: DataFrame) -> DataFrame:
    """One header per K (rows equal in K are copies)."""
    return snapshots.dropDuplicates(K)


def scannable_snapshots(connections: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshots of registered, non-paused connections, tagged with the engine that routes detectors."""
    reg = connections.filter(F.col("status") != "paused").select(
        F.col("id").alias("connection_id"),
        F.col("db_type").alias("engine"),
        F.col("name").alias("connection_name"),
    )
    return snapshot_headers(snapshots).join(reg, "connection_id", "inner").select(
        *K, "engine", "connection_name", "sources_read", "blks_hit", "blks_read", "buffer_cache_hit_ratio"
    )


def _engine_snapshots(connections: DataFrame, snapshots: DataFrame, engine: str) -> DataFrame:
    reg = connections.filter(F.col("db_type") == engine).select(F.col("id").alias("connection_id"))
    return snapshot_headers(snapshots).join(reg, "connection_id", "left_semi")


def _read(source: str):
    return F.array_contains(F.col("sources_read"), source)


def _pg_metrics(connections, snapshots, activity, statements, scale: int) -> DataFrame:
    scans = _engine_snapshots(connections, snapshots, "postgresql")
    states = activity.filter(F.col("state").isin("active", "idle", "idle in transaction"))
    sess = distinct_rows(states, keep=["state"]).groupBy(*K).agg(
        F.count_if(F.col("state") == "active").alias("n_active"),
        F.count_if(F.col("state") == "idle").alias("n_idle"),
        F.count_if(F.col("state") == "idle in transaction").alias("n_idle_tx"),
    )
    stm = distinct_rows(statements, keep=["mean_exec_time"]).groupBy(*K).agg(
        F.avg(F.col("mean_exec_time").cast("decimal(38,10)")).alias("avg_mean"),
        F.count_if(F.col("mean_exec_time") > 1000).alias("n_slow"),
    )
    j = scans.join(sess, K, "left").join(stm, K, "left")
    ratio = pct_exact(F.col("blks_hit"), F.col("blks_hit") + F.col("blks_read"), scale)
    act = _read("activity")
    stmts = _read("statements")
    return j.select(
        *K,
        F.when(act, F.coalesce("n_active", F.lit(0))).cast("long").alias("active_connections"),
        F.when(act, F.coalesce("n_idle", F.lit(0))).cast("long").alias("idle_connections"),
        ratio.alias("cache_hit_ratio"),
        F.when(stmts, F.round("avg_mean", scale)).cast("double").alias("avg_query_ms"),
        F.when(stmts, F.coalesce("n_slow", F.lit(0))).cast("long").alias("slow_query_count"),
        F.when(act, F.coalesce("n_idle_tx", F.lit(0))).cast("long").alias("idle_in_tx"),
    )


def scan_metrics_pg(
    connections: DataFrame, snapshots: DataFrame, activity: DataFrame, statements: DataFrame
) -> DataFrame:
    """Per-scan metrics of every PostgreSQL snapshot at 2 decimals.

    Session counts are null when the activity view was not read; the mean
    statement time and slow statement count are null when statements were not
    read.  The mean is unweighted (each statement counts once).
    """
    return _pg_metrics(connections, snapshots, activity, statements, 2)


def live_metrics(connections: DataFrame, snapshots: DataFrame, activity: DataFrame, statements: DataFrame) -> DataFrame:
    """The live dashboard metrics: as scan_metrics_pg at 4 decimals, without idle_in_tx."""
    return _pg_metrics(connections, snapshots, activity, statements, 4).drop("idle_in_tx")


def scan_metrics_mssql(connections: DataFrame, snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Running and sleeping user sessions and the raw buffer cache counter per SQL Server scan.

    The counter is kept as stored in a decimal(5,2); a value that does not fit
    becomes null without affecting the session counts.
    """
    scans = _engine_snapshots(connections, snapshots, "mssql")
    users = sessions.filter((F.col("is_user_process") == 1) & F.col("status").isin("running", "sleeping"))
    sess = distinct_rows(users, keep=["is_user_process", "status"]).groupBy(*K).agg(
        F.count_if((F.col("is_user_process") == 1) & (F.col("status") == "running")).alias("n_running"),
        F.count_if((F.col("is_user_process") == 1) & (F.col("status") == "sleeping")).alias("n_sleeping"),
    )
    read = _read("sessions")
    counter = F.col("buffer_cache_hit_ratio")
    return scans.join(sess, K, "left").select(
        *K,
        F.when(read, F.coalesce("n_running", F.lit(0))).cast("long").alias("active_connections"),
        F.when(read, F.coalesce("n_sleeping", F.lit(0))).cast("long").alias("idle_connections"),
        F.when(F.abs(counter) < 1000, counter.cast("decimal(5,2)")).alias("cache_hit_ratio"),
        F.lit(None).cast("double").alias("avg_query_ms"),
        F.lit(None).cast("long").alias("slow_query_count"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCANNABLE_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT ON (connection_id, snapshot_ts) * FROM scan_snapshots)
SELECT s.connection_id, s.snapshot_ts, c.db_type AS engine, c.name AS connection_name, s.sources_read
FROM s JOIN db_connections c ON c.id = s.connection_id
WHERE c.status <> 'paused'
"""

_PG_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (connection_id, snapshot_ts) * FROM scan_snapshots
           WHERE connection_id IN (SELECT id FROM db_connections WHERE db_type = 'postgresql')),
a AS (SELECT connection_id, snapshot_ts,
             count(*) FILTER (WHERE state = 'active') AS n_active,
             count(*) FILTER (WHERE state = 'idle') AS n_idle,
             count(*) FILTER (WHERE state = 'idle in transaction') AS n_idle_tx
      FROM (SELECT DISTINCT * FROM pg_activity) GROUP BY connection_id, snapshot_ts),
m AS (SELECT connection_id, snapshot_ts,
             avg(CAST(mean_exec_time AS DECIMAL(38,10))) AS avg_mean,
             count(*) FILTER (WHERE mean_exec_time > 1000) AS n_slow
      FROM (SELECT DISTINCT * FROM pg_statements) GROUP BY connection_id, snapshot_ts)
SELECT s.connection_id, s.snapshot_ts,
       CASE WHEN list_contains(s.sources_read, 'activity') THEN coalesce(a.n_active, 0) END AS active_connections,
       CASE WHEN list_contains(s.sources_read, 'activity') THEN coalesce(a.n_idle, 0) END AS idle_connections,
       CASE WHEN s.blks_hit + s.blks_read > 0 THEN
            CAST((CAST(s.blks_hit AS HUGEINT) * (200 * 10 ** {scale})::HUGEINT + (s.blks_hit + s.blks_read))
                 // (2 * CAST(s.blks_hit + s.blks_read AS HUGEINT)) AS DOUBLE) / (10 ** {scale})
       END AS cache_hit_ratio,
       CASE WHEN list_contains(s.sources_read, 'statements') THEN CAST(round(m.avg_mean, {scale}) AS DOUBLE) END AS avg_query_ms,
       CASE WHEN list_contains(s.sources_read, 'statements') THEN coalesce(m.n_slow, 0) END AS slow_query_count
       {extra}
FROM s LEFT JOIN a USING (connection_id, snapshot_ts) LEFT JOIN m USING (connection_id, snapshot_ts)
"""

SCAN_METRICS_PG_SQL = _PG_METRICS_SQL.format(
    scale=2,
    extra=", CASE WHEN list_contains(s.sources_read, 'activity') THEN coalesce(a.n_idle_tx, 0) END AS idle_in_tx",
)
LIVE_METRICS_SQL = _PG_METRICS_SQL.format(scale=4, extra="")

SCAN_METRICS_MSSQL_SQL = """
WITH s AS (SELECT DISTINCT ON (connection_id, snapshot_ts) * FROM scan_snapshots
           WHERE connection_id IN (SELECT id FROM db_connections WHERE db_type = 'mssql')),
a AS (SELECT connection_id, snapshot_ts,
             count(*) FILTER (WHERE is_user_process = 1 AND status = 'running') AS n_running,
             count(*) FILTER (WHERE is_user_process = 1 AND status = 'sleeping') AS n_sleeping
      FROM (SELECT DISTINCT * FROM mssql_sessions) GROUP BY connection_id, snapshot_ts)
SELECT s.connection_id, s.snapshot_ts,
       CASE WHEN list_contains(s.sources_read, 'sessions') THEN coalesce(a.n_running, 0) END AS active_connections,
       CASE WHEN list_contains(s.sources_read, 'sessions') THEN coalesce(a.n_sleeping, 0) END AS idle_connections,
       CASE WHEN abs(s.buffer_cache_hit_ratio) < 1000 THEN CAST(s.buffer_cache_hit_ratio AS DECIMAL(5,2)) END AS cache_hit_ratio,
       CAST(NULL AS DOUBLE) AS avg_query_ms, CAST(NULL AS BIGINT) AS slow_query_count
FROM s LEFT JOIN a USING (connection_id, snapshot_ts)
"""
