"""The per-connection performance report built from each connection's latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators import reports, telemetry

K = ["connection_id", "snapshot_ts"]


def _nest(df: DataFrame, fields: list[str], name: str, key: str = "connection_id") -> DataFrame:
    """Per key, the rows as an array of structs sorted by their first field (the rank)."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def performance_report(
    connections: DataFrame,
    statements: DataFrame,
    table_stats: DataFrame,
    issues: DataFrame,
    actions: DataFrame,
) -> DataFrame:
    """One report per PostgreSQL connection with statistics: its latest snapshot's slowest statements,
    least used indexes and most scanned tables, its stored health score and its recent fixes.

    The latest snapshot per connection is found first and the statistics
    tables are cut down to those snapshots with a semi-join before any
    ranking, so only one snapshot per connection is ranked.  Each section is
    bounded by its listing's limit.
    """
    pg = connections.filter(F.col("db_type") == "postgresql").select(F.col("id").alias("connection_id"))
    latest = (
        statements.select(*K)
        .unionByName(table_stats.select(*K))
        .groupBy("connection_id")
        .agg(F.max("snapshot_ts").alias("snapshot_ts"))
        .join(pg, "connection_id", "left_semi")
    )
    st = statements.join(latest, K, "left_semi")
    ts = table_stats.join(latest, K, "left_semi")
    top = _nest(
        telemetry.top_statements(st), ["rank", "query_300", "calls", "mean_ms", "max_ms", "total_ms", "rows"], "top_statements"
    )
    idx = _nest(
        telemetry.least_used_indexes(ts),
        ["rank", "schemaname", "relname", "indexrelname", "idx_scan", "idx_tup_read", "idx_tup_fetch"],
        "least_used_indexes",
    )
    scanned = _nest(
        telemetry.most_scanned_tables(ts),
        ["rank", "schemaname", "relname", "seq_scan", "idx_scan", "n_live_tup", "n_dead_tup", "bloat_pct"],
        "most_scanned_tables",
    )
    score = reports.stored_health_score(connections, issues)
    fixes = _nest(
        reports.applied_fixes(actions, issues),
        ["rank", "action_id", "action_type", "sql_applied", "applied_at", "affected_table", "issue_type"],
        "recent_fixes",
    )
    empty = F.array()
    j = (
        latest.join(top, "connection_id", "left")
        .join(idx, "connection_id", "left")
        .join(scanned, "connection_id", "left")
        .join(score, "connection_id", "left")
        .join(fixes, "connection_id", "left")
    )
    return j.select(
        "connection_id",
        "snapshot_ts",
        F.coalesce("top_statements", empty.cast(top.schema["top_statements"].dataType)).alias("top_statements"),
        F.coalesce("least_used_indexes", empty.cast(idx.schema["least_used_indexes"].dataType)).alias("least_used_indexes"),
        F.coalesce("most_scanned_tables", empty.cast(scanned.schema["most_scanned_tables"].dataType)).alias(
            "most_scanned_tables"
        ),
        F.coalesce("health_score", F.lit(100)).cast("int").alias("health_score"),
        F.coalesce("recent_fixes", empty.cast(fixes.schema["recent_fixes"].dataType)).alias("recent_fixes"),
    )


def _performance_report_sql() -> str:
    from fleetwatch.operators.reports import APPLIED_FIXES_SQL, STORED_HEALTH_SCORE_SQL
    from fleetwatch.operators.telemetry import LEAST_USED_INDEXES_SQL, MOST_SCANNED_TABLES_SQL, TOP_STATEMENTS_SQL

    return f"""
WITH latest AS (
  SELECT connection_id, max(snapshot_ts) AS snapshot_ts
  FROM (SELECT connection_id, snapshot_ts FROM pg_statements UNION ALL SELECT connection_id, snapshot_ts FROM pg_table_stats)
  WHERE connection_id IN (SELECT id FROM db_connections WHERE db_type = 'postgresql')
  GROUP BY connection_id),
ts AS (SELECT t.connection_id, list(struct_pack(rank := t.rank, query_300 := t.query_300, calls := t.calls,
              mean_ms := t.mean_ms, max_ms := t.max_ms, total_ms := t.total_ms, rows := t.rows) ORDER BY t.rank) AS l
       FROM ({TOP_STATEMENTS_SQL}) t JOIN latest USING (connection_id, snapshot_ts) GROUP BY t.connection_id),
li AS (SELECT t.connection_id, list(struct_pack(rank := t.rank, schemaname := t.schemaname, relname := t.relname,
              indexrelname := t.indexrelname, idx_scan := t.idx_scan, idx_tup_read := t.idx_tup_read,
              idx_tup_fetch := t.idx_tup_fetch) ORDER BY t.rank) AS l
       FROM ({LEAST_USED_INDEXES_SQL}) t JOIN latest USING (connection_id, snapshot_ts) GROUP BY t.connection_id),
ms AS (SELECT t.connection_id, list(struct_pack(rank := t.rank, schemaname := t.schemaname, relname := t.relname,
              seq_scan := t.seq_scan, idx_scan := t.idx_scan, n_live_tup := t.n_live_tup, n_dead_tup := t.n_dead_tup,
              bloat_pct := t.bloat_pct) ORDER BY t.rank) AS l
       FROM ({MOST_SCANNED_TABLES_SQL}) t JOIN latest USING (connection_id, snapshot_ts) GROUP BY t.connection_id),
fx AS (SELECT f.connection_id, list(struct_pack(rank := f.rank, action_id := f.action_id, action_type := f.action_type,
              sql_applied := f.sql_applied, applied_at := f.applied_at, affected_table := f.affected_table,
              issue_type := f.issue_type) ORDER BY f.rank) AS l
       FROM ({APPLIED_FIXES_SQL}) f GROUP BY f.connection_id),
hs AS ({STORED_HEALTH_SCORE_SQL})
SELECT latest.connection_id, latest.snapshot_ts,
       coalesce(ts.l, []) AS top_statements, coalesce(li.l, []) AS least_used_indexes,
       coalesce(ms.l, []) AS most_scanned_tables, coalesce(hs.health_score, 100) AS health_score,
       coalesce(fx.l, []) AS recent_fixes
FROM latest LEFT JOIN ts USING (connection_id) LEFT JOIN li USING (connection_id) LEFT JOIN ms USING (connection_id)
     LEFT JOIN hs USING (connection_id) LEFT JOIN fx USING (connection_id)
"""


PERFORMANCE_REPORT_SQL = _performance_report_sql()
