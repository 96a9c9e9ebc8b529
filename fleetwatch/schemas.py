"""Declared schemas of the operational, snapshot and warehouse tables.

Tables are always read with these types; nothing is inferred.  Timestamps are
UTC instants (``TimestampType``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, B, T = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), TimestampType()

INDEX_STAT = StructType(
    [
        StructField("indexrelname", S, True),
        StructField("idx_scan", L, True),
        StructField("idx_tup_read", L, True),
        StructField("idx_tup_fetch", L, True),
    ]
)

DB_CONNECTIONS = _schema(
    ("id", S), ("name", S), ("host", S), ("port", I), ("db_name", S), ("username", S),
    ("password_encrypted", S), ("db_type", S), ("status", S), ("added_by", S),
    ("last_checked_at", T), ("last_error", S), ("created_at", T),
)

SCAN_SNAPSHOTS = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("sources_read", ArrayType(S, True)),
    ("blks_hit", L), ("blks_read", L), ("buffer_cache_hit_ratio", L),
)

PG_ACTIVITY = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("pid", I), ("usename", S), ("application_name", S),
    ("state", S), ("wait_event_type", S), ("wait_event", S), ("query_start", T), ("state_change", T),
    ("xact_start", T), ("query", S), ("blocking_pids", ArrayType(I, True)),
)

PG_STATEMENTS = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("queryid", L), ("query", S), ("calls", L),
    ("mean_exec_time", D), ("max_exec_time", D), ("total_exec_time", D), ("rows", L),
)

PG_TABLE_STATS = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("schemaname", S), ("relname", S),
    ("n_live_tup", L), ("n_dead_tup", L), ("seq_scan", L), ("idx_scan", L),
    ("last_vacuum", T), ("last_autovacuum", T), ("indexes", ArrayType(INDEX_STAT, True)),
)

MSSQL_SESSIONS = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("session_id", I), ("is_user_process", I), ("status", S),
    ("blocking_session_id", I), ("sql_handle", S), ("sql_text", S),
)

MSSQL_QUERY_STATS = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("sql_handle", S), ("execution_count", L),
    ("total_elapsed_time", L), ("sql_text", S),
)

DETECTED_ISSUES = _schema(
    ("id", S), ("connection_id", S), ("issue_type", S), ("severity", S), ("title", S),
    ("description", S), ("affected_table", S), ("affected_query", S), ("is_resolved", B),
    ("resolved_by", S), ("resolution_notes", S), ("source", S), ("fingerprint", S),
    ("detected_at", T), ("resolved_at", T),
)

REMEDIATION_RULES = _schema(
    ("id", S), ("name", S), ("issue_type", S), ("trigger_condition", S), ("action_sql_template", S),
    ("action_description", S), ("mode", S), ("is_active", B), ("created_at", T),
)

REMEDIATION_ACTIONS = _schema(
    ("id", S), ("issue_id", S), ("rule_id", S), ("action_type", S), ("sql_applied", S),
    ("status", S), ("outcome_notes", S), ("applied_by", S), ("applied_at", T),
)

PLAN_CAPTURES = _schema(
    ("capture_id", S), ("connection_id", S), ("query_text", S), ("plan_json", S),
    ("plan_type", S), ("issue_id", S), ("captured_at", T),
)

API_REQUESTS = _schema(
    ("request_id", L), ("ts", T), ("forwarded_for", S), ("method", S), ("path", S),
    ("user_id", S), ("role", S), ("required_role", S),
)

REMEDIATION_REQUESTS = _schema(
    ("request_id", L), ("requested_at", T), ("requested_by", S), ("operation", S), ("rule_id", S), ("issue_id", S),
    ("action_type", S), ("sql_text", S), ("name", S), ("issue_type", S), ("trigger_condition", S),
    ("action_sql_template", S), ("action_description", S), ("mode", S), ("is_active", B),
)

# Access snapshots: who may do what in a PostgreSQL database, collected at times of their own.
PG_ROLES = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("rolname", S), ("rolcanlogin", B), ("rolsuper", B), ("rolcreatedb", B),
    ("rolcreaterole", B), ("rolvaliduntil", T),
)

PG_TABLE_GRANTS = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("grantee", S), ("table_schema", S), ("table_name", S), ("privilege_type", S),
    ("is_grantable", S),
)

PG_POLICIES = _schema(
    ("connection_id", S), ("snapshot_ts", T), ("schemaname", S), ("tablename", S), ("policyname", S), ("permissive", S),
    ("roles", ArrayType(S, True)), ("cmd", S), ("qual", S), ("with_check", S),
)

TABLES: dict[str, StructType] = {
    "pg_roles": PG_ROLES,
    "pg_table_grants": PG_TABLE_GRANTS,
    "pg_policies": PG_POLICIES,
    "remediation_requests": REMEDIATION_REQUESTS,
    "db_connections": DB_CONNECTIONS,
    "scan_snapshots": SCAN_SNAPSHOTS,
    "pg_activity": PG_ACTIVITY,
    "pg_statements": PG_STATEMENTS,
    "pg_table_stats": PG_TABLE_STATS,
    "mssql_sessions": MSSQL_SESSIONS,
    "mssql_query_stats": MSSQL_QUERY_STATS,
    "detected_issues": DETECTED_ISSUES,
    "remediation_rules": REMEDIATION_RULES,
    "remediation_actions": REMEDIATION_ACTIONS,
    "plan_captures": PLAN_CAPTURES,
    "api_requests": API_REQUESTS,
}

# The snapshot tables a collector lands, keyed by (connection_id, snapshot_ts).
SNAPSHOT_TABLES = (
    "scan_snapshots", "pg_activity", "pg_statements", "pg_table_stats", "mssql_sessions", "mssql_query_stats",
)

# Star schema of the incident warehouse.
FACT_INCIDENTS = _schema(
    ("incident_id", L), ("source_issue_id", S), ("database_id", L), ("issue_type_id", L), ("time_id", L),
    ("fix_type_id", L), ("severity_level", I), ("is_resolved", I), ("fix_success", I),
    ("resolution_minutes", I), ("detected_at", T), ("full_date", DateType()),
)
DIM_DATABASE = _schema(("database_id", L), ("source_id", S), ("database_name", S), ("db_type", S), ("host", S))
DIM_ISSUE_TYPE = _schema(("issue_type_id", L), ("issue_category", S), ("subcategory", S))
DIM_TIME = _schema(
    ("time_id", L), ("full_date", DateType()), ("hour_of_day", I), ("day_of_week", I),
    ("month_num", I), ("quarter_num", I), ("year_num", I),
)
DIM_FIX_TYPE = _schema(("fix_type_id", L), ("fix_type_name", S))

STAR: dict[str, StructType] = {
    "fact_incidents": FACT_INCIDENTS,
    "dim_database": DIM_DATABASE,
    "dim_issue_type": DIM_ISSUE_TYPE,
    "dim_time": DIM_TIME,
    "dim_fix_type": DIM_FIX_TYPE,
}

BACKUP_HISTORY = _schema(
    ("id", S), ("connection_id", S), ("table_name", S), ("backup_path", S), ("status", S),
    ("rows_written", L), ("size_mb", D), ("error_message", S), ("started_at", T), ("completed_at", T),
)

AUDIT_LOG = _schema(
    ("id", S), ("table_name", S), ("operation", S), ("record_id", S), ("old_data", S),
    ("new_data", S), ("changed_by", S), ("changed_at", T),
)
