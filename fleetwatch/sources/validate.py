"""Registry validation: every failing row with all its reasons; passing rows to the clean registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.text import js_trim
from fleetwatch.operators.explain import parse_json

REQUIRED = ("id", "name", "host", "port", "db_name", "username", "password_encrypted", "db_type", "status", "created_at")
UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def connection_checks(connections: DataFrame) -> DataFrame:
    """Registry rows with ``reasons``: the sorted, distinct failed checks (empty when valid).

    Duplicate ids are counted with a window partitioned by id.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("id"))
    name_len = F.length("name")
    checks = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in REQUIRED] + [
        F.when(F.col("name").isNotNull() & ~name_len.between(1, 255), F.lit("name_length")),
        F.when(F.col("port").isNotNull() & ~F.col("port").between(1, 65535), F.lit("port_range")),
        F.when(F.col("db_type").isNotNull() & ~F.col("db_type").isin("postgresql", "mssql"), F.lit("db_type")),
        F.when(F.col("status").isNotNull() & ~F.col("status").isin("active", "paused", "error"), F.lit("status")),
        F.when(F.col("id").isNotNull() & ~F.col("id").rlike(UUID_RE), F.lit("id_format")),
        F.when(F.col("host").isNotNull() & (js_trim(F.col("host")) == ""), F.lit("host_blank")),
        F.when(F.col("id").isNotNull() & (n > 1), F.lit("duplicate_id")),
    ]
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return connections.withColumn("reasons", reasons)


def validate_connections(connections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows as id and reasons)."""
    checked = connection_checks(connections)
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    bad = checked.filter(F.size("reasons") > 0).select("id", "reasons")
    return clean, bad


VALIDATE_CONNECTIONS_SQL = r"""
WITH c AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM db_connections),
r AS (SELECT id, list_sort(list_distinct(list_filter([
        CASE WHEN id IS NULL THEN 'required:id' END,
        CASE WHEN name IS NULL THEN 'required:name' END,
        CASE WHEN host IS NULL THEN 'required:host' END,
        CASE WHEN port IS NULL THEN 'required:port' END,
        CASE WHEN db_name IS NULL THEN 'required:db_name' END,
        CASE WHEN username IS NULL THEN 'required:username' END,
        CASE WHEN password_encrypted IS NULL THEN 'required:password_encrypted' END,
        CASE WHEN db_type IS NULL THEN 'required:db_type' END,
        CASE WHEN status IS NULL THEN 'required:status' END,
        CASE WHEN created_at IS NULL THEN 'required:created_at' END,
        CASE WHEN length(name) NOT BETWEEN 1 AND 255 THEN 'name_length' END,
        CASE WHEN port NOT BETWEEN 1 AND 65535 THEN 'port_range' END,
        CASE WHEN db_type NOT IN ('postgresql', 'mssql') THEN 'db_type' END,
        CASE WHEN status NOT IN ('active', 'paused', 'error') THEN 'status' END,
        CASE WHEN NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'id_format' END,
        CASE WHEN regexp_full_match(host, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x{0085}]*') THEN 'host_blank' END,
        CASE WHEN n > 1 THEN 'duplicate_id' END], lambda x: x IS NOT NULL))) AS reasons
      FROM c)
SELECT id, reasons FROM r WHERE len(reasons) > 0
"""


# Issue types a remediation rule may target, and its modes.
RULE_ISSUE_TYPES = (
    "slow_query", "missing_index", "deadlock", "table_bloat", "idle_connections", "lock_contention",
    "long_transaction", "unused_index",
)
RULE_MODES = ("auto", "suggest", "off")
PLAN_TYPES = ("before_fix", "after_fix")


def _duplicate(key: str):
    return F.count(F.lit(1)).over(Window.partitionBy(key)) > 1


def rule_checks(rules: DataFrame) -> DataFrame:
    """Rules with ``reasons``: required fields, name length 1-255, known issue type and mode,
    non-empty condition and description, UUID id, unique id."""
    required = ("id", "name", "issue_type", "trigger_condition", "action_description", "mode", "is_active", "created_at")
    checks = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in required] + [
        F.when(F.col("name").isNotNull() & ~F.length("name").between(1, 255), F.lit("name_length")),
        F.when(F.col("issue_type").isNotNull() & ~F.col("issue_type").isin(*RULE_ISSUE_TYPES), F.lit("issue_type")),
        F.when(F.col("mode").isNotNull() & ~F.col("mode").isin(*RULE_MODES), F.lit("mode")),
        F.when(F.length("trigger_condition") == 0, F.lit("trigger_condition_empty")),
        F.when(F.length("action_description") == 0, F.lit("action_description_empty")),
        F.when(F.col("id").isNotNull() & ~F.col("id").rlike(UUID_RE), F.lit("id_format")),
        F.when(F.col("id").isNotNull() & _duplicate("id"), F.lit("duplicate_id")),
    ]
    return rules.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*checks)))))


def capture_checks(captures: DataFrame, connections: DataFrame, issues: DataFrame) -> DataFrame:
    """Plan captures with ``reasons``: required fields, UUID ids, known plan type, parsable document,
    and foreign keys to a registered connection and an existing issue (semi-joins, no driver lookups)."""
    conn = connections.select(F.col("id").alias("connection_id")).distinct().withColumn("_conn", F.lit(True))
    iss = issues.select(F.col("id").alias("issue_id")).distinct().withColumn("_iss", F.lit(True))
    c = captures.join(conn, "connection_id", "left").join(iss, "issue_id", "left")
    required = ("capture_id", "connection_id", "query_text", "plan_json", "captured_at")
    checks = [F.when(F.col(x).isNull(), F.lit(f"required:{x}")) for x in required] + [
        F.when(F.length("query_text") == 0, F.lit("query_text_empty")),
        F.when(F.col("connection_id").isNotNull() & ~F.col("connection_id").rlike(UUID_RE), F.lit("connection_id_format")),
        F.when(F.col("issue_id").isNotNull() & ~F.col("issue_id").rlike(UUID_RE), F.lit("issue_id_format")),
        F.when(F.col("plan_type").isNotNull() & ~F.col("plan_type").isin(*PLAN_TYPES), F.lit("plan_type")),
        F.when(F.col("plan_json").isNotNull() & parse_json(F.col("plan_json")).isNull(), F.lit("plan_json")),
        F.when(F.col("connection_id").isNotNull() & F.col("_conn").isNull(), F.lit("unknown_connection")),
        F.when(F.col("issue_id").isNotNull() & F.col("_iss").isNull(), F.lit("unknown_issue")),
        F.when(F.col("capture_id").isNotNull() & _duplicate("capture_id"), F.lit("duplicate_id")),
    ]
    out = c.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*checks)))))
    return out.select(*captures.columns, "reasons")


VALIDATE_RULES_SQL = r"""
WITH c AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM remediation_rules),
r AS (SELECT id, list_sort(list_distinct(list_filter([
        CASE WHEN id IS NULL THEN 'required:id' END,
        CASE WHEN name IS NULL THEN 'required:name' END,
        CASE WHEN issue_type IS NULL THEN 'required:issue_type' END,
        CASE WHEN trigger_condition IS NULL THEN 'required:trigger_condition' END,
        CASE WHEN action_description IS NULL THEN 'required:action_description' END,
        CASE WHEN mode IS NULL THEN 'required:mode' END,
        CASE WHEN is_active IS NULL THEN 'required:is_active' END,
        CASE WHEN created_at IS NULL THEN 'required:created_at' END,
        CASE WHEN length(name) NOT BETWEEN 1 AND 255 THEN 'name_length' END,
        CASE WHEN issue_type NOT IN ('slow_query', 'missing_index', 'deadlock', 'table_bloat', 'idle_connections',
                                     'lock_contention', 'long_transaction', 'unused_index') THEN 'issue_type' END,
        CASE WHEN mode NOT IN ('auto', 'suggest', 'off') THEN 'mode' END,
        CASE WHEN length(trigger_condition) = 0 THEN 'trigger_condition_empty' END,
        CASE WHEN length(action_description) = 0 THEN 'action_description_empty' END,
        CASE WHEN NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'id_format' END,
        CASE WHEN n > 1 THEN 'duplicate_id' END], lambda x: x IS NOT NULL))) AS reasons
      FROM c)
SELECT id, reasons FROM r WHERE len(reasons) > 0
"""


# Roles a user may hold; new users are viewers.
USER_ROLES = ("db_viewer", "db_operator", "db_admin")
EMAIL_RE = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def user_checks(users: DataFrame) -> DataFrame:
    """Users with ``reasons``: username of 3-100 characters, email shape, known role, and unique
    username and email."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in ("id", "username", "email", "role")] + [
        F.when(F.col("username").isNotNull() & ~F.length("username").between(3, 100), F.lit("username_length")),
        F.when(F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_RE), F.lit("email_format")),
        F.when(F.col("role").isNotNull() & ~F.col("role").isin(*USER_ROLES), F.lit("role")),
        F.when(F.col("username").isNotNull() & _duplicate("username"), F.lit("duplicate_username")),
        F.when(F.col("email").isNotNull() & _duplicate("email"), F.lit("duplicate_email")),
    ]
    return users.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*checks)))))


VALIDATE_PLAN_CAPTURES_SQL = r"""
WITH c AS (SELECT p.*, count(*) OVER (PARTITION BY capture_id) AS n,
                  p.connection_id IN (SELECT id FROM db_connections) AS conn_ok,
                  p.issue_id IN (SELECT id FROM detected_issues) AS issue_ok
           FROM plan_captures p),
r AS (SELECT capture_id, list_sort(list_distinct(list_filter([
        CASE WHEN capture_id IS NULL THEN 'required:capture_id' END,
        CASE WHEN connection_id IS NULL THEN 'required:connection_id' END,
        CASE WHEN query_text IS NULL THEN 'required:query_text' END,
        CASE WHEN plan_json IS NULL THEN 'required:plan_json' END,
        CASE WHEN captured_at IS NULL THEN 'required:captured_at' END,
        CASE WHEN length(query_text) = 0 THEN 'query_text_empty' END,
        CASE WHEN NOT regexp_full_match(connection_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'connection_id_format' END,
        CASE WHEN NOT regexp_full_match(issue_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'issue_id_format' END,
        CASE WHEN plan_type NOT IN ('before_fix', 'after_fix') THEN 'plan_type' END,
        CASE WHEN plan_json IS NOT NULL AND try_cast(plan_json AS JSON) IS NULL THEN 'plan_json' END,
        CASE WHEN connection_id IS NOT NULL AND NOT conn_ok THEN 'unknown_connection' END,
        CASE WHEN issue_id IS NOT NULL AND NOT issue_ok THEN 'unknown_issue' END,
        CASE WHEN n > 1 THEN 'duplicate_id' END], lambda x: x IS NOT NULL))) AS reasons
      FROM c)
SELECT capture_id, reasons FROM r WHERE len(reasons) > 0
"""
