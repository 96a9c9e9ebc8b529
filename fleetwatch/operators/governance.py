"""Access audits, row policies and inventories of roles, grants and policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Role levels: a request is allowed when the caller's level is at least the route's.
ROLE_LEVELS = {"db_viewer": 1, "db_operator": 2, "db_admin": 3}


def _level(c):
    m = F.create_map(*[x for k, v in ROLE_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, c)


def authorize_requests(requests: DataFrame) -> DataFrame:
    """Mark each logged request with a required role as allowed or denied.

    Roles match exactly; a null, empty or unknown role is denied.
    """
    r = requests.filter(F.col("required_role").isNotNull())
    have, need = _level(F.col("role")), _level(F.col("required_role"))
    return r.select(
        "request_id", "role", "required_role", F.coalesce(have >= need, F.lit(False)).alias("allowed")
    )


def apply_row_policies(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Rows satisfying at least one policy predicate (SQL text); no policy publishes nothing.

    A filter for publishing, not an access barrier.
    """
    if not predicates:
        return df.limit(0)
    cond = None
    for p in predicates:
        e = F.coalesce(F.expr(p), F.lit(False))
        cond = e if cond is None else (cond | e)
    return df.filter(cond)


def current_access(snapshots: DataFrame, access: DataFrame) -> DataFrame:
    """Rows of ``access`` from the latest access snapshot of each connection, copies once.

    ``snapshots`` are the collected roles: every access snapshot holds at least the owner's,
    while it may have no grants or policies.
    """
    latest = snapshots.groupBy("connection_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return access.join(latest, ["connection_id", "snapshot_ts"]).select(access.columns).distinct()


def _owner(df: DataFrame) -> list[str]:
    """The column that tells the databases of a fleet apart; a listing of one database has none."""
    return [c for c in df.columns if c == "connection_id"]


def role_inventory(roles: DataFrame) -> DataFrame:
    """Roles not named like 'pg_%' (underscore is a wildcard), with their flags and expiry, by name."""
    return roles.where(~F.col("rolname").like("pg_%")).select(
        F.col("rolname").alias("role_name"),
        *_owner(roles),
        F.col("rolcanlogin").alias("can_login"),
        F.col("rolsuper").alias("is_superuser"),
        F.col("rolcreatedb").alias("can_create_db"),
        F.col("rolcreaterole").alias("can_create_role"),
        F.col("rolvaliduntil").alias("valid_until"),
    ).orderBy("role_name", *_owner(roles))


def grant_inventory(grants: DataFrame) -> DataFrame:
    """Table privileges outside pg_catalog and information_schema, by grantee and table."""
    names = ["grantee", "table_schema", "table_name", "privilege_type"]
    user_tables = grants.where(~F.col("table_schema").isin("pg_catalog", "information_schema"))
    return user_tables.select(*names, "is_grantable", *_owner(grants)).orderBy(*names, *_owner(grants), "is_grantable")


def policy_inventory(policies: DataFrame) -> DataFrame:
    """Row security policies with roles, command and predicates, by table and policy name."""
    names = ["schemaname", "tablename", "policyname"]
    return policies.select(*names, *_owner(policies), "permissive", "roles", "cmd", "qual", "with_check").orderBy(*names, *_owner(policies))


_LATEST_ACCESS = "(SELECT connection_id, max(snapshot_ts) AS snapshot_ts FROM pg_roles GROUP BY connection_id)"

ROLE_INVENTORY_SQL = f"""
SELECT DISTINCT rolname AS role_name, connection_id, rolcanlogin AS can_login, rolsuper AS is_superuser, rolcreatedb AS can_create_db,
       rolcreaterole AS can_create_role, rolvaliduntil AS valid_until
FROM pg_roles JOIN {_LATEST_ACCESS} USING (connection_id, snapshot_ts) WHERE rolname NOT LIKE 'pg_%'
"""

GRANT_INVENTORY_SQL = f"""
SELECT DISTINCT grantee, table_schema, table_name, privilege_type, is_grantable, connection_id
FROM pg_table_grants JOIN {_LATEST_ACCESS} USING (connection_id, snapshot_ts)
WHERE table_schema NOT IN ('pg_catalog', 'information_schema')
"""

POLICY_INVENTORY_SQL = f"""
SELECT DISTINCT schemaname, tablename, policyname, connection_id, permissive, roles, cmd, qual, with_check
FROM pg_policies JOIN {_LATEST_ACCESS} USING (connection_id, snapshot_ts)
"""

AUTHORIZE_REQUESTS_SQL = """
SELECT request_id, role, required_role,
       coalesce((CASE role WHEN 'db_viewer' THEN 1 WHEN 'db_operator' THEN 2 WHEN 'db_admin' THEN 3 END)
                >= (CASE required_role WHEN 'db_viewer' THEN 1 WHEN 'db_operator' THEN 2 WHEN 'db_admin' THEN 3 END),
                false) AS allowed
FROM api_requests WHERE required_role IS NOT NULL
"""

# The row policies the published ledger view applies: critical issues, and open manual issues.
LEDGER_ROW_POLICIES = ["severity = 'critical'", "source = 'manual' AND NOT is_resolved"]

APPLY_ROW_POLICIES_SQL = """
SELECT id, connection_id, issue_type, severity, is_resolved, detected_at FROM detected_issues
WHERE coalesce(severity = 'critical', false) OR coalesce(source = 'manual' AND NOT is_resolved, false)
"""
