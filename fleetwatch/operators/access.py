"""What login roles may really do on each table, from grants, superuser rights and row policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.governance import current_access

SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")
TABLE_PRIVILEGES = ("DELETE", "INSERT", "REFERENCES", "SELECT", "TRIGGER", "TRUNCATE", "UPDATE")


def effective_access(roles: DataFrame, grants: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per login role and table on which it holds a privilege, in each database's latest access snapshot.

    A role holds what is granted to it or to PUBLIC; a superuser holds every table privilege
    on every table that grants or policies name.  Roles that can't log in or have expired
    by the snapshot are left out, and so is membership in other roles, which isn't collected.
    ``only_public`` marks access without a grant of the role's own, ``row_limited`` access
    to a table with row policies; neither applies to superusers.

    Grants are gathered by table and grantee first, so a role meets each table once
    and not once for every privilege.
    """
    table = ["connection_id", "table_schema", "table_name"]
    logins = current_access(roles, roles).where(
        F.col("rolcanlogin") & (F.col("rolvaliduntil").isNull() | (F.col("rolvaliduntil") > F.col("snapshot_ts")))
    ).select("connection_id", "snapshot_ts", "rolname", "rolsuper").distinct()
    granted = (
        current_access(roles, grants)
        .where(~F.col("table_schema").isin(*SYSTEM_SCHEMAS))
        .groupBy(*table, "grantee")
        .agg(F.collect_set("privilege_type").alias("privileges"))
    )
    limited = (
        current_access(roles, policies)
        .where(~F.col("schemaname").isin(*SYSTEM_SCHEMAS))
        .select("connection_id", F.col("schemaname").alias("table_schema"), F.col("tablename").alias("table_name"))
    )
    none = F.array().cast("array<string>")
    tables = (
        granted.select(*table, F.when(F.col("grantee") == "PUBLIC", F.col("privileges")).alias("open"), F.lit(False).alias("limited"))
        .unionByName(limited.select(*table, F.lit(None).cast("array<string>").alias("open"), F.lit(True).alias("limited")))
        .groupBy(*table)
        .agg(F.first("open", ignorenulls=True).alias("open"), F.max("limited").alias("limited"))
    )

    full = F.when(F.col("rolsuper"), F.array(*map(F.lit, TABLE_PRIVILEGES))).otherwise(none)
    role = ["connection_id", "snapshot_ts", "rolname", "rolsuper"]
    shared = (
        logins.join(tables, "connection_id")
        .where(F.col("rolsuper") | F.col("open").isNotNull())
        .select(*role, "table_schema", "table_name", "limited", F.concat(full, F.coalesce("open", none)).alias("privileges"), F.lit(False).alias("own"))
    )
    own = (
        logins.join(granted.withColumnRenamed("grantee", "rolname"), ["connection_id", "rolname"])
        .join(tables, table)
        .select(*role, "table_schema", "table_name", "limited", "privileges", F.lit(True).alias("own"))
    )
    return (
        shared.unionByName(own)
        .groupBy(*role, "table_schema", "table_name", "limited")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("privileges")))).alias("privileges"), F.max("own").alias("own"))
        .select(
            "connection_id", "snapshot_ts", "rolname", "table_schema", "table_name", "privileges",
            (~F.col("rolsuper") & ~F.col("own")).alias("only_public"),
            (~F.col("rolsuper") & F.col("limited")).alias("row_limited"),
        )
    )


EFFECTIVE_ACCESS_SQL = """
WITH latest AS (SELECT connection_id, max(snapshot_ts) AS snapshot_ts FROM pg_roles GROUP BY connection_id),
r AS (SELECT DISTINCT connection_id, snapshot_ts, rolname, rolsuper FROM pg_roles JOIN latest USING (connection_id, snapshot_ts)
      WHERE rolcanlogin AND (rolvaliduntil IS NULL OR rolvaliduntil > snapshot_ts)),
g AS (SELECT connection_id, table_schema AS s, table_name AS t, grantee, privilege_type
      FROM pg_table_grants JOIN latest USING (connection_id, snapshot_ts)),
p AS (SELECT DISTINCT connection_id, schemaname AS s, tablename AS t FROM pg_policies JOIN latest USING (connection_id, snapshot_ts)),
named AS (SELECT connection_id, s, t FROM g UNION SELECT connection_id, s, t FROM p)
SELECT r.connection_id, snapshot_ts, rolname, n.s AS table_schema, n.t AS table_name,
       list_sort(list_distinct(list_concat(
         coalesce(list(privilege_type) FILTER (privilege_type IS NOT NULL), []),
         CASE WHEN rolsuper THEN ['DELETE', 'INSERT', 'REFERENCES', 'SELECT', 'TRIGGER', 'TRUNCATE', 'UPDATE'] ELSE [] END))) AS privileges,
       NOT rolsuper AND NOT bool_or(coalesce(grantee = rolname, false)) AS only_public,
       NOT rolsuper AND bool_or(p.s IS NOT NULL) AS row_limited
FROM r JOIN named n USING (connection_id)
LEFT JOIN g ON g.connection_id = r.connection_id AND g.s = n.s AND g.t = n.t AND grantee IN (rolname, 'PUBLIC')
LEFT JOIN p ON p.connection_id = r.connection_id AND p.s = n.s AND p.t = n.t
WHERE n.s NOT IN ('pg_catalog', 'information_schema')
GROUP BY r.connection_id, snapshot_ts, rolname, rolsuper, n.s, n.t
HAVING rolsuper OR count(privilege_type) > 0
"""
