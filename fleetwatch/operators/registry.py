"""Registry changes as set operations: status updates, audits, cascading deletes, loads and patches.

Each operation maps a table (and a batch of changes) to the table's next
version; keyed lookups are joins, and per-key "latest" choices are ``max_by``
aggregates that Spark combines partially before the shuffle, so a connection
with very many probes sends one partial row per partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

UNREADABLE_NOTE = "no source could be read"
SECRET_COLUMNS = ("password_encrypted",)


# ---------------------------------------------------------------- status from probes


def connection_status(connections: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The registry after applying each connection's latest scan probe.

    A probe succeeds when the snapshot read at least one source.  Success sets
    'active' and last_checked_at (keeping last_error); failure sets 'error' and
    last_error (keeping last_checked_at).  At equal times a failure wins.
    Paused connections and those without probes keep their values.
    """
    probes = snapshots.select(
        "connection_id", "snapshot_ts", (F.size(F.coalesce("sources_read", F.array())) > 0).alias("ok")
    )
    latest = probes.groupBy("connection_id").agg(
        F.max_by(F.struct("snapshot_ts", "ok"), F.struct(F.col("snapshot_ts"), ~F.col("ok"))).alias("p")
    )
    j = connections.join(latest.withColumnRenamed("connection_id", "id"), "id", "left")
    applies = F.col("p").isNotNull() & (F.col("status") != "paused")
    ok = F.col("p.ok")
    out = []
    for c in connections.columns:
        if c == "status":
            out.append(F.when(applies, F.when(ok, "active").otherwise("error")).otherwise(F.col(c)).alias(c))
        elif c == "last_checked_at":
            out.append(F.when(applies & ok, F.col("p.snapshot_ts")).otherwise(F.col(c)).alias(c))
        elif c == "last_error":
            out.append(F.when(applies & ~ok, F.lit(UNREADABLE_NOTE)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


# ---------------------------------------------------------------- audit


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text of a timestamp: seconds, a fraction only when non-zero (trailing zeros
    dropped), and the '+00:00' offset, as a JSON row image shows it."""
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def _image(df: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    fields = []
    for c in cols:
        v = F.col(f"{prefix}.{c}")
        if isinstance(df.schema[c].dataType, TimestampType):
            v = iso_utc(v)
        fields.append(v.alias(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def audit_changes(before: DataFrame, after: DataFrame, table_name: str, actor: str | None, key: str = "id") -> DataFrame:
    """Audit rows for every key whose row differs between two versions of a table.

    'UPDATE' when both versions hold the key and any column differs (nulls
    compare equal), 'INSERT' / 'DELETE' when only one does.  Images are JSON
    objects of all columns except secrets, nulls kept, times as ISO-8601 UTC.
    """
    cols = [c for c in before.columns if c not in SECRET_COLUMNS]
    j = before.alias("o").join(after.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    differs = F.lit(False)
    for c in before.columns:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    has_o, has_n = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    op = F.when(has_o & has_n, "UPDATE").when(has_n, "INSERT").otherwise("DELETE")
    return j.filter(differs).select(
        F.lit(table_name).alias("table_name"),
        op.alias("operation"),
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias("record_id"),
        F.when(has_o, _image(before, cols, "o")).alias("old_data"),
        F.when(has_n, _image(before, cols, "n")).alias("new_data"),
        F.lit(actor).cast("string").alias("changed_by"),
    )


def audit_admin_events(events: DataFrame) -> DataFrame:
    """Audit rows for administrative events: grants and restores; revokes are not audited.

    ``events``: kind ('grant', 'revoke' or 'restore'), record (role name or
    backup id), details (JSON text), actor, ts.  A grant becomes an INSERT on
    'role_grants' with the role as record; a restore an UPDATE on
    'backup_history' with the backup id as record.
    """
    e = events.filter(F.col("kind").isin("grant", "restore"))
    return e.select(
        F.md5(F.concat_ws("|", "kind", "record", F.col("ts").cast("string"))).alias("id"),
        F.when(F.col("kind") == "grant", "role_grants").otherwise("backup_history").alias("table_name"),
        F.when(F.col("kind") == "grant", "INSERT").otherwise("UPDATE").alias("operation"),
        F.col("record").alias("record_id"),
        F.lit(None).cast("string").alias("old_data"),
        F.col("details").alias("new_data"),
        F.col("actor").alias("changed_by"),
        F.col("ts").alias("changed_at"),
    )


# ---------------------------------------------------------------- cascading delete


def cascade_delete(
    connections: DataFrame, issues: DataFrame, actions: DataFrame, plans: DataFrame, ids: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete connections (``ids``: one column ``id``) with everything that depends on them.

    Removes the connections, their issues, the actions of those issues and
    their plan captures; remaining captures that point at a removed issue get
    a null issue_id.  Every step is an anti or semi join against the removed
    keys.  Returns (next versions of the four tables, per-table counts of
    deleted and nulled rows).
    """
    gone = ids.select(F.col("id").alias("connection_id")).distinct()
    gone_issues = issues.join(gone, "connection_id", "left_semi").select(F.col("id").alias("issue_id"))
    nxt = {
        "db_connections": connections.join(gone.withColumnRenamed("connection_id", "id"), "id", "left_anti"),
        "detected_issues": issues.join(gone, "connection_id", "left_anti"),
        "remediation_actions": actions.join(gone_issues, "issue_id", "left_anti"),
    }
    kept_plans = plans.join(gone, "connection_id", "left_anti")
    flagged = kept_plans.join(
        gone_issues.withColumn("_gone", F.lit(True)), "issue_id", "left"
    )
    nxt["plan_captures"] = flagged.withColumn(
        "issue_id", F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col("issue_id"))
    ).select(*plans.columns)

    def count(df: DataFrame, name: str, nulled: Column | None = None) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_deleted") if nulled is None else F.lit(0).cast("long").alias("rows_deleted"),
            (F.lit(0).cast("long") if nulled is None else F.count_if(nulled)).alias("rows_nulled"),
        )

    counts = (
        count(connections.join(gone.withColumnRenamed("connection_id", "id"), "id", "left_semi"), "db_connections")
        .unionByName(count(issues.join(gone, "connection_id", "left_semi"), "detected_issues"))
        .unionByName(count(actions.join(gone_issues, "issue_id", "left_semi"), "remediation_actions"))
    )
    plan_counts = plans.join(gone.withColumn("_del", F.lit(True)), "connection_id", "left").join(
        gone_issues.withColumn("_gone", F.lit(True)), "issue_id", "left"
    ).agg(
        F.lit("plan_captures").alias("table_name"),
        F.count_if(F.col("_del").isNotNull()).alias("rows_deleted"),
        F.count_if(F.col("_del").isNull() & F.col("_gone").isNotNull()).alias("rows_nulled"),
    )
    counts = counts.unionByName(plan_counts).select(
        "table_name", F.col("rows_deleted").cast("long"), F.col("rows_nulled").cast("long")
    )
    return nxt, counts


# ---------------------------------------------------------------- loads and patches


def register_connections(connections: DataFrame, new: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Add new connections (unseen ids); each starts 'active' if its probe succeeded, else 'error'.

    ``probes``: id, ok (boolean), error.  Connections without a probe start
    'error' with a note.
    """
    n = new.join(connections.select("id"), "id", "left_anti")
    if probes is not None:
        n = n.join(probes.select("id", "ok", "error"), "id", "left")
    else:
        n = n.withColumn("ok", F.lit(None).cast("boolean")).withColumn("error", F.lit(None).cast("string"))
    n = n.withColumn("status", F.when(F.col("ok"), "active").otherwise("error")).withColumn(
        "last_error", F.when(F.col("ok"), F.lit(None).cast("string")).otherwise(F.coalesce("error", F.lit("connection not probed")))
    )
    for c in connections.columns:
        if c not in n.columns:
            n = n.withColumn(c, F.lit(None).cast(connections.schema[c].dataType))
    return connections.unionByName(n.select(*connections.columns))


def register_rules(rules: DataFrame, new: DataFrame) -> DataFrame:
    """Add new rules (unseen ids); the mode defaults to 'suggest' and rules start active."""
    n = new.join(rules.select("id"), "id", "left_anti")
    if "mode" not in n.columns:
        n = n.withColumn("mode", F.lit(None).cast("string"))
    if "is_active" not in n.columns:
        n = n.withColumn("is_active", F.lit(None).cast("boolean"))
    n = n.withColumn("mode", F.coalesce("mode", F.lit("suggest"))).withColumn("is_active", F.coalesce("is_active", F.lit(True)))
    for c in rules.columns:
        if c not in n.columns:
            n = n.withColumn(c, F.lit(None).cast(rules.schema[c].dataType))
    return rules.unionByName(n.select(*rules.columns))


def register_users(users: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add users as viewers unless the username or the email exists (or repeats in the batch).

    Returns (next users table, refused rows with reason).
    """
    n = new
    if "role" not in n.columns:
        n = n.withColumn("role", F.lit(None).cast("string"))
    n = n.withColumn("role", F.coalesce("role", F.lit("db_viewer")))
    by_name = n.join(users.select("username"), "username", "left_anti")
    by_mail = by_name.join(users.select("email"), "email", "left_anti")
    # inside the batch, the first row of a username or email wins
    dup_u = by_mail.groupBy("username").agg(F.min("id").alias("id"))
    first = by_mail.join(dup_u, ["username", "id"], "left_semi")
    dup_e = first.groupBy("email").agg(F.min("id").alias("id"))
    ok = first.join(dup_e, ["email", "id"], "left_semi")
    refused = n.join(ok.select("id"), "id", "left_anti").withColumn("reason", F.lit("username or email exists"))
    return users.unionByName(ok.select(*users.columns), allowMissingColumns=True), refused


def patch_rows(table: DataFrame, patches: DataFrame, key: str = "id", ts: str = "ts") -> DataFrame:
    """Keyed partial updates: for each column the latest non-null patch wins; null keeps the old value."""
    cols = [c for c in patches.columns if c not in (key, ts) and c in table.columns]
    latest = patches.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ts))).alias(f"_p_{c}") for c in cols]
    )
    j = table.join(latest, key, "left")
    return j.select(
        *[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in table.columns]
    )


def delete_issues(
    issues: DataFrame, actions: DataFrame, plans: DataFrame, ids: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete issues (``ids``: column ``id``): their actions go with them, plan captures keep a null issue_id."""
    gone = ids.select(F.col("id").alias("issue_id")).distinct()
    flagged = plans.join(gone.withColumn("_gone", F.lit(True)), "issue_id", "left")
    nxt = {
        "detected_issues": issues.join(gone.withColumnRenamed("issue_id", "id"), "id", "left_anti"),
        "remediation_actions": actions.join(gone, "issue_id", "left_anti"),
        "plan_captures": flagged.withColumn(
            "issue_id", F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col("issue_id"))
        ).select(*plans.columns),
    }
    counts = (
        issues.join(gone.withColumnRenamed("issue_id", "id"), "id", "left_semi")
        .agg(F.lit("detected_issues").alias("table_name"), F.count(F.lit(1)).alias("rows_deleted"), F.lit(0).cast("long").alias("rows_nulled"))
        .unionByName(actions.join(gone, "issue_id", "left_semi").agg(
            F.lit("remediation_actions").alias("table_name"), F.count(F.lit(1)).alias("rows_deleted"), F.lit(0).cast("long").alias("rows_nulled")))
        .unionByName(flagged.agg(
            F.lit("plan_captures").alias("table_name"), F.lit(0).cast("long").alias("rows_deleted"),
            F.count_if(F.col("_gone").isNotNull()).alias("rows_nulled")))
    )
    return nxt, counts


def purge_resolved_issues(
    issues: DataFrame, actions: DataFrame, plans: DataFrame, cutoff: dt.datetime
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete issues resolved before ``cutoff`` with their actions; plan captures stay, without the issue.

    Returns the next versions of the three tables and one row (``table_name, row_id, change``)
    for each row that is deleted or detached.  A second run with the same cutoff finds none.
    """
    old = issues.where(F.col("is_resolved") & (F.col("resolved_at") < F.lit(cutoff))).select("id")
    nxt, _ = delete_issues(issues, actions, plans, old)
    gone = old.select(F.col("id").alias("issue_id"))

    def touched(df: DataFrame, name: str, key: str, change: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.lit(change).alias("change"))

    rows = touched(old, "detected_issues", "id", "deleted")
    rows = rows.unionByName(touched(actions.join(gone, "issue_id", "left_semi"), "remediation_actions", "id", "deleted"))
    return nxt, rows.unionByName(touched(plans.join(gone, "issue_id", "left_semi"), "plan_captures", "capture_id", "detached"))


def delete_rules(rules: DataFrame, actions: DataFrame, ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rules (``ids``: column ``id``); the actions they logged stay, with a null rule_id."""
    gone = ids.select(F.col("id").alias("rule_id")).distinct()
    flagged = actions.join(gone.withColumn("_gone", F.lit(True)), "rule_id", "left")
    nxt = {
        "remediation_rules": rules.join(gone.withColumnRenamed("rule_id", "id"), "id", "left_anti"),
        "remediation_actions": flagged.withColumn(
            "rule_id", F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col("rule_id"))
        ).select(*actions.columns),
    }
    counts = rules.join(gone.withColumnRenamed("rule_id", "id"), "id", "left_semi").agg(
        F.lit("remediation_rules").alias("table_name"), F.count(F.lit(1)).alias("rows_deleted"), F.lit(0).cast("long").alias("rows_nulled")
    ).unionByName(flagged.agg(
        F.lit("remediation_actions").alias("table_name"), F.lit(0).cast("long").alias("rows_deleted"),
        F.count_if(F.col("_gone").isNotNull()).alias("rows_nulled")))
    return nxt, counts


def delete_backups(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Backup history without the given backup ids (``ids``: column ``id``)."""
    return history.join(ids.select("id").distinct(), "id", "left_anti")


CONNECTION_STATUS_SQL = """
WITH p AS (SELECT connection_id,
                  arg_max(struct_pack(ts := snapshot_ts, ok := len(coalesce(sources_read, [])) > 0),
                          (snapshot_ts, len(coalesce(sources_read, [])) = 0)) AS p
           FROM scan_snapshots GROUP BY connection_id)
SELECT c.id,
       CASE WHEN p.p IS NOT NULL AND c.status <> 'paused' THEN CASE WHEN p.p.ok THEN 'active' ELSE 'error' END
            ELSE c.status END AS status,
       CASE WHEN p.p IS NOT NULL AND c.status <> 'paused' AND p.p.ok THEN p.p.ts ELSE c.last_checked_at END
         AS last_checked_at,
       CASE WHEN p.p IS NOT NULL AND c.status <> 'paused' AND NOT p.p.ok THEN 'no source could be read'
            ELSE c.last_error END AS last_error
FROM db_connections c LEFT JOIN p ON p.connection_id = c.id
"""

# The registered cascade deletes the connections whose status is 'error'.
CASCADE_DELETE_CONNECTIONS_SQL = """
WITH gone AS (SELECT DISTINCT id FROM db_connections WHERE status = 'error'),
gi AS (SELECT id FROM detected_issues WHERE connection_id IN (SELECT id FROM gone))
SELECT 'db_connections' AS table_name, (SELECT count(*) FROM db_connections WHERE id IN (SELECT id FROM gone)) AS rows_deleted,
       CAST(0 AS BIGINT) AS rows_nulled
UNION ALL
SELECT 'detected_issues', (SELECT count(*) FROM detected_issues WHERE connection_id IN (SELECT id FROM gone)), 0
UNION ALL
SELECT 'remediation_actions', (SELECT count(*) FROM remediation_actions WHERE issue_id IN (SELECT id FROM gi)), 0
UNION ALL
SELECT 'plan_captures', (SELECT count(*) FROM plan_captures WHERE connection_id IN (SELECT id FROM gone)),
       (SELECT count(*) FROM plan_captures WHERE connection_id NOT IN (SELECT id FROM gone) AND issue_id IN (SELECT id FROM gi))
"""

PURGE_RESOLVED_ISSUES_SQL = """
WITH gone AS (SELECT id FROM detected_issues WHERE is_resolved AND resolved_at < TIMESTAMP '2026-02-01 00:00:00')
SELECT 'detected_issues' AS table_name, id AS row_id, 'deleted' AS change FROM gone
UNION ALL SELECT 'remediation_actions', id, 'deleted' FROM remediation_actions WHERE issue_id IN (SELECT id FROM gone)
UNION ALL SELECT 'plan_captures', capture_id, 'detached' FROM plan_captures WHERE issue_id IN (SELECT id FROM gone)
"""
