"""Ledger, registry and rule reports for the dashboards.

Ordered listings with a limit use ``orderBy().limit()``, which Spark runs as a
distributed top-k (each partition keeps its best n, then one merge of n rows
per partition); the rank column is numbered over those n rows only.  Listings
of a whole registry (one row per monitored database or per rule) are numbered
with a window over the registry, whose size is bounded by the fleet.  Joins of
a large table with a small one aggregate the large side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.numeric import intdiv, micros_between, pct_2dp_exact


def ranked_top(df: DataFrame, order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (all rows when ``n`` is None), numbered from 1."""
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _open(issues: DataFrame) -> DataFrame:
    return issues.filter(F.col("is_resolved") == F.lit(False))


# ---------------------------------------------------------------- issue ledger


def recent_issues(issues: DataFrame, severity: str | None = None, n: int = 100) -> DataFrame:
    """Newest issues, open or resolved; severity 'all' or None means no filter."""
    if severity is not None and severity != "all":
        issues = issues.filter(F.col("severity") == severity)
    cols = ["id", "connection_id", "issue_type", "severity", "title", "affected_table", "is_resolved", "detected_at", "resolved_at"]
    top = ranked_top(issues.select(*cols), [F.col("detected_at").desc(), F.col("id").asc()], n)
    return top.select("rank", *cols)


def issue_summary(issues: DataFrame, connection_id: str | None = None) -> DataFrame:
    """By type and severity: total, resolved, open and mean fractional minutes to resolve (2 decimals)."""
    if connection_id is not None:
        issues = issues.filter(F.col("connection_id") == connection_id)
    mins = micros_between(F.col("resolved_at"), F.col("detected_at")).cast("decimal(38,0)")
    g = issues.groupBy("issue_type", "severity").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_resolved")).alias("resolved"),
        F.count_if(~F.col("is_resolved")).alias("open"),
        F.sum(mins).alias("_us"),
        F.count(mins).alias("_n"),
    )
    # Hundredths of a minute by whole-number division, halves away from zero.
    unit = (F.col("_n") * 600_000).cast("decimal(35,0)")
    size = intdiv(F.abs("_us").cast("decimal(35,0)") * 2 + unit, unit * 2)
    avg = F.when(F.col("_n") > 0, F.when(F.col("_us") < 0, -size).otherwise(size) / 100)
    return g.select("issue_type", "severity", "total", "resolved", "open", avg.cast("double").alias("avg_resolution_mins"))


def ledger_as_of(issues: DataFrame) -> Column:
    """The latest detection time of the ledger, as a scalar column (the default report time)."""
    return issues.select(F.max("detected_at")).scalar()


def issue_trend_24h(issues: DataFrame, as_of: Column | str | None = None, connection_id: str | None = None) -> DataFrame:
    """Issues per connection and UTC hour from 24 hours before ``as_of`` on (no upper bound)."""
    t = _as_ts(as_of, issues)
    rows = issues.filter(F.col("detected_at") >= t - F.expr("INTERVAL 24 HOURS"))
    if connection_id is not None:
        rows = rows.filter(F.col("connection_id") == connection_id)
    return rows.groupBy("connection_id", F.date_trunc("hour", "detected_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("issue_count"),
        F.count_if(F.col("severity") == "critical").alias("critical_count"),
        F.count_if(F.col("is_resolved")).alias("resolved_count"),
    )


def _as_ts(as_of: Column | str | None, issues: DataFrame) -> Column:
    if as_of is None:
        return ledger_as_of(issues)
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return as_of


def open_penalty_counts(issues: DataFrame) -> DataFrame:
    """Per connection, open issues: all, critical, and the stored score's three weight classes."""
    sev = F.col("severity")
    return _open(issues).groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("open_issues"),
        F.count_if(sev == "critical").alias("critical_issues"),
        F.count_if(sev.isin("critical", "high")).alias("c"),
        F.count_if(sev.isin("warning", "medium")).alias("w"),
        F.count_if(sev.isin("info", "low")).alias("i"),
    )


def _stored_score() -> Column:
    c, w, i = (F.coalesce(F.col(x), F.lit(0)) for x in ("c", "w", "i"))
    return F.greatest(F.lit(0), F.lit(100) - c * 15 - w * 5 - i).cast("int")


def stored_health_score(connections: DataFrame, issues: DataFrame) -> DataFrame:
    """Per registered connection: max(0, 100 - 15(critical+high) - 5(warning+medium) - (info+low)) over open issues."""
    reg = connections.select(F.col("id").alias("connection_id"))
    return reg.join(open_penalty_counts(issues), "connection_id", "left").select(
        "connection_id", _stored_score().alias("health_score")
    )


def connection_health(connections: DataFrame, issues: DataFrame) -> DataFrame:
    """Every registered connection with open and open-critical counts and its stored score."""
    reg = connections.select(
        F.col("id").alias("connection_id"), "name", "db_type", "status", "last_checked_at"
    )
    j = reg.join(open_penalty_counts(issues), "connection_id", "left")
    return j.select(
        "connection_id",
        "name",
        "db_type",
        "status",
        "last_checked_at",
        F.coalesce("open_issues", F.lit(0)).cast("long").alias("open_issues"),
        F.coalesce("critical_issues", F.lit(0)).cast("long").alias("critical_issues"),
        _stored_score().alias("health_score"),
    )


def open_severity_counts(issues: DataFrame) -> DataFrame:
    """Open issues of the whole ledger by exact severity."""
    return _open(issues).groupBy("severity").agg(F.count(F.lit(1)).alias("open_count"))


def fleet_summary(connections: DataFrame, issues: DataFrame) -> DataFrame:
    """Databases, engines, open alerts (critical + warning + info) and the dashboard score."""
    reg = connections.agg(
        F.count(F.lit(1)).alias("database_count"), F.count_distinct("db_type").alias("engine_count")
    )
    sev = F.col("severity")
    # one scalar subquery returning the three open counts of the ledger
    alerts = _open(issues).select(
        F.struct(
            F.count_if(sev == "critical").alias("c"),
            F.count_if(sev == "warning").alias("w"),
            F.count_if(sev == "info").alias("i"),
        )
    ).scalar()
    one = reg.select("database_count", "engine_count", alerts.alias("a")).select(
        "database_count", "engine_count", "a.c", "a.w", "a.i"
    )
    return one.select(
        "database_count",
        "engine_count",
        (F.col("c") + F.col("w") + F.col("i")).cast("long").alias("active_alerts"),
        F.greatest(F.lit(0), F.lit(100) - F.col("c") * 15 - F.col("w") * 5 - F.col("i")).cast("int").alias("health_score"),
        F.lit(None).cast("double").alias("avg_latency_ms"),
    )


# ---------------------------------------------------------------- registry


def connection_list(connections: DataFrame) -> DataFrame:
    """The registry without the secret column, newest first, numbered."""
    cols = [c for c in connections.columns if c != "password_encrypted"]
    r = ranked_top(connections.select(*cols), [F.col("created_at").desc(), F.col("id").asc()], None)
    return r.select("rank", *cols)


def cluster_status(connections: DataFrame) -> DataFrame:
    """Display name (first non-empty of name, db_name, 'cluster-<id>') and healthy/warning status."""
    def nonempty(c: str) -> Column:
        return F.when(F.length(F.col(c)) > 0, F.col(c))

    return connections.select(
        "id",
        F.coalesce(nonempty("name"), nonempty("db_name"), F.concat(F.lit("cluster-"), F.col("id"))).alias("display_name"),
        F.when(F.col("status") == "active", "healthy").otherwise("warning").alias("status"),
        F.array(F.col("name")).alias("names"),
    )


def connection_availability(connections: DataFrame) -> DataFrame:
    """Active connections, all connections and the active percentage (0 for an empty registry)."""
    g = connections.agg(
        F.count_if(F.col("status") == "active").alias("active"), F.count(F.lit(1)).alias("total")
    )
    return g.select(
        "active",
        "total",
        F.when(F.col("total") > 0, F.col("active") * 100.0 / F.col("total")).otherwise(F.lit(0.0)).alias("active_pct"),
    )


# ---------------------------------------------------------------- rules and actions


def rule_list(rules: DataFrame) -> DataFrame:
    """All rules, newest first, numbered."""
    r = ranked_top(rules, [F.col("created_at").desc(), F.col("id").asc()], None)
    return r.select("rank", *rules.columns)


def rule_counts(rules: DataFrame) -> DataFrame:
    """Active rules (any mode) and rules in suggest mode (active or not)."""
    return rules.agg(
        F.count_if(F.col("is_active")).alias("active_rules"),
        F.count_if(F.col("mode") == "suggest").alias("suggest_rules"),
    )


def rule_effectiveness(rules: DataFrame, actions: DataFrame) -> DataFrame:
    """Per rule: logged actions, applied, failed and 100 * applied / all (2 decimals)."""
    per_rule = actions.filter(F.col("rule_id").isNotNull()).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.count_if(F.col("status") == "applied").alias("applied_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
    )
    j = rules.select(F.col("id").alias("rule_id"), "name", "issue_type", "mode", "is_active").join(
        per_rule, "rule_id", "left"
    )
    tot = F.coalesce("total_actions", F.lit(0)).cast("long")
    app = F.coalesce("applied_count", F.lit(0)).cast("long")
    return j.select(
        "rule_id",
        "name",
        "issue_type",
        "mode",
        "is_active",
        tot.alias("total_actions"),
        app.alias("applied_count"),
        F.coalesce("failed_count", F.lit(0)).cast("long").alias("failed_count"),
        pct_2dp_exact(app, tot).alias("success_rate"),
    )


def action_log(actions: DataFrame, issues: DataFrame, connections: DataFrame, rules: DataFrame, n: int = 100) -> DataFrame:
    """Newest actions with their issue, connection and rule details, keeping unmatched actions.

    Every lookup is by a unique id and keeps all actions, so the newest n are
    taken first and only those n rows are joined.
    """
    cols = ["id", "action_type", "status", "applied_at", "outcome_notes", "sql_applied", "issue_id", "rule_id"]
    top = ranked_top(actions.select(*cols), [F.col("applied_at").desc(), F.col("id").asc()], n)
    iss = issues.select(
        F.col("id").alias("issue_id"), "issue_type", "severity", "affected_table", F.col("connection_id").alias("_cid")
    )
    con = connections.select(F.col("id").alias("_cid"), F.col("name").alias("connection_name"))
    rul = rules.select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name"))
    j = top.join(iss, "issue_id", "left").join(con, "_cid", "left").join(rul, "rule_id", "left")
    return j.select(
        "rank", "id", "action_type", "status", "applied_at", "outcome_notes", "sql_applied",
        "issue_type", "severity", "affected_table", "connection_name", "rule_name",
    )


def applied_fixes(actions: DataFrame, issues: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest applied actions per connection with the affected table.

    The per-connection limit is a window rank that Spark evaluates partially
    before the shuffle, so a connection with very many fixes sends only its
    top rows per partition.
    """
    a = actions.filter((F.col("status") == "applied") & F.col("issue_id").isNotNull()).select(
        F.col("id").alias("action_id"), "issue_id", "action_type", "sql_applied", "applied_at"
    )
    iss = issues.filter(F.col("connection_id").isNotNull()).select(
        F.col("id").alias("issue_id"), "connection_id", "affected_table", "issue_type"
    )
    j = a.join(iss, "issue_id", "inner")
    w = Window.partitionBy("connection_id").orderBy(F.col("applied_at").desc(), F.col("action_id").asc())
    r = j.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return r.select(
        "connection_id", F.col("rank").cast("int").alias("rank"), "action_id", "action_type", "sql_applied",
        "applied_at", "affected_table", "issue_type",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

RECENT_ISSUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id) AS INTEGER) AS rank, id, connection_id, issue_type,
       severity, title, affected_table, is_resolved, detected_at, resolved_at
FROM detected_issues ORDER BY detected_at DESC, id LIMIT 100
"""

ISSUE_SUMMARY_SQL = """
SELECT issue_type, severity, count(*) AS total,
       count(*) FILTER (WHERE is_resolved) AS resolved,
       count(*) FILTER (WHERE NOT is_resolved) AS open,
       CAST(round(CAST(sum(epoch_us(resolved_at) - epoch_us(detected_at)) AS DECIMAL(38,0))
                  / (CAST(count(resolved_at) AS DECIMAL(38,0)) * 60000000), 2) AS DOUBLE) AS avg_resolution_mins
FROM detected_issues GROUP BY issue_type, severity
"""

ISSUE_TREND_24H_SQL = """
SELECT connection_id, date_trunc('hour', detected_at) AS hour, count(*) AS issue_count,
       count(*) FILTER (WHERE severity = 'critical') AS critical_count,
       count(*) FILTER (WHERE is_resolved) AS resolved_count
FROM detected_issues
WHERE detected_at >= (SELECT max(detected_at) FROM detected_issues) - INTERVAL 24 HOURS
GROUP BY connection_id, date_trunc('hour', detected_at)
"""

STORED_HEALTH_SCORE_SQL = """
WITH o AS (SELECT connection_id,
                  count(*) FILTER (WHERE severity IN ('critical', 'high')) AS c,
                  count(*) FILTER (WHERE severity IN ('warning', 'medium')) AS w,
                  count(*) FILTER (WHERE severity IN ('info', 'low')) AS i
           FROM detected_issues WHERE NOT is_resolved GROUP BY connection_id)
SELECT d.id AS connection_id,
       CAST(greatest(0, 100 - 15 * coalesce(c, 0) - 5 * coalesce(w, 0) - coalesce(i, 0)) AS INTEGER) AS health_score
FROM db_connections d LEFT JOIN o ON o.connection_id = d.id
"""

CONNECTION_HEALTH_SQL = """
WITH o AS (SELECT connection_id, count(*) AS open_issues,
                  count(*) FILTER (WHERE severity = 'critical') AS critical_issues,
                  count(*) FILTER (WHERE severity IN ('critical', 'high')) AS c,
                  count(*) FILTER (WHERE severity IN ('warning', 'medium')) AS w,
                  count(*) FILTER (WHERE severity IN ('info', 'low')) AS i
           FROM detected_issues WHERE NOT is_resolved GROUP BY connection_id)
SELECT d.id AS connection_id, d.name, d.db_type, d.status, d.last_checked_at,
       coalesce(open_issues, 0) AS open_issues, coalesce(critical_issues, 0) AS critical_issues,
       CAST(greatest(0, 100 - 15 * coalesce(c, 0) - 5 * coalesce(w, 0) - coalesce(i, 0)) AS INTEGER) AS health_score
FROM db_connections d LEFT JOIN o ON o.connection_id = d.id
"""

OPEN_SEVERITY_COUNTS_SQL = """
SELECT severity, count(*) AS open_count FROM detected_issues WHERE NOT is_resolved GROUP BY severity
"""

FLEET_SUMMARY_SQL = """
WITH r AS (SELECT count(*) AS database_count, count(DISTINCT db_type) AS engine_count FROM db_connections),
a AS (SELECT count(*) FILTER (WHERE severity = 'critical') AS c,
             count(*) FILTER (WHERE severity = 'warning') AS w,
             count(*) FILTER (WHERE severity = 'info') AS i
      FROM detected_issues WHERE NOT is_resolved)
SELECT database_count, engine_count, c + w + i AS active_alerts,
       CAST(greatest(0, 100 - 15 * c - 5 * w - i) AS INTEGER) AS health_score, CAST(NULL AS DOUBLE) AS avg_latency_ms
FROM r, a
"""

CONNECTION_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank, id, name, host, port, db_name,
       username, db_type, status, added_by, last_checked_at, last_error, created_at
FROM db_connections
"""

CLUSTER_STATUS_SQL = """
SELECT id,
       coalesce(CASE WHEN length(name) > 0 THEN name END, CASE WHEN length(db_name) > 0 THEN db_name END,
                'cluster-' || id) AS display_name,
       CASE WHEN status = 'active' THEN 'healthy' ELSE 'warning' END AS status,
       [name] AS names
FROM db_connections
"""

CONNECTION_AVAILABILITY_SQL = """
SELECT count(*) FILTER (WHERE status = 'active') AS active, count(*) AS total,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE status = 'active') AS DOUBLE) * 100.0 / count(*)
            ELSE CAST(0 AS DOUBLE) END AS active_pct
FROM db_connections
"""

RULE_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank, id, name, issue_type,
       trigger_condition, action_sql_template, action_description, mode, is_active, created_at
FROM remediation_rules
"""

RULE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE is_active) AS active_rules, count(*) FILTER (WHERE mode = 'suggest') AS suggest_rules
FROM remediation_rules
"""

RULE_EFFECTIVENESS_SQL = """
WITH a AS (SELECT rule_id, count(*) AS total_actions,
                  count(*) FILTER (WHERE status = 'applied') AS applied_count,
                  count(*) FILTER (WHERE status = 'failed') AS failed_count
           FROM remediation_actions WHERE rule_id IS NOT NULL GROUP BY rule_id)
SELECT r.id AS rule_id, r.name, r.issue_type, r.mode, r.is_active,
       coalesce(total_actions, 0) AS total_actions, coalesce(applied_count, 0) AS applied_count,
       coalesce(failed_count, 0) AS failed_count,
       CASE WHEN total_actions > 0 THEN
            CAST((CAST(applied_count AS HUGEINT) * 20000 + total_actions) // (2 * total_actions) AS DOUBLE) / 100
       END AS success_rate
FROM remediation_rules r LEFT JOIN a ON a.rule_id = r.id
"""

ACTION_LOG_SQL = """
WITH t AS (SELECT * FROM remediation_actions ORDER BY applied_at DESC, id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY t.applied_at DESC, t.id) AS INTEGER) AS rank, t.id, t.action_type, t.status,
       t.applied_at, t.outcome_notes, t.sql_applied, i.issue_type, i.severity, i.affected_table,
       c.name AS connection_name, r.name AS rule_name
FROM t LEFT JOIN detected_issues i ON i.id = t.issue_id
       LEFT JOIN db_connections c ON c.id = i.connection_id
       LEFT JOIN remediation_rules r ON r.id = t.rule_id
"""

APPLIED_FIXES_SQL = """
WITH j AS (SELECT i.connection_id, a.id AS action_id, a.action_type, a.sql_applied, a.applied_at,
                  i.affected_table, i.issue_type
           FROM remediation_actions a JOIN detected_issues i ON i.id = a.issue_id
           WHERE a.status = 'applied' AND i.connection_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY applied_at DESC, action_id) AS rn FROM j)
SELECT connection_id, CAST(rn AS INTEGER) AS rank, action_id, action_type, sql_applied, applied_at, affected_table,
       issue_type
FROM r WHERE rn <= 20
"""


# ---------------------------------------------------------------- lingering and recurring issues

AGE_BANDS = (("under_1h", 3_600), ("1h_to_24h", 86_400), ("1d_to_7d", 604_800))


def issue_age_report(issues: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Open issues per connection and issue type by how long they have been open at ``as_of``.

    Bands: under 1 hour, 1 to 24 hours, 1 to 7 days, over 7 days (age from
    detected_at, in whole seconds); ``oldest_detected_at`` is the earliest open
    detection.  ``as_of`` defaults to the ledger's latest detection.
    """
    t = _as_ts(as_of, issues)
    age = F.unix_seconds(t) - F.unix_seconds(F.col("detected_at"))
    bands = []
    lower = None
    for name, upper in AGE_BANDS:
        cond = age < upper if lower is None else (age >= lower) & (age < upper)
        bands.append(F.count_if(cond).alias(name))
        lower = upper
    bands.append(F.count_if(age >= lower).alias("over_7d"))
    return _open(issues).groupBy("connection_id", "issue_type").agg(
        F.count(F.lit(1)).alias("open_issues"), *bands, F.min("detected_at").alias("oldest_detected_at")
    )


def fingerprint_recurrence(issues: DataFrame) -> DataFrame:
    """How often each scan issue came back: ledger rows per (connection, fingerprint).

    Every run of sightings is one ledger row, so ``reopened`` = rows - 1.
    ``open_now`` tells whether the latest run is still open.
    """
    scan = issues.filter((F.col("source") == "scan") & F.col("fingerprint").isNotNull())
    return scan.groupBy("connection_id", "fingerprint").agg(
        F.count(F.lit(1)).alias("occurrences"),
        (F.count(F.lit(1)) - 1).alias("reopened"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
        F.count_if(~F.col("is_resolved")).alias("open_now"),
    )


ISSUE_AGE_REPORT_SQL = """
WITH a AS (SELECT *, epoch(date_trunc('second', (SELECT max(detected_at) FROM detected_issues)))
                    - epoch(date_trunc('second', detected_at)) AS age
           FROM detected_issues WHERE NOT is_resolved)
SELECT connection_id, issue_type, count(*) AS open_issues,
       count(*) FILTER (WHERE age < 3600) AS under_1h,
       count(*) FILTER (WHERE age >= 3600 AND age < 86400) AS "1h_to_24h",
       count(*) FILTER (WHERE age >= 86400 AND age < 604800) AS "1d_to_7d",
       count(*) FILTER (WHERE age >= 604800) AS over_7d,
       min(detected_at) AS oldest_detected_at
FROM a GROUP BY connection_id, issue_type
"""

FINGERPRINT_RECURRENCE_SQL = """
SELECT connection_id, fingerprint, count(*) AS occurrences, count(*) - 1 AS reopened,
       min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at,
       count(*) FILTER (WHERE NOT is_resolved) AS open_now
FROM detected_issues WHERE source = 'scan' AND fingerprint IS NOT NULL
GROUP BY connection_id, fingerprint
"""
