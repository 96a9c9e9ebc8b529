"""The nine threshold detectors and the per-scan list of findings.

A finding row holds K, the detector number, ``issue_type``, ``severity``,
prose (``title``, ``description``, ``recommendation``), advice SQL held as data
(``sql``; never executed), the ``fingerprint`` that identifies the issue in the
ledger, and the ``autofix`` / ``safe_auto`` flags.  ``det_order`` is the
finding's position in its detector's own order within the scan.

PostgreSQL detectors (numbers 1-7): low cache hit, idle in transaction, table
bloat, missing index, slow query, long transaction and lock contention.  SQL
Server detectors (8, 9): blocked requests and slow cached statements.

All work is per snapshot: each detector filters its candidate rows, reduces
them to the columns it reads plus a fingerprint of the whole row (so repeated
rows are dropped without shuffling wide texts), clusters them by K, and takes
its per-snapshot top 5 with a window rank over K.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.numeric import half_away, intdiv, micros_between, pct_2dp_exact
from fleetwatch.functions.text import left
from fleetwatch.operators.metrics import scannable_snapshots, snapshot_headers
from fleetwatch.operators.telemetry import K, distinct_rows, top_per_snapshot

FINDING_COLUMNS = [
    "connection_id", "snapshot_ts", "detector", "det_order", "issue_type", "severity", "title",
    "description", "affected", "recommendation", "sql", "fingerprint", "autofix", "safe_auto",
]

# Severity order of a scan's findings (unknown severities sort last).
SEVERITY_RANK = {"critical": 1, "high": 2, "warning": 3, "info": 4}


def _lit_str(v: str | None) -> Column:
    return F.lit(v).cast("string")


def _finding(
    df: DataFrame,
    detector: int,
    issue_type: str,
    severity: Column,
    title: Column,
    description: Column,
    affected: Column,
    recommendation: str,
    sql: Column,
    fingerprint: Column,
    autofix: bool,
    safe_auto: bool,
    details: list[Column],
    det_order: Column | None = None,
) -> DataFrame:
    return df.select(
        *K,
        F.lit(detector).alias("detector"),
        (det_order if det_order is not None else F.lit(1)).cast("int").alias("det_order"),
        F.lit(issue_type).alias("issue_type"),
        severity.alias("severity"),
        title.alias("title"),
        description.alias("description"),
        affected.cast("string").alias("affected"),
        F.lit(recommendation).alias("recommendation"),
        sql.cast("string").alias("sql"),
        fingerprint.alias("fingerprint"),
        F.lit(autofix).alias("autofix"),
        F.lit(safe_auto).alias("safe_auto"),
        *details,
    )


def _quote_ident(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


# ---------------------------------------------------------------- D1 low cache hit


def low_cache_hit(snapshots: DataFrame) -> DataFrame:
    """Buffer cache hit ratio (exact, 2 decimals) below 90: high below 80, else warning."""
    s = snapshot_headers(snapshots).filter(
        F.col("blks_hit").isNotNull() & F.col("blks_read").isNotNull() & ((F.col("blks_hit") + F.col("blks_read")) > 0)
    )
    s = s.withColumn("cache_hit_ratio", pct_2dp_exact(F.col("blks_hit"), F.col("blks_hit") + F.col("blks_read")))
    s = s.filter(F.col("cache_hit_ratio") < 90)
    ratio_txt = F.format_number(F.col("cache_hit_ratio"), 2)
    return _finding(
        s,
        1,
        "low_cache_hit",
        F.when(F.col("cache_hit_ratio") < 80, "high").otherwise("warning"),
        F.lit("Too many reads miss the buffer cache"),
        F.format_string("Only %s%% of block reads were served from shared buffers (target: 90%%).", ratio_txt),
        _lit_str(None),
        "Raise shared_buffers or reduce queries that read many blocks from disk.",
        _lit_str(None),
        F.lit("low_cache_hit"),
        False,
        False,
        [F.col("cache_hit_ratio")],
    )


# ---------------------------------------------------------------- D2 idle in transaction


def idle_in_transaction(activity: DataFrame) -> DataFrame:
    """Sessions idle inside an open transaction: warning above 3, else info.

    Only rows in that state are de-duplicated and counted.
    """
    idle = distinct_rows(activity.filter(F.col("state") == "idle in transaction"), keep=[])
    g = idle.groupBy(*K).agg(F.count(F.lit(1)).alias("idle_count"))
    return _finding(
        g,
        2,
        "idle_in_transaction",
        F.when(F.col("idle_count") > 3, "warning").otherwise("info"),
        F.lit("Sessions idle in transaction"),
        F.format_string("%d session(s) hold a transaction open while doing nothing.", F.col("idle_count")),
        _lit_str(None),
        "Set idle_in_transaction_session_timeout and make the application commit or roll back promptly.",
        F.lit(
            "SELECT pid, usename, xact_start, state_change FROM pg_stat_activity "
            "WHERE state = 'idle in transaction' ORDER BY xact_start;"
        ),
        F.lit("idle_in_transaction"),
        False,
        False,
        [F.col("idle_count").cast("long").alias("idle_count")],
    )


# ---------------------------------------------------------------- D3 table bloat


def table_bloat_findings(table_stats: DataFrame) -> DataFrame:
    """Of the 5 most bloated tables with over 50 dead tuples, those at 20% or more; 40% is high.

    Tables clearly below 20% rank behind all that count, so they are left out before the shuffle.
    """
    near = F.col("n_dead_tup") >= 0.19 * (F.col("n_live_tup") + F.col("n_dead_tup"))
    rows = distinct_rows(
        table_stats.filter((F.col("n_dead_tup") > 50) & near),
        keep=["schemaname", "relname", "n_live_tup", "n_dead_tup", "seq_scan"],
    )
    c = rows.withColumn(
        "bloat_pct", pct_2dp_exact(F.col("n_dead_tup"), F.col("n_live_tup") + F.col("n_dead_tup"))
    )
    c = top_per_snapshot(
        c,
        [
            F.col("bloat_pct").desc_nulls_last(),
            F.col("n_live_tup").desc_nulls_last(),
            F.col("schemaname").asc(),
            F.col("relname").asc(),
            F.col("n_dead_tup").asc(),
            F.col("seq_scan").asc(),
        ],
        5,
        "det_order",
    ).filter(F.col("bloat_pct") >= 20)
    affected = F.concat_ws(".", "schemaname", "relname")
    return _finding(
        c,
        3,
        "table_bloat",
        F.when(F.col("bloat_pct") >= 40, "high").otherwise("warning"),
        F.format_string("Table bloat on %s", affected),
        F.format_string(
            "%s%% of the tuples of %s are dead (%s dead, %s live).",
            F.format_number(F.col("bloat_pct"), 2),
            affected,
            F.format_number(F.col("n_dead_tup"), 0),
            F.format_number(F.col("n_live_tup"), 0),
        ),
        affected,
        "Vacuum and analyze the table; tune autovacuum if it keeps falling behind.",
        F.format_string("VACUUM (ANALYZE) %s.%s;", _quote_ident(F.col("schemaname")), _quote_ident(F.col("relname"))),
        F.concat(F.lit("table_bloat:"), affected),
        True,
        True,
        [F.col("bloat_pct"), F.col("n_dead_tup")],
        F.col("det_order"),
    )


# ---------------------------------------------------------------- D4 missing index


def missing_index(table_stats: DataFrame) -> DataFrame:
    """Large tables scanned sequentially far more than by index: the 5 with most sequential scans."""
    c = distinct_rows(
        table_stats.filter(
            (F.col("seq_scan") > 50)
            & (F.col("n_live_tup") > 1000)
            & (F.col("idx_scan").isNull() | (F.col("seq_scan") > F.col("idx_scan") * 2))
        ),
        keep=["schemaname", "relname", "n_live_tup", "seq_scan", "idx_scan"],
    )
    c = top_per_snapshot(
        c,
        [
            F.col("seq_scan").desc(),
            F.col("schemaname").asc(),
            F.col("relname").asc(),
            F.col("n_live_tup").asc(),
            F.col("idx_scan").asc_nulls_last(),
        ],
        5,
        "det_order",
    )
    affected = F.concat_ws(".", "schemaname", "relname")
    return _finding(
        c,
        4,
        "missing_index",
        F.lit("warning"),
        F.format_string("Possible missing index on %s", affected),
        F.format_string(
            "%s sequential scans against %s index scans over %s live rows.",
            F.format_number(F.col("seq_scan"), 0),
            F.coalesce(F.format_number(F.col("idx_scan"), 0), F.lit("no")),
            F.format_number(F.col("n_live_tup"), 0),
        ),
        affected,
        "Index the columns this table is filtered or joined on.",
        F.format_string(
            "CREATE INDEX CONCURRENTLY ON %s.%s (<column>);",
            _quote_ident(F.col("schemaname")),
            _quote_ident(F.col("relname")),
        ),
        F.concat(F.lit("missing_index:"), affected),
        False,
        False,
        [F.col("seq_scan"), F.col("idx_scan"), F.col("n_live_tup")],
        F.col("det_order"),
    )


# ---------------------------------------------------------------- D5 slow query


def slow_query(statements: DataFrame, threshold_ms: float = 500.0) -> DataFrame:
    """The 5 statements per snapshot slowest by mean above 500 ms; above 2000 ms (2 decimals) is high."""
    c = distinct_rows(statements.filter(F.col("mean_exec_time") > threshold_ms))
    c = top_per_snapshot(
        c,
        [
            F.col("mean_exec_time").desc(),
            F.col("query").asc(),
            F.col("queryid").asc_nulls_last(),
            F.col("calls").asc(),
            F.col("max_exec_time").asc(),
            F.col("total_exec_time").asc(),
            F.col("rows").asc(),
        ],
        5,
        "det_order",
    ).withColumn("mean_ms", half_away(F.col("mean_exec_time"), 2))
    return _finding(
        c,
        5,
        "slow_query",
        F.when(F.col("mean_ms") > 2000, "high").otherwise("warning"),
        F.lit("Slow query"),
        F.format_string("%s (%s calls)", left(F.col("query"), 160), F.format_number(F.col("calls"), 0)),
        _lit_str(None),
        "Inspect the plan with EXPLAIN (ANALYZE, BUFFERS), then add an index or rewrite the statement.",
        F.concat(F.lit("EXPLAIN (ANALYZE, BUFFERS) "), left(F.col("query"), 160)),
        F.concat(F.lit("slow_query:"), left(F.col("query"), 80)),
        False,
        False,
        [F.col("queryid"), left(F.col("query"), 160).alias("query_160"), F.col("calls"), F.col("mean_ms")],
        F.col("det_order"),
    )


# ---------------------------------------------------------------- D6 long transaction


def long_transaction(activity: DataFrame, min_secs: int = 60) -> DataFrame:
    """The 5 oldest transactions open longer than 60 s; over 300 s (rounded) is high."""
    age = micros_between(F.col("snapshot_ts"), F.col("xact_start"))
    old = activity.filter(F.col("xact_start").isNotNull() & (age > F.lit(min_secs * 1_000_000)))
    c = distinct_rows(old, keep=["pid", "xact_start", "state", "usename", "query"]).withColumn("age_us", age)
    c = top_per_snapshot(
        c,
        [
            F.col("xact_start").asc(),
            F.col("pid").asc(),
            F.col("state").asc_nulls_last(),
            F.col("usename").asc_nulls_last(),
            F.col("query").asc_nulls_last(),
        ],
        5,
        "det_order",
    ).withColumn("xact_secs", intdiv(F.col("age_us") + F.lit(500_000), F.lit(1_000_000)).cast("long"))
    return _finding(
        c,
        6,
        "long_transaction",
        F.when(F.col("xact_secs") > 300, "high").otherwise("warning"),
        F.format_string("Transaction of PID %d has stayed open", F.col("pid")),
        F.format_string(
            "Transaction of %s open for %d s: %s",
            F.coalesce(F.col("usename"), F.lit("unknown user")),
            F.col("xact_secs"),
            left(F.coalesce(F.col("query"), F.lit("")), 160),
        ),
        F.format_string("PID %d", F.col("pid")),
        "Commit or roll back the transaction, or end the session holding it.",
        F.format_string("SELECT pg_terminate_backend(%d);", F.col("pid")),
        F.format_string("long_transaction:%d", F.col("pid")),
        True,
        False,
        [F.col("pid"), F.col("xact_secs")],
        F.col("det_order"),
    )


# ---------------------------------------------------------------- D7 lock contention


def lock_contention(activity: DataFrame) -> DataFrame:
    """Up to 5 blocked-by pairs per snapshot (smallest blocked, then blocking pid), all critical.

    Pairs are grouped by (K, blocked, blocking), which also removes repeated
    rows, so no whole-row de-duplication is needed.
    """
    blocked = activity.filter(F.size("blocking_pids") > 0).select(
        *K,
        F.col("pid").alias("blocked_pid"),
        left(F.col("query"), 120).alias("blocked_query"),
        F.explode(F.array_distinct("blocking_pids")).alias("blocking_pid"),
    )
    present = activity.select(*K, F.col("pid").alias("blocking_pid")).distinct()
    pairs = (
        blocked.join(present, [*K, "blocking_pid"], "left_semi")
        .groupBy(*K, "blocked_pid", "blocking_pid")
        .agg(F.min("blocked_query").alias("blocked_query"))
    )
    c = top_per_snapshot(pairs, [F.col("blocked_pid").asc(), F.col("blocking_pid").asc()], 5, "det_order")
    return _finding(
        c,
        7,
        "lock_contention",
        F.lit("critical"),
        F.format_string("PID %d waits for a lock that PID %d holds", F.col("blocked_pid"), F.col("blocking_pid")),
        F.format_string("Waiting statement: %s", left(F.coalesce(F.col("blocked_query"), F.lit("")), 120)),
        F.format_string("PID %d ← %d", F.col("blocked_pid"), F.col("blocking_pid")),
        "End the blocking session or shorten its transaction.",
        F.format_string("SELECT pg_terminate_backend(%d);", F.col("blocking_pid")),
        F.format_string("lock_contention:%d", F.col("blocking_pid")),
        True,
        False,
        [F.col("blocked_pid"), F.col("blocking_pid")],
        F.col("det_order"),
    )


# ---------------------------------------------------------------- D8 SQL Server blocking


def mssql_blocking(sessions: DataFrame) -> DataFrame:
    """Up to 5 blocked requests with SQL text per SQL Server snapshot, all critical."""
    c = distinct_rows(
        sessions.filter(
            F.col("sql_handle").isNotNull()
            & F.col("blocking_session_id").isNotNull()
            & (F.col("blocking_session_id") != 0)
            & F.col("sql_text").isNotNull()
        ),
        keep=["session_id", "blocking_session_id", "sql_handle", left(F.col("sql_text"), 200).alias("sql_text")],
    )
    c = top_per_snapshot(
        c,
        [F.col("session_id").asc(), F.col("blocking_session_id").asc(), F.col("sql_handle").asc()],
        5,
        "det_order",
    )
    return _finding(
        c,
        8,
        "lock_contention",
        F.lit("critical"),
        F.format_string("Blocked request: SPID %d waits on SPID %d", F.col("session_id"), F.col("blocking_session_id")),
        F.format_string("Waiting statement: %s", left(F.col("sql_text"), 200)),
        F.format_string("SPID %d <- %d", F.col("session_id"), F.col("blocking_session_id")),
        "End the blocking session or shorten its transaction.",
        F.format_string("KILL %d;", F.col("blocking_session_id")),
        F.format_string("lock_contention:%d", F.col("blocking_session_id")),
        True,
        False,
        [F.col("session_id"), F.col("blocking_session_id"), left(F.col("sql_text"), 200).alias("query_200")],
        F.col("det_order"),
    )


# ---------------------------------------------------------------- D9 SQL Server slow statements


def mssql_slow_query(query_stats: DataFrame) -> DataFrame:
    """Of the 5 statements with most total elapsed time, those averaging over 200 ms; over 1000 ms is high."""
    c = distinct_rows(
        query_stats.filter(F.col("sql_text").isNotNull()),
        keep=["sql_handle", "execution_count", "total_elapsed_time", "sql_text"],
    )
    c = top_per_snapshot(
        c,
        [
            F.col("total_elapsed_time").desc(),
            F.col("sql_handle").asc(),
            F.col("execution_count").asc(),
            F.col("sql_text").asc(),
        ],
        5,
        "det_order",
    )
    mean_ms = F.when(
        F.col("execution_count") != 0,
        intdiv(intdiv(F.col("total_elapsed_time"), F.col("execution_count")), F.lit(1000)),
    ).cast("long")
    c = c.withColumn("mean_ms", mean_ms).filter(F.col("mean_ms") > 200)
    return _finding(
        c,
        9,
        "slow_query",
        F.when(F.col("mean_ms") > 1000, "high").otherwise("warning"),
        F.lit("Slow cached statement"),
        F.format_string("%s (%s executions)", left(F.col("sql_text"), 160), F.format_number(F.col("execution_count"), 0)),
        _lit_str(None),
        "Review the statement's plan and indexes; consider updating statistics.",
        _lit_str(None),
        F.concat(F.lit("slow_query:"), left(F.col("sql_text"), 80)),
        False,
        False,
        [
            F.col("sql_handle"),
            F.col("execution_count").alias("calls"),
            F.col("mean_ms"),
            left(F.col("sql_text"), 160).alias("query_160"),
        ],
        F.col("det_order"),
    )


# ---------------------------------------------------------------- public per-detector jobs

DETECTOR_OUTPUT = ["connection_id", "snapshot_ts", "issue_type", "severity", "fingerprint", "affected", "autofix", "safe_auto"]


def detect_low_cache_hit(snapshots: DataFrame) -> DataFrame:
    return low_cache_hit(snapshots).select(*DETECTOR_OUTPUT, "cache_hit_ratio")


def detect_idle_in_transaction(activity: DataFrame) -> DataFrame:
    return idle_in_transaction(activity).select(*DETECTOR_OUTPUT, "idle_count")


def detect_table_bloat(table_stats: DataFrame) -> DataFrame:
    return table_bloat_findings(table_stats).select(*DETECTOR_OUTPUT, "bloat_pct", "n_dead_tup")


def detect_missing_index(table_stats: DataFrame) -> DataFrame:
    return missing_index(table_stats).select(*DETECTOR_OUTPUT, "seq_scan", "idx_scan", "n_live_tup")


def detect_slow_query(statements: DataFrame) -> DataFrame:
    return slow_query(statements).select(*DETECTOR_OUTPUT, "queryid", "query_160", "calls", "mean_ms")


def detect_long_transaction(activity: DataFrame) -> DataFrame:
    return long_transaction(activity).select(*DETECTOR_OUTPUT, "pid", "xact_secs")


def detect_lock_contention(activity: DataFrame) -> DataFrame:
    return lock_contention(activity).select(*DETECTOR_OUTPUT, "blocked_pid", "blocking_pid")


def detect_mssql_blocking(sessions: DataFrame) -> DataFrame:
    return mssql_blocking(sessions).select(
        *DETECTOR_OUTPUT, "session_id", "blocking_session_id", "query_200"
    )


def detect_mssql_slow_query(query_stats: DataFrame) -> DataFrame:
    return mssql_slow_query(query_stats).select(
        *DETECTOR_OUTPUT, "sql_handle", "calls", "mean_ms", "query_160"
    )


# ---------------------------------------------------------------- all findings of a fleet


def raw_findings(
    snapshots: DataFrame,
    activity: DataFrame,
    statements: DataFrame,
    table_stats: DataFrame,
    ms_sessions: DataFrame,
    ms_query_stats: DataFrame,
) -> DataFrame:
    """Every detector's findings over every snapshot, in the common finding columns.

    Each detector filters its rows before the shuffle and carries only the
    columns it reads; the per-snapshot limits are window ranks over K.
    """
    parts = [
        low_cache_hit(snapshots),
        idle_in_transaction(activity),
        table_bloat_findings(table_stats),
        missing_index(table_stats),
        slow_query(statements),
        long_transaction(activity),
        lock_contention(activity),
        mssql_blocking(ms_sessions),
        mssql_slow_query(ms_query_stats),
    ]
    out = parts[0].select(*FINDING_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*FINDING_COLUMNS))
    return out


def severity_rank(c: Column) -> Column:
    e = F.when(F.lit(False), F.lit(0))
    for name, rank in SEVERITY_RANK.items():
        e = e.when(c == name, F.lit(rank))
    return e.otherwise(F.lit(len(SEVERITY_RANK) + 1))


def scan_findings_of(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Findings of the given scans, routed by engine and numbered most severe first.

    PostgreSQL scans take detectors 1-7, SQL Server scans 8 and 9.  Findings are
    few per scan, so joining them to the scans is cheap.
    """
    routed = findings.join(scans.select(*K, "engine"), K, "inner").filter(
        ((F.col("engine") == "postgresql") & (F.col("detector") <= 7))
        | ((F.col("engine") == "mssql") & (F.col("detector") >= 8))
    )
    ranked = top_per_snapshot(
        routed,
        [
            severity_rank(F.col("severity")).asc(),
            F.col("detector").asc(),
            F.col("det_order").asc(),
            F.col("fingerprint").asc(),
        ],
        None,
        "finding_no",
    )
    return ranked.withColumn("finding_no", F.col("finding_no").cast("int")).drop("engine")


def scan_findings(
    connections: DataFrame,
    snapshots: DataFrame,
    activity: DataFrame,
    statements: DataFrame,
    table_stats: DataFrame,
    ms_sessions: DataFrame,
    ms_query_stats: DataFrame,
    severity: str | None = None,
) -> DataFrame:
    """Every finding of every scannable snapshot, most severe first, keeping duplicates."""
    scans = scannable_snapshots(connections, snapshots)
    f = scan_findings_of(scans, raw_findings(snapshots, activity, statements, table_stats, ms_sessions, ms_query_stats))
    if severity is not None:
        f = f.filter(F.col("severity") == severity)
    return f


SCAN_FINDINGS_OUTPUT = [
    "connection_id", "snapshot_ts", "finding_no", "detector", "issue_type", "severity", "fingerprint",
    "affected", "autofix", "safe_auto", "title",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)

_K = "connection_id, snapshot_ts"
_EXACT_PCT = (
    "CAST((CAST({p} AS HUGEINT) * 20000 + ({w})) // (2 * CAST({w} AS HUGEINT)) AS DOUBLE) / 100"
)

_D1 = f"""
WITH s AS (SELECT DISTINCT ON ({_K}) * FROM scan_snapshots
           WHERE blks_hit IS NOT NULL AND blks_read IS NOT NULL AND blks_hit + blks_read > 0),
r AS (SELECT *, {_EXACT_PCT.format(p="blks_hit", w="blks_hit + blks_read")} AS cache_hit_ratio FROM s)
SELECT {_K}, 1 AS detector, 1 AS det_order, 'low_cache_hit' AS issue_type,
       CASE WHEN cache_hit_ratio < 80 THEN 'high' ELSE 'warning' END AS severity,
       'low_cache_hit' AS fingerprint, CAST(NULL AS VARCHAR) AS affected, false AS autofix, false AS safe_auto,
       'Too many reads miss the buffer cache' AS title, cache_hit_ratio
FROM r WHERE cache_hit_ratio < 90
"""

_D2 = f"""
WITH g AS (SELECT {_K}, count(*) FILTER (WHERE state = 'idle in transaction') AS idle_count
           FROM (SELECT DISTINCT * FROM pg_activity) GROUP BY ALL)
SELECT {_K}, 2 AS detector, 1 AS det_order, 'idle_in_transaction' AS issue_type,
       CASE WHEN idle_count > 3 THEN 'warning' ELSE 'info' END AS severity, 'idle_in_transaction' AS fingerprint,
       CAST(NULL AS VARCHAR) AS affected, false AS autofix, false AS safe_auto,
       'Sessions idle in transaction' AS title, idle_count
FROM g WHERE idle_count > 0
"""

_D3 = f"""
WITH d AS (SELECT DISTINCT * FROM pg_table_stats WHERE n_dead_tup > 50),
b AS (SELECT *, {_EXACT_PCT.format(p="n_dead_tup", w="n_live_tup + n_dead_tup")} AS bloat_pct FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY {_K}
        ORDER BY bloat_pct DESC, n_live_tup DESC, schemaname, relname, n_dead_tup, seq_scan) AS rn FROM b)
SELECT {_K}, 3 AS detector, rn AS det_order, 'table_bloat' AS issue_type,
       CASE WHEN bloat_pct >= 40 THEN 'high' ELSE 'warning' END AS severity,
       'table_bloat:' || schemaname || '.' || relname AS fingerprint, schemaname || '.' || relname AS affected,
       true AS autofix, true AS safe_auto, 'Table bloat on ' || schemaname || '.' || relname AS title,
       bloat_pct, n_dead_tup
FROM r WHERE rn <= 5 AND bloat_pct >= 20
"""

_D4 = f"""
WITH d AS (SELECT DISTINCT * FROM pg_table_stats
           WHERE seq_scan > 50 AND n_live_tup > 1000 AND (idx_scan IS NULL OR seq_scan > 2 * idx_scan)),
r AS (SELECT *, row_number() OVER (PARTITION BY {_K}
        ORDER BY seq_scan DESC, schemaname, relname, n_live_tup, idx_scan NULLS LAST) AS rn FROM d)
SELECT {_K}, 4 AS detector, rn AS det_order, 'missing_index' AS issue_type, 'warning' AS severity,
       'missing_index:' || schemaname || '.' || relname AS fingerprint, schemaname || '.' || relname AS affected,
       false AS autofix, false AS safe_auto, 'Possible missing index on ' || schemaname || '.' || relname AS title,
       seq_scan, idx_scan, n_live_tup
FROM r WHERE rn <= 5
"""

_D5 = f"""
WITH d AS (SELECT DISTINCT * FROM pg_statements WHERE mean_exec_time > 500),
r AS (SELECT *, row_number() OVER (PARTITION BY {_K}
        ORDER BY mean_exec_time DESC, query, queryid NULLS LAST, calls, max_exec_time, total_exec_time, rows) AS rn
      FROM d),
m AS (SELECT *, CAST(round(CAST(mean_exec_time AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_ms FROM r WHERE rn <= 5)
SELECT {_K}, 5 AS detector, rn AS det_order, 'slow_query' AS issue_type,
       CASE WHEN mean_ms > 2000 THEN 'high' ELSE 'warning' END AS severity,
       'slow_query:' || substring(query, 1, 80) AS fingerprint, CAST(NULL AS VARCHAR) AS affected,
       false AS autofix, false AS safe_auto, 'Slow query' AS title,
       queryid, substring(query, 1, 160) AS query_160, calls, mean_ms
FROM m
"""

_D6 = f"""
WITH d AS (SELECT DISTINCT * FROM pg_activity
           WHERE xact_start IS NOT NULL AND epoch_us(snapshot_ts) - epoch_us(xact_start) > 60000000),
r AS (SELECT *, row_number() OVER (PARTITION BY {_K}
        ORDER BY xact_start, pid, state NULLS LAST, usename NULLS LAST, query NULLS LAST) AS rn,
             (epoch_us(snapshot_ts) - epoch_us(xact_start) + 500000) // 1000000 AS xact_secs FROM d)
SELECT {_K}, 6 AS detector, rn AS det_order, 'long_transaction' AS issue_type,
       CASE WHEN xact_secs > 300 THEN 'high' ELSE 'warning' END AS severity,
       'long_transaction:' || pid AS fingerprint, 'PID ' || pid AS affected, true AS autofix, false AS safe_auto,
       'Transaction of PID ' || pid || ' has stayed open' AS title, pid, CAST(xact_secs AS BIGINT) AS xact_secs
FROM r WHERE rn <= 5
"""

_D7 = f"""
WITH d AS (SELECT DISTINCT * FROM pg_activity),
b AS (SELECT {_K}, pid AS blocked_pid, unnest(list_distinct(blocking_pids)) AS blocking_pid
      FROM d WHERE len(blocking_pids) > 0),
p AS (SELECT DISTINCT b.* FROM b JOIN d x
        ON x.connection_id = b.connection_id AND x.snapshot_ts = b.snapshot_ts AND x.pid = b.blocking_pid),
r AS (SELECT *, row_number() OVER (PARTITION BY {_K} ORDER BY blocked_pid, blocking_pid) AS rn FROM p)
SELECT {_K}, 7 AS detector, rn AS det_order, 'lock_contention' AS issue_type, 'critical' AS severity,
       'lock_contention:' || blocking_pid AS fingerprint, 'PID ' || blocked_pid || ' ← ' || blocking_pid AS affected,
       true AS autofix, false AS safe_auto,
       'PID ' || blocked_pid || ' waits for a lock that PID ' || blocking_pid || ' holds' AS title, blocked_pid, blocking_pid
FROM r WHERE rn <= 5
"""

_D8 = f"""
WITH d AS (SELECT DISTINCT * FROM mssql_sessions
           WHERE sql_handle IS NOT NULL AND blocking_session_id IS NOT NULL AND blocking_session_id <> 0
             AND sql_text IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY {_K} ORDER BY session_id, blocking_session_id, sql_handle) AS rn FROM d)
SELECT {_K}, 8 AS detector, rn AS det_order, 'lock_contention' AS issue_type, 'critical' AS severity,
       'lock_contention:' || blocking_session_id AS fingerprint,
       'SPID ' || session_id || ' <- ' || blocking_session_id AS affected, true AS autofix, false AS safe_auto,
       'Blocked request: SPID ' || session_id || ' waits on SPID ' || blocking_session_id AS title,
       session_id, blocking_session_id, substring(sql_text, 1, 200) AS query_200
FROM r WHERE rn <= 5
"""

_D9 = f"""
WITH d AS (SELECT DISTINCT * FROM mssql_query_stats WHERE sql_text IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY {_K}
        ORDER BY total_elapsed_time DESC, sql_handle, execution_count, sql_text) AS rn FROM d),
m AS (SELECT *, CASE WHEN execution_count <> 0 THEN (total_elapsed_time // execution_count) // 1000 END AS mean_ms
      FROM r WHERE rn <= 5)
SELECT {_K}, 9 AS detector, rn AS det_order, 'slow_query' AS issue_type,
       CASE WHEN mean_ms > 1000 THEN 'high' ELSE 'warning' END AS severity,
       'slow_query:' || substring(sql_text, 1, 80) AS fingerprint, CAST(NULL AS VARCHAR) AS affected,
       false AS autofix, false AS safe_auto, 'Slow cached statement' AS title,
       sql_handle, execution_count AS calls, CAST(mean_ms AS BIGINT) AS mean_ms, substring(sql_text, 1, 160) AS query_160
FROM m WHERE mean_ms > 200
"""

_OUT = "connection_id, snapshot_ts, issue_type, severity, fingerprint, affected, autofix, safe_auto"
DETECT_LOW_CACHE_HIT_SQL = f"SELECT {_OUT}, cache_hit_ratio FROM ({_D1})"
DETECT_IDLE_IN_TRANSACTION_SQL = f"SELECT {_OUT}, idle_count FROM ({_D2})"
DETECT_TABLE_BLOAT_SQL = f"SELECT {_OUT}, bloat_pct, n_dead_tup FROM ({_D3})"
DETECT_MISSING_INDEX_SQL = f"SELECT {_OUT}, seq_scan, idx_scan, n_live_tup FROM ({_D4})"
DETECT_SLOW_QUERY_SQL = f"SELECT {_OUT}, queryid, query_160, calls, mean_ms FROM ({_D5})"
DETECT_LONG_TRANSACTION_SQL = f"SELECT {_OUT}, pid, xact_secs FROM ({_D6})"
DETECT_LOCK_CONTENTION_SQL = f"SELECT {_OUT}, blocked_pid, blocking_pid FROM ({_D7})"
DETECT_MSSQL_BLOCKING_SQL = f"SELECT {_OUT}, session_id, blocking_session_id, query_200 FROM ({_D8})"
DETECT_MSSQL_SLOW_QUERY_SQL = f"SELECT {_OUT}, sql_handle, calls, mean_ms, query_160 FROM ({_D9})"

_COMMON = f"{_K}, detector, det_order, issue_type, severity, fingerprint, affected, autofix, safe_auto, title"
_SCANS = f"""
SELECT s.connection_id, s.snapshot_ts, c.db_type AS engine, s.sources_read
FROM (SELECT DISTINCT ON ({_K}) * FROM scan_snapshots) s JOIN db_connections c ON c.id = s.connection_id
WHERE c.status <> 'paused'
"""
_FINDINGS = f"""
WITH f AS ({" UNION ALL ".join(f"SELECT {_COMMON} FROM ({d})" for d in (_D1, _D2, _D3, _D4, _D5, _D6, _D7, _D8, _D9))}),
sc AS ({_SCANS}),
j AS (SELECT f.* FROM f JOIN sc USING ({_K})
      WHERE (sc.engine = 'postgresql' AND f.detector <= 7) OR (sc.engine = 'mssql' AND f.detector >= 8))
SELECT *, CAST(row_number() OVER (PARTITION BY {_K}
        ORDER BY CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'warning' THEN 3 WHEN 'info' THEN 4 ELSE 5 END,
                 detector, det_order, fingerprint) AS INTEGER) AS finding_no
FROM j
"""

SCAN_FINDINGS_SQL = f"""
SELECT connection_id, snapshot_ts, finding_no, CAST(detector AS INTEGER) AS detector, issue_type, severity, fingerprint,
       affected, autofix, safe_auto, title
FROM ({_FINDINGS})
"""

_COUNTS = f"""
WITH sc AS ({_SCANS}),
c AS (SELECT {_K}, count(*) AS total,
             count(*) FILTER (WHERE severity = 'critical') AS critical,
             count(*) FILTER (WHERE severity = 'high') AS high,
             count(*) FILTER (WHERE severity = 'warning') AS warning,
             count(*) FILTER (WHERE severity = 'info') AS info
      FROM ({_FINDINGS}) GROUP BY ALL)
SELECT sc.connection_id, sc.snapshot_ts, sc.engine, sc.sources_read,
       coalesce(total, 0) AS total, coalesce(critical, 0) AS critical, coalesce(high, 0) AS high,
       coalesce(warning, 0) AS warning, coalesce(info, 0) AS info
FROM sc LEFT JOIN c USING ({_K})
"""

_SCORE = (
    "CASE WHEN len(sources_read) > 0 THEN CAST(greatest(0, 100 - (22 * critical + 13 * high + 6 * warning + 2 * info))"
    " AS INTEGER) END"
)
_BAND = (
    "CASE WHEN {s} >= 80 THEN 'Healthy' WHEN {s} >= 50 THEN 'Degraded' WHEN {s} IS NOT NULL THEN 'At Risk' END"
)

SCAN_HEALTH_SCORE_SQL = f"""
SELECT {_K}, CAST(22 * critical + 13 * high + 6 * warning + 2 * info AS BIGINT) AS penalty,
       {_SCORE} AS health_score, {_BAND.format(s=_SCORE)} AS band
FROM ({_COUNTS})
"""

SEVERITY_BREAKDOWN_SQL = f"""
SELECT {_K}, total, critical, high, warning, info,
       critical / greatest(1, critical, high, warning, info) AS critical_share,
       high / greatest(1, critical, high, warning, info) AS high_share,
       warning / greatest(1, critical, high, warning, info) AS warning_share,
       info / greatest(1, critical, high, warning, info) AS info_share
FROM ({_COUNTS})
"""

FLEET_SCAN_SQL = f"""
SELECT {_K}, engine, total AS finding_count, critical, high, warning, info,
       {_SCORE} AS health_score, {_BAND.format(s=_SCORE)} AS band
FROM ({_COUNTS})
"""
