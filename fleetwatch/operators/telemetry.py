"""Per-snapshot views of sessions, statements, tables and indexes.

Every input is a snapshot table keyed by K = (connection_id, snapshot_ts).  The
collector may land a row twice, so each operator first keeps one copy of every
identical row.  Both the de-duplication and the per-snapshot ranking need rows
clustered by K, so the data is hash-partitioned on K once and both steps run on
that partitioning (one shuffle).  K spreads the snapshots of a hot connection
over all partitions; a single snapshot is bounded by the server's session and
table counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetwatch.functions.numeric import half_away, micros_between, pct_2dp_exact
from fleetwatch.functions.text import age_text, left

K = ["connection_id", "snapshot_ts"]


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit hash of the whole row, computed before any shuffle.

    Spark's hashes skip nulls, so the row's null pattern is hashed too: rows
    that differ only in where a null sits get different fingerprints.  Lists and
    structs are hashed as JSON too, which shows their nulls and lengths.
    """
    cols = [F.col(c) for c in df.columns]
    nested = [F.to_json(F.struct(f.name), {"ignoreNullFields": "false"}) for f in df.schema if isinstance(f.dataType, (ArrayType, StructType))]
    nulls = F.array(*[c.isNull() for c in cols])
    cols += nested
    return F.struct(F.xxhash64(*cols, nulls).alias("x"), F.hash(*cols, nulls).alias("m"))


def distinct_rows(df: DataFrame, keep: list | None = None) -> DataFrame:
    """One copy of every identical row, clustered by K for the steps that follow.

    With ``keep``, only K and those columns (names or expressions) travel
    through the shuffle: the whole row is reduced to a fingerprint on the map
    side and copies are dropped by K, fingerprint and those columns.  Wide rows
    (statement texts of many kilobytes, index lists) then cost only what the
    caller reads, and as every column is a key, copies are found by hashing
    instead of sorting.  Without ``keep`` all columns are kept.
    """
    if keep is None:
        return df.repartition(*K).dropDuplicates()
    slim = df.select(*K, *keep, row_fingerprint(df).alias("_row"))
    return slim.repartition(*K).dropDuplicates().drop("_row")


def top_per_snapshot(df: DataFrame, order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows within each K by ``order`` from 1 and keep the first ``n`` (all when None)."""
    w = Window.partitionBy(*K).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(rank_col) <= n)
    return out


def bloat_pct(dead: Column, live: Column) -> Column:
    """100 * dead / (live + dead) at 2 decimals, halves away from zero; null for an empty table."""
    return pct_2dp_exact(dead, live + dead)


# ---------------------------------------------------------------- sessions


def active_sessions(activity: DataFrame) -> DataFrame:
    """Non-idle sessions (state not null and not 'idle'), oldest query first per snapshot."""
    rows = distinct_rows(
        activity.filter(F.col("state").isNotNull() & (F.col("state") != "idle")),
        keep=["pid", "usename", "application_name", "state", "wait_event_type", "wait_event", "query_start",
              "state_change", "query"],
    )
    ranked = top_per_snapshot(
        rows,
        [
            F.col("query_start").asc_nulls_last(),
            F.col("pid").asc_nulls_last(),
            F.col("state_change").asc_nulls_last(),
            F.col("usename").asc_nulls_last(),
            F.col("query").asc_nulls_last(),
        ],
        None,
    )
    return ranked.select(
        *K,
        F.col("rank").cast("int").alias("rank"),
        "pid",
        "usename",
        "application_name",
        "state",
        "wait_event_type",
        "wait_event",
        "query_start",
        "state_change",
        left(F.col("query"), 200).alias("query_200"),
        "query",
    )


ACTIVE_SESSIONS_COLUMNS = [
    "connection_id", "snapshot_ts", "rank", "pid", "usename", "application_name", "state",
    "wait_event_type", "wait_event", "query_start", "state_change", "query_200",
]


def session_states(activity: DataFrame) -> DataFrame:
    """Label each non-idle session waiting or active and give its query age."""
    s = active_sessions(activity)

    def nonempty(c: str) -> Column:
        return F.coalesce(F.length(F.col(c)) > 0, F.lit(False))

    label = (
        F.when(F.col("state") == "idle", "idle")
        .when(nonempty("wait_event_type") | nonempty("wait_event"), "waiting")
        .otherwise("active")
    )
    age_ms = F.floor(micros_between(F.col("snapshot_ts"), F.col("query_start")) / F.lit(1000)).cast("long")
    return s.select(
        *K,
        "pid",
        label.alias("label"),
        F.when(F.coalesce(F.length("query"), F.lit(0)) == 0, "(no query text)").otherwise(F.col("query")).alias("query_text"),
        age_ms.alias("age_ms"),
        age_text(age_ms).alias("age_text"),
    )


def session_counts(activity: DataFrame) -> DataFrame:
    """Total, waiting and active labelled sessions per snapshot."""
    return session_states(activity).groupBy(*K).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == "waiting").alias("waiting"),
        F.count_if(F.col("label") == "active").alias("active"),
    )


def blocking_pairs(activity: DataFrame) -> DataFrame:
    """Every blocked-by pair of sessions within a snapshot.

    Each pid of a session's ``blocking_pids`` (listed twice counts once) is
    matched to the session rows of that pid in the same snapshot; pids absent
    from the snapshot give no pair.  An equi-join on (K, pid).
    """
    rows = distinct_rows(activity, keep=["pid", "usename", left(F.col("query"), 200).alias("query"), "blocking_pids"])
    blocked = rows.filter(F.size("blocking_pids") > 0).select(
        *K,
        F.col("pid").alias("blocked_pid"),
        F.col("usename").alias("blocked_user"),
        left(F.col("query"), 200).alias("blocked_query"),
        F.explode(F.array_distinct("blocking_pids")).alias("blocking_pid"),
    )
    blocking = rows.select(
        *K,
        F.col("pid").alias("blocking_pid"),
        F.col("usename").alias("blocking_user"),
        left(F.col("query"), 200).alias("blocking_query"),
    )
    return blocked.join(blocking, [*K, "blocking_pid"], "inner").select(
        *K, "blocked_pid", "blocked_user", "blocked_query", "blocking_pid", "blocking_user", "blocking_query"
    )


# ---------------------------------------------------------------- statements


def statement_order() -> list[Column]:
    """Slowest mean first; ties by query text, then queryid with nulls last."""
    return [
        F.col("mean_exec_time").desc(),
        F.col("query").asc(),
        F.col("queryid").asc_nulls_last(),
        F.col("calls").asc_nulls_last(),
        F.col("max_exec_time").asc_nulls_last(),
        F.col("total_exec_time").asc_nulls_last(),
        F.col("rows").asc_nulls_last(),
    ]


def slow_queries(statements: DataFrame, n: int = 20, threshold_ms: float = 1000.0) -> DataFrame:
    """Statements whose mean time exceeds ``threshold_ms``, slowest ``n`` per snapshot."""
    rows = distinct_rows(statements.filter(F.col("mean_exec_time") > threshold_ms))
    return top_per_snapshot(rows, statement_order(), n).select(
        *K,
        F.col("rank").cast("int").alias("rank"),
        "query",
        "queryid",
        "calls",
        "mean_exec_time",
        "max_exec_time",
        "total_exec_time",
        "rows",
    )


def top_statements(statements: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` slowest statements by mean time per snapshot, times at 2 decimals."""
    rows = distinct_rows(statements)
    return top_per_snapshot(rows, statement_order(), n).select(
        *K,
        F.col("rank").cast("int").alias("rank"),
        left(F.col("query"), 300).alias("query_300"),
        "calls",
        half_away(F.col("mean_exec_time"), 2).alias("mean_ms"),
        half_away(F.col("max_exec_time"), 2).alias("max_ms"),
        half_away(F.col("total_exec_time"), 2).alias("total_ms"),
        "rows",
    )


# ---------------------------------------------------------------- tables


def table_bloat(table_stats: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most bloated tables per snapshot with bloat percentage and band."""
    rows = distinct_rows(
        table_stats,
        keep=["schemaname", "relname", "n_dead_tup", "n_live_tup", "seq_scan", "idx_scan", "last_vacuum", "last_autovacuum"],
    ).withColumn("bloat_pct", bloat_pct(F.col("n_dead_tup"), F.col("n_live_tup")))
    ranked = top_per_snapshot(
        rows,
        [
            F.col("bloat_pct").desc_nulls_last(),
            F.col("n_live_tup").desc_nulls_last(),
            F.col("schemaname").asc(),
            F.col("relname").asc(),
            F.col("n_dead_tup").asc_nulls_last(),
            F.col("seq_scan").asc_nulls_last(),
            F.col("idx_scan").asc_nulls_last(),
        ],
        n,
    )
    band = F.when(F.col("bloat_pct") > 20, "high").when(F.col("bloat_pct") > 10, "medium").otherwise("low")
    return ranked.select(
        *K,
        F.col("rank").cast("int").alias("rank"),
        "schemaname",
        "relname",
        "n_dead_tup",
        "n_live_tup",
        "bloat_pct",
        "last_vacuum",
        "last_autovacuum",
        band.alias("band"),
    )


def bloat_summary(table_stats: DataFrame, n: int = 50) -> DataFrame:
    """Mean bloat (null as 0, 1 decimal), dead tuples and coverage over each snapshot's table_bloat rows."""
    tb = table_bloat(table_stats, n)
    avg = F.round(F.avg(F.coalesce(F.col("bloat_pct").cast("decimal(9,2)"), F.lit(0).cast("decimal(9,2)"))), 1)
    out = tb.groupBy(*K).agg(
        F.count(F.lit(1)).alias("table_count"),
        avg.alias("avg_bloat"),
        F.sum("n_dead_tup").alias("total_dead"),
    )
    return out.select(
        *K,
        "table_count",
        F.col("avg_bloat").cast("double").alias("avg_bloat_pct"),
        "total_dead",
        F.greatest(F.lit(60).cast("decimal(9,1)"), F.lit(100).cast("decimal(9,1)") - F.col("avg_bloat"))
        .cast("double")
        .alias("index_coverage"),
    )


def most_scanned_tables(table_stats: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tables with most sequential scans per snapshot."""
    rows = distinct_rows(table_stats, keep=["schemaname", "relname", "seq_scan", "idx_scan", "n_live_tup", "n_dead_tup"])
    ranked = top_per_snapshot(
        rows,
        [
            F.col("seq_scan").desc_nulls_last(),
            F.col("schemaname").asc(),
            F.col("relname").asc(),
            F.col("n_live_tup").asc_nulls_last(),
            F.col("n_dead_tup").asc_nulls_last(),
            F.col("idx_scan").asc_nulls_last(),
        ],
        n,
    )
    return ranked.select(
        *K,
        F.col("rank").cast("int").alias("rank"),
        "schemaname",
        "relname",
        "seq_scan",
        "idx_scan",
        "n_live_tup",
        "n_dead_tup",
        bloat_pct(F.col("n_dead_tup"), F.col("n_live_tup")).alias("bloat_pct"),
    )


def least_used_indexes(table_stats: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` least-scanned indexes per snapshot (each list element is one index)."""
    rows = distinct_rows(table_stats.filter(F.size("indexes") > 0), keep=["schemaname", "relname", "indexes"])
    rows = rows.select(*K, "schemaname", "relname", F.explode("indexes").alias("ix"))
    rows = rows.select(
        *K,
        "schemaname",
        "relname",
        F.col("ix.indexrelname").alias("indexrelname"),
        F.col("ix.idx_scan").alias("idx_scan"),
        F.col("ix.idx_tup_read").alias("idx_tup_read"),
        F.col("ix.idx_tup_fetch").alias("idx_tup_fetch"),
    )
    ranked = top_per_snapshot(
        rows,
        [
            F.col("idx_scan").asc_nulls_last(),
            F.col("schemaname").asc(),
            F.col("relname").asc(),
            F.col("indexrelname").asc_nulls_last(),
            F.col("idx_tup_read").asc_nulls_last(),
            F.col("idx_tup_fetch").asc_nulls_last(),
        ],
        n,
    )
    return ranked.select(
        *K,
        F.col("rank").cast("int").alias("rank"),
        "schemaname",
        "relname",
        "indexrelname",
        "idx_scan",
        "idx_tup_read",
        "idx_tup_fetch",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACTIVE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM pg_activity WHERE state IS NOT NULL AND state <> 'idle')
SELECT connection_id, snapshot_ts,
       CAST(row_number() OVER (PARTITION BY connection_id, snapshot_ts
            ORDER BY query_start ASC NULLS LAST, pid ASC NULLS LAST, state_change ASC NULLS LAST,
                     usename ASC NULLS LAST, query ASC NULLS LAST) AS INTEGER) AS rank,
       pid, usename, application_name, state, wait_event_type, wait_event, query_start, state_change,
       substring(query, 1, 200) AS query_200
FROM d
"""

SESSION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM pg_activity WHERE state IS NOT NULL AND state <> 'idle'),
l AS (SELECT connection_id, snapshot_ts,
             CASE WHEN coalesce(length(wait_event_type), 0) > 0 OR coalesce(length(wait_event), 0) > 0
                  THEN 'waiting' ELSE 'active' END AS label
      FROM d)
SELECT connection_id, snapshot_ts, count(*) AS total,
       count(*) FILTER (WHERE label = 'waiting') AS waiting,
       count(*) FILTER (WHERE label = 'active') AS active
FROM l GROUP BY connection_id, snapshot_ts
"""

BLOCKING_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT * FROM pg_activity),
b AS (SELECT connection_id, snapshot_ts, pid AS blocked_pid, usename AS blocked_user,
             substring(query, 1, 200) AS blocked_query, unnest(list_distinct(blocking_pids)) AS blocking_pid
      FROM d WHERE len(blocking_pids) > 0)
SELECT b.connection_id, b.snapshot_ts, b.blocked_pid, b.blocked_user, b.blocked_query,
       b.blocking_pid, x.usename AS blocking_user, substring(x.query, 1, 200) AS blocking_query
FROM b JOIN d x ON x.connection_id = b.connection_id AND x.snapshot_ts = b.snapshot_ts AND x.pid = b.blocking_pid
"""

SLOW_QUERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM pg_statements WHERE mean_exec_time > 1000),
r AS (SELECT *, row_number() OVER (PARTITION BY connection_id, snapshot_ts
        ORDER BY mean_exec_time DESC, query ASC, queryid ASC NULLS LAST, calls, max_exec_time,
                 total_exec_time, rows) AS rn FROM d)
SELECT connection_id, snapshot_ts, CAST(rn AS INTEGER) AS rank, query, queryid, calls, mean_exec_time,
       max_exec_time, total_exec_time, rows
FROM r WHERE rn <= 20
"""

TOP_STATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM pg_statements),
r AS (SELECT *, row_number() OVER (PARTITION BY connection_id, snapshot_ts
        ORDER BY mean_exec_time DESC, query ASC, queryid ASC NULLS LAST, calls, max_exec_time,
                 total_exec_time, rows) AS rn FROM d)
SELECT connection_id, snapshot_ts, CAST(rn AS INTEGER) AS rank, substring(query, 1, 300) AS query_300, calls,
       CAST(round(CAST(mean_exec_time AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_ms,
       CAST(round(CAST(max_exec_time AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_ms,
       CAST(round(CAST(total_exec_time AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_ms,
       rows
FROM r WHERE rn <= 10
"""

# bloat percentage on integers: round(10000 * dead / total) / 100, halves away from zero
_BLOAT_SQL = (
    "CASE WHEN n_live_tup + n_dead_tup > 0 THEN "
    "CAST((CAST(n_dead_tup AS HUGEINT) * 20000 + (n_live_tup + n_dead_tup)) "
    "// (2 * CAST(n_live_tup + n_dead_tup AS HUGEINT)) AS DOUBLE) / 100 END"
)

TABLE_BLOAT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM pg_table_stats),
b AS (SELECT *, {_BLOAT_SQL} AS bloat_pct FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY connection_id, snapshot_ts
        ORDER BY bloat_pct DESC NULLS LAST, n_live_tup DESC NULLS LAST, schemaname, relname,
                 n_dead_tup, seq_scan, idx_scan NULLS LAST) AS rn FROM b)
SELECT connection_id, snapshot_ts, CAST(rn AS INTEGER) AS rank, schemaname, relname, n_dead_tup, n_live_tup,
       bloat_pct, last_vacuum, last_autovacuum,
       CASE WHEN bloat_pct > 20 THEN 'high' WHEN bloat_pct > 10 THEN 'medium' ELSE 'low' END AS band
FROM r WHERE rn <= 50
"""

BLOAT_SUMMARY_SQL = f"""
WITH t AS ({TABLE_BLOAT_SQL}),
a AS (SELECT connection_id, snapshot_ts, count(*) AS table_count,
             round(avg(CAST(coalesce(bloat_pct, 0) AS DECIMAL(18,2))), 1) AS avg_bloat,
             sum(n_dead_tup) AS total_dead
      FROM t GROUP BY connection_id, snapshot_ts)
SELECT connection_id, snapshot_ts, table_count, CAST(avg_bloat AS DOUBLE) AS avg_bloat_pct,
       CAST(total_dead AS BIGINT) AS total_dead, CAST(greatest(60, 100 - avg_bloat) AS DOUBLE) AS index_coverage
FROM a
"""

MOST_SCANNED_TABLES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM pg_table_stats),
r AS (SELECT *, row_number() OVER (PARTITION BY connection_id, snapshot_ts
        ORDER BY seq_scan DESC NULLS LAST, schemaname, relname, n_live_tup, n_dead_tup,
                 idx_scan NULLS LAST) AS rn FROM d)
SELECT connection_id, snapshot_ts, CAST(rn AS INTEGER) AS rank, schemaname, relname, seq_scan, idx_scan,
       n_live_tup, n_dead_tup, {_BLOAT_SQL} AS bloat_pct
FROM r WHERE rn <= 20
"""

LEAST_USED_INDEXES_SQL = """
WITH d AS (SELECT DISTINCT * FROM pg_table_stats),
x AS (SELECT connection_id, snapshot_ts, schemaname, relname, unnest(indexes) AS ix FROM d),
e AS (SELECT connection_id, snapshot_ts, schemaname, relname, ix.indexrelname AS indexrelname,
             ix.idx_scan AS idx_scan, ix.idx_tup_read AS idx_tup_read, ix.idx_tup_fetch AS idx_tup_fetch FROM x),
r AS (SELECT *, row_number() OVER (PARTITION BY connection_id, snapshot_ts
        ORDER BY idx_scan ASC NULLS LAST, schemaname, relname, indexrelname NULLS LAST,
                 idx_tup_read NULLS LAST, idx_tup_fetch NULLS LAST) AS rn FROM e)
SELECT connection_id, snapshot_ts, CAST(rn AS INTEGER) AS rank, schemaname, relname, indexrelname, idx_scan,
       idx_tup_read, idx_tup_fetch
FROM r WHERE rn <= 20
"""


# ---------------------------------------------------------------- wait-for cycles

DEADLOCK_SCHEMA = "connection_id string, snapshot_ts timestamp, pid int, cycle_min_pid int, cycle_size int"


def snapshot_cycles_fn():
    """The grouped function of ``deadlock_cycles``: one snapshot's edges in, its cycle members out.

    Built as a closure so that executors receive it whole, without importing
    this package.
    """
    import pandas as pd

    def strong_components(edges: dict) -> list[list]:
        # Tarjan's strongly connected components, iterative (no recursion limit)
        index: dict = {}
        low: dict = {}
        on_stack: set = set()
        stack: list = []
        comps: list[list] = []
        counter = 0
        for root in edges:
            if root in index:
                continue
            index[root] = low[root] = counter
            counter += 1
            stack.append(root)
            on_stack.add(root)
            work = [(root, iter(edges[root]))]
            while work:
                v, it = work[-1]
                descended = False
                for w in it:
                    if w not in index:
                        index[w] = low[w] = counter
                        counter += 1
                        stack.append(w)
                        on_stack.add(w)
                        work.append((w, iter(edges[w])))
                        descended = True
                        break
                    if w in on_stack:
                        low[v] = min(low[v], index[w])
                if descended:
                    continue
                work.pop()
                if work:
                    u = work[-1][0]
                    low[u] = min(low[u], low[v])
                if low[v] == index[v]:
                    comp = []
                    while True:
                        w = stack.pop()
                        on_stack.discard(w)
                        comp.append(w)
                        if w == v:
                            break
                    comps.append(comp)
        return comps

    def cycles(pdf: pd.DataFrame) -> pd.DataFrame:
        edges: dict = {}
        for a, b in zip(pdf["blocked_pid"].tolist(), pdf["blocking_pid"].tolist()):
            edges.setdefault(a, set()).add(b)
            edges.setdefault(b, set())
        cid, ts = pdf["connection_id"].iloc[0], pdf["snapshot_ts"].iloc[0]
        rows = []
        for comp in strong_components(edges):
            if len(comp) > 1 or comp[0] in edges[comp[0]]:
                m = min(comp)
                rows.extend((cid, ts, int(p), int(m), len(comp)) for p in comp)
        return pd.DataFrame(rows, columns=["connection_id", "snapshot_ts", "pid", "cycle_min_pid", "cycle_size"])

    return cycles


def deadlock_cycles(activity: DataFrame) -> DataFrame:
    """Sessions on a directed cycle of the wait-for graph of their snapshot, chains of any length.

    The graph of one snapshot has an edge blocked -> blocking for each blocked-by
    pair; its strongly connected components with two or more pids, or with a
    self edge, are deadlocks.  Edges whose ends cannot be on a cycle are
    dropped first; each snapshot's remaining edges (bounded by the server's
    sessions) form one group, evaluated with Tarjan's algorithm in a grouped
    pandas function; snapshots spread over all tasks.
    """
    edges = blocking_pairs(activity).select(*K, "blocked_pid", "blocking_pid").distinct()
    # a session with no incoming or no outgoing wait cannot lie on a cycle: two semi-joins drop
    # such edges before any Python runs, so snapshots with plain lock chains never reach pandas
    waits = edges.select(*K, F.col("blocked_pid").alias("pid")).distinct()
    waited_on = edges.select(*K, F.col("blocking_pid").alias("pid")).distinct()
    edges = edges.join(
        waits.withColumnRenamed("pid", "blocking_pid"), [*K, "blocking_pid"], "left_semi"
    ).join(waited_on.withColumnRenamed("pid", "blocked_pid"), [*K, "blocked_pid"], "left_semi")
    return edges.groupBy(*K).applyInPandas(snapshot_cycles_fn(), DEADLOCK_SCHEMA)


DEADLOCK_CYCLES_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM pg_activity),
e AS (SELECT DISTINCT b.connection_id, b.snapshot_ts, b.pid AS a, x.pid AS b
      FROM (SELECT connection_id, snapshot_ts, pid, unnest(list_distinct(blocking_pids)) AS bp FROM d) b
      JOIN d x ON x.connection_id = b.connection_id AND x.snapshot_ts = b.snapshot_ts AND x.pid = b.bp),
r(connection_id, snapshot_ts, a, b) AS (
  SELECT connection_id, snapshot_ts, a, b FROM e
  UNION
  SELECT r.connection_id, r.snapshot_ts, r.a, e.b FROM r JOIN e
    ON e.connection_id = r.connection_id AND e.snapshot_ts = r.snapshot_ts AND e.a = r.b),
c AS (SELECT r1.connection_id, r1.snapshot_ts, r1.a AS pid, r1.b AS other
      FROM r r1 JOIN r r2 ON r1.connection_id = r2.connection_id AND r1.snapshot_ts = r2.snapshot_ts
                          AND r1.a = r2.b AND r1.b = r2.a)
SELECT connection_id, snapshot_ts, CAST(pid AS INTEGER) AS pid, CAST(min(other) AS INTEGER) AS cycle_min_pid,
       CAST(count(DISTINCT other) AS INTEGER) AS cycle_size
FROM c GROUP BY connection_id, snapshot_ts, pid
"""

SESSION_STATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM pg_activity WHERE state IS NOT NULL AND state <> 'idle'),
a AS (SELECT *, CAST(floor((epoch_us(snapshot_ts) - epoch_us(query_start)) / 1000.0) AS BIGINT) AS age_ms FROM d)
SELECT connection_id, snapshot_ts, pid,
       CASE WHEN coalesce(length(wait_event_type), 0) > 0 OR coalesce(length(wait_event), 0) > 0
            THEN 'waiting' ELSE 'active' END AS label,
       CASE WHEN coalesce(length(query), 0) = 0 THEN '(no query text)' ELSE query END AS query_text,
       age_ms,
       CASE WHEN age_ms IS NULL THEN NULL
            WHEN age_ms < 1000 THEN age_ms || 'ms'
            WHEN age_ms < 60000 THEN CAST(floor(age_ms / 1000.0 + 0.5) AS BIGINT) || 's'
            ELSE CAST(floor(age_ms / 60000.0) AS BIGINT) || 'm '
                 || CAST(floor((age_ms - floor(age_ms / 60000.0) * 60000) / 1000.0 + 0.5) AS BIGINT) || 's' END AS age_text
FROM a
"""
