"""Threshold and rule cases on small hand-built rows, each on both sides of its boundary.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetwatch.functions import cipher
from fleetwatch.operators import detectors, governance, metrics, registry, reports, telemetry
from fleetwatch.schemas import TABLES
from fleetwatch.sources import backup

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
CID = "00000000-0000-0000-0000-000000000001"


def table(spark, name, rows):
    schema = TABLES[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def sev(df, key):
    return {r[key]: r["severity"] for r in df.collect()}


def test_low_cache_hit_thresholds(spark):
    # (hit, read) -> ratio 90.00, 89.99, 80.00, 79.99, zero denominator, nulls
    cases = [(9000, 1000), (8999, 1001), (8000, 2000), (7999, 2001), (0, 0), (None, 5)]
    rows = [
        {"connection_id": f"c{i}", "snapshot_ts": T0, "sources_read": ["database"], "blks_hit": h, "blks_read": r}
        for i, (h, r) in enumerate(cases)
    ]
    out = detectors.detect_low_cache_hit(table(spark, "scan_snapshots", rows + rows[:2]))
    got = {r["connection_id"]: (r["severity"], r["cache_hit_ratio"]) for r in out.collect()}
    assert got == {"c1": ("warning", 89.99), "c2": ("warning", 80.0), "c3": ("high", 79.99)}


def test_exact_ratio_does_not_round_up_across_a_threshold(spark):
    # 89.994999... must round to 89.99, not 90.00
    rows = [{"connection_id": "c", "snapshot_ts": T0, "sources_read": [], "blks_hit": 89994999, "blks_read": 10005001}]
    out = detectors.detect_low_cache_hit(table(spark, "scan_snapshots", rows)).collect()
    assert [r["cache_hit_ratio"] for r in out] == [89.99]


def test_slow_query_thresholds(spark):
    means = [500.0, 500.01, 2000.004, 2000.01]
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "queryid": i, "query": f"select {i}", "calls": 1,
         "mean_exec_time": m, "max_exec_time": m, "total_exec_time": m, "rows": 1}
        for i, m in enumerate(means)
    ]
    out = detectors.detect_slow_query(table(spark, "pg_statements", rows))
    assert sev(out, "queryid") == {1: "warning", 2: "warning", 3: "high"}


def test_slow_query_keeps_five_slowest_and_shared_fingerprints(spark):
    long_prefix = "x" * 80
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "queryid": i, "query": long_prefix + str(i), "calls": 1,
         "mean_exec_time": 600.0 + i, "max_exec_time": 1.0, "total_exec_time": 1.0, "rows": 1}
        for i in range(7)
    ]
    out = detectors.detect_slow_query(table(spark, "pg_statements", rows)).collect()
    assert sorted(r["queryid"] for r in out) == [2, 3, 4, 5, 6]
    assert {r["fingerprint"] for r in out} == {"slow_query:" + long_prefix}


def test_long_transaction_thresholds(spark):
    ages = {1: 60.0, 2: 61.0, 3: 300.4, 4: 300.5, 5: -10.0}
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "pid": pid, "state": "active",
         "xact_start": T0 - dt.timedelta(seconds=a)}
        for pid, a in ages.items()
    ]
    out = detectors.detect_long_transaction(table(spark, "pg_activity", rows))
    got = {r["pid"]: (r["severity"], r["xact_secs"]) for r in out.collect()}
    assert got == {2: ("warning", 61), 3: ("warning", 300), 4: ("high", 301)}


def test_missing_index_examples(spark):
    cases = [(51, None, 1001), (51, 25, 1001), (50, None, 1001), (51, None, 1000), (52, 26, 1001)]
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "schemaname": "public", "relname": f"t{i}", "n_live_tup": live,
         "n_dead_tup": 0, "seq_scan": seq, "idx_scan": idx, "indexes": []}
        for i, (seq, idx, live) in enumerate(cases)
    ]
    out = detectors.detect_missing_index(table(spark, "pg_table_stats", rows)).collect()
    assert sorted(r["affected"] for r in out) == ["public.t0", "public.t1"]
    assert {r["fingerprint"] for r in out} == {"missing_index:public.t0", "missing_index:public.t1"}


def test_table_bloat_examples(spark):
    cases = [(50, 0), (100, 401), (100, 400), (100, 150)]
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "schemaname": "s", "relname": f"t{i}", "n_live_tup": live,
         "n_dead_tup": dead, "seq_scan": 0, "indexes": []}
        for i, (dead, live) in enumerate(cases)
    ]
    out = detectors.detect_table_bloat(table(spark, "pg_table_stats", rows))
    got = {r["affected"]: r["severity"] for r in out.collect()}
    assert got == {"s.t2": "warning", "s.t3": "high"}
    flags = detectors.detect_table_bloat(table(spark, "pg_table_stats", rows)).select("autofix", "safe_auto").distinct().collect()
    assert [(r[0], r[1]) for r in flags] == [(True, True)]


def test_mssql_slow_query_examples(spark):
    # one execution each: 200,999 us -> nothing; 201,000 -> warning; 1,001,000 -> high
    totals = {"h1": 200_999, "h2": 201_000, "h3": 1_001_000}
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "sql_handle": h, "execution_count": 1, "total_elapsed_time": t,
         "sql_text": f"select {h}"}
        for h, t in totals.items()
    ]
    out = detectors.detect_mssql_slow_query(table(spark, "mssql_query_stats", rows))
    assert sev(out, "sql_handle") == {"h2": "warning", "h3": "high"}


def test_mssql_slow_query_ranks_before_filtering(spark):
    # five statements with more total time but cheap per call push the slow one to sixth place
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "sql_handle": f"a{i}", "execution_count": 10_000,
         "total_elapsed_time": 10_000_000 + i, "sql_text": "cheap"}
        for i in range(5)
    ] + [{"connection_id": CID, "snapshot_ts": T0, "sql_handle": "slow", "execution_count": 1,
          "total_elapsed_time": 5_000_000, "sql_text": "slow"}]
    assert detectors.detect_mssql_slow_query(table(spark, "mssql_query_stats", rows)).count() == 0


def test_lock_contention_pairs(spark):
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "pid": 10, "blocking_pids": [20, 20, 99]},
        {"connection_id": CID, "snapshot_ts": T0, "pid": 11, "blocking_pids": [20]},
        {"connection_id": CID, "snapshot_ts": T0, "pid": 20, "blocking_pids": [10]},
        {"connection_id": CID, "snapshot_ts": T0, "pid": 30, "blocking_pids": None},
    ]
    out = detectors.detect_lock_contention(table(spark, "pg_activity", rows)).collect()
    got = sorted((r["blocked_pid"], r["blocking_pid"], r["affected"], r["fingerprint"]) for r in out)
    assert got == [
        (10, 20, "PID 10 ← 20", "lock_contention:20"),
        (11, 20, "PID 11 ← 20", "lock_contention:20"),
        (20, 10, "PID 20 ← 10", "lock_contention:10"),
    ]


def test_deadlock_cycles(spark):
    # a three-cycle, a self wait, and a chain that ends outside any cycle
    edges = {1: [2], 2: [3], 3: [1], 5: [5], 6: [7], 7: []}
    rows = [{"connection_id": CID, "snapshot_ts": T0, "pid": p, "blocking_pids": b} for p, b in edges.items()]
    out = telemetry.deadlock_cycles(table(spark, "pg_activity", rows)).collect()
    got = sorted((r["pid"], r["cycle_min_pid"], r["cycle_size"]) for r in out)
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 1)]


def test_session_age_text(spark):
    ages_ms = {1: 999, 2: 1499, 3: 1500, 4: 59_999, 5: 119_600, 6: 61_000}
    rows = [
        {"connection_id": CID, "snapshot_ts": T0, "pid": p, "state": "active", "query": "",
         "query_start": T0 - dt.timedelta(milliseconds=ms), "wait_event": "" if p % 2 else "Lock"}
        for p, ms in ages_ms.items()
    ]
    out = {r["pid"]: r for r in telemetry.session_states(table(spark, "pg_activity", rows)).collect()}
    assert {p: r["age_text"] for p, r in out.items()} == {
        1: "999ms", 2: "1s", 3: "2s", 4: "60s", 5: "1m 60s", 6: "1m 1s"
    }
    assert out[1]["query_text"] == "(no query text)"
    assert out[1]["label"] == "active" and out[2]["label"] == "waiting"


def _findings(spark, sevs):
    rows = [(CID, T0, s) for s in sevs]
    return spark.createDataFrame(rows, "connection_id string, snapshot_ts timestamp, severity string")


def _scans(spark, sources):
    return spark.createDataFrame(
        [(CID, T0, "postgresql", sources)], "connection_id string, snapshot_ts timestamp, engine string, sources_read array<string>"
    )


def test_stored_and_dashboard_scores(spark):
    issues = table(
        spark,
        "detected_issues",
        [
            {"id": f"i{k}", "connection_id": CID, "severity": s, "is_resolved": False, "issue_type": "x",
             "title": "t", "source": "scan", "detected_at": T0}
            for k, s in enumerate(["critical", "high", "warning", "info"])
        ],
    )
    conns = table(spark, "db_connections", [{"id": CID, "db_type": "postgresql", "status": "active"},
                                            {"id": "other", "db_type": "mssql", "status": "paused"}])
    scores = {r["connection_id"]: r["health_score"] for r in reports.stored_health_score(conns, issues).collect()}
    assert scores == {CID: 64, "other": 100}
    assert reports.fleet_summary(conns, issues).collect()[0]["health_score"] == 79


def test_rule_success_rate(spark):
    rules = table(spark, "remediation_rules", [{"id": "r1", "name": "n", "issue_type": "table_bloat", "mode": "auto",
                                               "is_active": True, "created_at": T0},
                                              {"id": "r2", "name": "m", "issue_type": "x", "mode": "off",
                                               "is_active": False, "created_at": T0}])
    acts = table(spark, "remediation_actions", [{"id": f"a{i}", "rule_id": "r1", "status": s, "action_type": "t",
                                                 "applied_at": T0} for i, s in enumerate(["applied", "failed", "dismissed"])])
    got = {r["rule_id"]: r["success_rate"] for r in reports.rule_effectiveness(rules, acts).collect()}
    assert got == {"r1": 33.33, "r2": None}


def test_authorize_examples(spark):
    pairs = [("db_admin", "db_operator", True), ("db_operator", "db_operator", True), ("db_admin", "db_viewer", True),
             ("db_viewer", "db_operator", False), ("db_operator", "db_admin", False), (None, "db_viewer", False),
             ("DB_ADMIN", "db_viewer", False), ("", "db_viewer", False)]
    reqs = table(spark, "api_requests", [{"request_id": i, "ts": T0, "method": "GET", "path": "/p", "role": r,
                                           "required_role": q} for i, (r, q, _) in enumerate(pairs)])
    got = {r["request_id"]: r["allowed"] for r in governance.authorize_requests(reqs).collect()}
    assert got == {i: a for i, (_, _, a) in enumerate(pairs)}


def test_cipher_round_trip_and_fresh_iv(spark):
    df = spark.createDataFrame([("a", "alice"), ("b", "alice"), ("c", None), ("d", "zoë ünïcode")], "id string, u string")
    enc = df.select("id", "u", cipher.encrypt(df["u"], "s3cret").alias("e")).cache()
    rows = {r["id"]: r for r in enc.collect()}
    assert ":" in rows["a"]["e"] and rows["a"]["e"] != rows["b"]["e"] and rows["c"]["e"] is None
    dec = enc.select("id", cipher.decrypt(enc["e"], "s3cret").alias("p"), cipher.decrypt(enc["e"], "wrong").alias("w"))
    got = {r["id"]: (r["p"], r["w"]) for r in dec.collect()}
    assert {k: v[0] for k, v in got.items()} == {"a": "alice", "b": "alice", "c": None, "d": "zoë ünïcode"}
    assert all(v[1] is None for v in got.values())
    bad = spark.createDataFrame([("x",), ("nocolon",), ("AAAA:BBBB",)], "e string")
    assert [r[0] for r in bad.select(cipher.decrypt(bad["e"], "s3cret")).collect()] == [None, None, None]


# The columns of scan findings that the ledger reads.
FOUND = (
    "connection_id string, snapshot_ts timestamp, fingerprint string, issue_type string, severity string, title string, finding_no int, "
    "description string, affected string"
)


def test_scan_metrics_null_rules(spark):
    conns = table(spark, "db_connections", [{"id": CID, "db_type": "postgresql", "status": "paused"}])
    snaps = table(spark, "scan_snapshots", [
        {"connection_id": CID, "snapshot_ts": T0, "sources_read": ["statements"], "blks_hit": 1, "blks_read": 0},
        {"connection_id": CID, "snapshot_ts": T0 + dt.timedelta(minutes=1), "sources_read": ["activity"]},
    ])
    act = table(spark, "pg_activity", [{"connection_id": CID, "snapshot_ts": T0 + dt.timedelta(minutes=1), "pid": 1,
                                        "state": "idle in transaction"}])
    st = table(spark, "pg_statements", [])
    got = {r["snapshot_ts"]: r for r in metrics.scan_metrics_pg(conns, snaps, act, st).collect()}
    a = got[T0]
    assert (a["active_connections"], a["cache_hit_ratio"], a["avg_query_ms"], a["slow_query_count"]) == (None, 100.0, None, 0)
    b = got[T0 + dt.timedelta(minutes=1)]
    assert (b["idle_in_tx"], b["active_connections"], b["avg_query_ms"], b["slow_query_count"]) == (1, 0, None, None)


@pytest.mark.parametrize("preds,expected", [([], set()), (["severity = 'critical'"], {"a"}),
                                            (["severity = 'critical'", "connection_id IS NULL"], {"a", "b"})])
def test_row_policies(spark, preds, expected):
    issues = table(spark, "detected_issues", [
        {"id": "a", "connection_id": CID, "severity": "critical"},
        {"id": "b", "connection_id": None, "severity": None},
    ])
    assert {r["id"] for r in governance.apply_row_policies(issues, preds).collect()} == expected


def test_rule_and_capture_checks(spark):
    from fleetwatch.sources import validate

    good = "11111111-2222-3333-4444-555555555555"
    rules = table(spark, "remediation_rules", [
        {"id": good, "name": "ok", "issue_type": "table_bloat", "trigger_condition": "{}", "action_description": "d",
         "mode": "auto", "is_active": True, "created_at": T0},
        {"id": "not-a-uuid", "name": "", "issue_type": "low_cache_hit", "trigger_condition": "", "action_description": "d",
         "mode": "AUTO", "is_active": True, "created_at": T0},
    ])
    got = {r["id"]: r["reasons"] for r in validate.rule_checks(rules).collect()}
    assert got[good] == []
    assert got["not-a-uuid"] == ["id_format", "issue_type", "mode", "name_length", "trigger_condition_empty"]
    conns = table(spark, "db_connections", [{"id": good}])
    issues = table(spark, "detected_issues", [{"id": good}])
    caps = table(spark, "plan_captures", [
        {"capture_id": "a", "connection_id": good, "query_text": "q", "plan_json": "[]", "issue_id": good, "captured_at": T0},
        {"capture_id": "b", "connection_id": "99999999-2222-3333-4444-555555555555", "query_text": "q",
         "plan_json": "[{", "plan_type": "later", "captured_at": T0},
    ])
    got = {r["capture_id"]: r["reasons"] for r in validate.capture_checks(caps, conns, issues).collect()}
    assert got == {"a": [], "b": ["plan_json", "plan_type", "unknown_connection"]}


def test_issue_and_rule_deletes(spark):
    issues = table(spark, "detected_issues", [{"id": "i1"}, {"id": "i2"}])
    actions = table(spark, "remediation_actions", [{"id": "a1", "issue_id": "i1", "rule_id": "r1"},
                                                  {"id": "a2", "issue_id": "i2", "rule_id": "r2"}])
    plans = table(spark, "plan_captures", [{"capture_id": "p1", "issue_id": "i1"}, {"capture_id": "p2", "issue_id": "i2"}])
    ids = spark.createDataFrame([("i1",)], "id string")
    nxt, counts = registry.delete_issues(issues, actions, plans, ids)
    assert [r["id"] for r in nxt["detected_issues"].collect()] == ["i2"]
    assert [r["id"] for r in nxt["remediation_actions"].collect()] == ["a2"]
    assert {r["capture_id"]: r["issue_id"] for r in nxt["plan_captures"].collect()} == {"p1": None, "p2": "i2"}
    assert {r["table_name"]: (r["rows_deleted"], r["rows_nulled"]) for r in counts.collect()} == {
        "detected_issues": (1, 0), "remediation_actions": (1, 0), "plan_captures": (0, 1)}
    rules = table(spark, "remediation_rules", [{"id": "r1"}, {"id": "r2"}])
    nxt, _ = registry.delete_rules(rules, actions, spark.createDataFrame([("r1",)], "id string"))
    assert {r["id"]: r["rule_id"] for r in nxt["remediation_actions"].collect()} == {"a1": None, "a2": "r2"}


def test_role_and_grant_inventories(spark):
    # made-up role and grant rows as a collector would land them
    roles = spark.createDataFrame(
        [("app", True, False, False, False, None), ("pg_monitor", False, False, False, False, None),
         ("pgx", True, False, False, False, None), ("admin", True, True, True, True, T0)],
        "rolname string, rolcanlogin boolean, rolsuper boolean, rolcreatedb boolean, rolcreaterole boolean, rolvaliduntil timestamp",
    )
    assert [r["role_name"] for r in governance.role_inventory(roles).collect()] == ["admin", "app"]
    grants = spark.createDataFrame(
        [("app", "public", "orders", "SELECT", "NO"), ("app", "pg_catalog", "pg_class", "SELECT", "NO"),
         ("bob", "information_schema", "tables", "SELECT", "NO")],
        "grantee string, table_schema string, table_name string, privilege_type string, is_grantable string",
    )
    assert [(r["grantee"], r["table_name"]) for r in governance.grant_inventory(grants).collect()] == [("app", "orders")]


def test_collector_stamps_rows_and_records_sources(spark):
    """An in-memory embedded Derby database stands in for a monitored target (made-up rows)."""
    from fleetwatch.sources import collect

    url = "jdbc:derby:memory:fleet_target;create=true"
    rows = spark.createDataFrame([(101, "app", "active"), (102, "app", "idle")], "pid int, usename string, state string")
    rows.write.format("jdbc").option("url", url).option("dbtable", "STAT_ACTIVITY").mode("overwrite").save()
    sources = {"activity": "SELECT * FROM APP.STAT_ACTIVITY", "statements": "SELECT * FROM APP.NO_SUCH_VIEW"}
    target = {"id": CID, "db_type": "postgresql", "host": "h", "port": 1, "db_name": "d", "username": "u"}
    got = collect.collect_target_stats(
        spark, [target], {CID: ""}, T0, url_for=lambda t: url, sources_for=lambda db_type: sources
    )
    assert [(r["connection_id"], r["snapshot_ts"], r["sources_read"]) for r in got["scan_snapshots"].collect()] == [
        (CID, T0, ["activity"])
    ]
    act = got["activity"].orderBy("pid").collect()
    assert [(r["connection_id"], r["snapshot_ts"], r["pid"], r["state"]) for r in act] == [
        (CID, T0, 101, "active"), (CID, T0, 102, "idle")
    ]
    assert "statements" not in got


def test_user_checks(spark):
    from fleetwatch.sources import validate

    # made-up accounts
    users = spark.createDataFrame(
        [("1", "alice", "alice@example.test", "db_viewer"), ("2", "al", "not-an-email", "root"),
         ("3", "alice", "alice@example.test", "db_admin")],
        "id string, username string, email string, role string",
    )
    got = {r["id"]: r["reasons"] for r in validate.user_checks(users).collect()}
    assert got == {
        "1": ["duplicate_email", "duplicate_username"],
        "2": ["email_format", "role", "username_length"],
        "3": ["duplicate_email", "duplicate_username"],
    }


def test_backup_report_names_the_connection(spark, tmp_path):
    connections = table(spark, "db_connections", [{"id": CID, "name": "orders"}])
    issues = table(spark, "detected_issues", [{"id": "i", "connection_id": CID}])
    backup.snapshot_tables(spark, {"detected_issues": issues}, str(tmp_path), "orders", T0, CID)
    backup.snapshot_tables(spark, {"all_issues": issues}, str(tmp_path), "fleet", T0)
    rows = backup.backup_report(backup.backup_history(spark, str(tmp_path)), connections).collect()
    assert {r["table_name"]: (r["db_name"], r["backup_path"].split("/")[-1], r["rows_written"]) for r in rows} == {
        "detected_issues": ("orders", "detected_issues", 1),
        "all_issues": (None, "all_issues", 1),
    }
