"""Blocking chains, rule changes and histories of counters against plain Python and hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetwatch import jobs
from fleetwatch.operators import access, blocking, registry, rule_changes, timeline
from fleetwatch.schemas import PG_ACTIVITY, PG_STATEMENTS, REMEDIATION_ACTIONS, REMEDIATION_REQUESTS, REMEDIATION_RULES
from fleetwatch.sources import ingest
from fleetwatch.sources.tables import Tables

T0 = dt.datetime(2026, 3, 1, 12)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


# ---------------------------------------------------------------- blocking chains


def plain_roots(sessions: list[tuple[int, list[int] | None]]) -> dict[int, tuple[int, int, int]]:
    """Direct waiters, all waiters and the longest way of each root, by relaxing distances until nothing changes."""
    pids = {p for p, _ in sessions}
    waits = {(p, b) for p, blockers in sessions for b in blockers or [] if b in pids}
    found = {}
    for root in {b for _, b in waits} - {p for p, _ in waits}:
        steps = {root: 0}
        for _ in pids:
            for waiter, blocker in waits:
                if blocker in steps:
                    steps[waiter] = min(steps.get(waiter, len(pids)), steps[blocker] + 1)
        del steps[root]
        found[root] = (sum(s == 1 for s in steps.values()), len(steps), max(steps.values()))
    return found


def test_root_blockers_on_chains_cycles_and_shared_waiters(spark):
    draw = random.Random(4)
    snapshots = [
        [(1, None), (2, [1]), (3, [2]), (4, [3, 1])],  # a chain with a short cut
        [(1, [2]), (2, [1]), (3, [1])],  # a cycle that nobody holds up
        [(1, []), (2, [1, 3]), (3, [2]), (4, [3])],  # a cycle behind a root
        [(1, None), (2, None), (3, [1, 2, 9, 3])],  # waits on two roots, an absent session and itself
        [(1, [1]), (2, [1])],  # waits on itself: no root
        [(i, [i - 1]) for i in range(1, 400)] + [(0, None)],
    ]
    for _ in range(40):
        pids = range(draw.randrange(2, 12))
        snapshots.append([(p, draw.choices(range(14), k=draw.choice([0, 0, 1, 2]))) for p in pids])
    rows = [
        {"connection_id": f"c{n % 3}", "snapshot_ts": at(n), "pid": p, "blocking_pids": b, "usename": f"u{p}", "state": "active", "query": "q" * 300}
        for n, sessions in enumerate(snapshots) for p, b in sessions
    ]
    got = {}
    for r in blocking.root_blockers(table(spark, PG_ACTIVITY, rows + rows[:9])).collect():
        assert r.usename == f"u{r.root_pid}" and r.query_200 == "q" * 200
        got.setdefault(r.snapshot_ts, {})[r.root_pid] = (r.direct_waiters, r.waiting_sessions, r.longest_chain)
    want = {at(n): plain_roots(s) for n, s in enumerate(snapshots)}
    assert got == {ts: roots for ts, roots in want.items() if roots}


def test_root_blockers_of_the_fleet(spark, folder):
    snapshots: dict = {}
    for r in Tables(spark, folder).pg_activity.select("connection_id", "snapshot_ts", "pid", "blocking_pids").distinct().collect():
        snapshots.setdefault((r.connection_id, r.snapshot_ts), []).append((r.pid, r.blocking_pids))
    want = {(*k, root): v for k, s in snapshots.items() for root, v in plain_roots(s).items()}
    got = jobs.root_blockers(spark, folder).collect()
    assert {(r.connection_id, r.snapshot_ts, r.root_pid): (r.direct_waiters, r.waiting_sessions, r.longest_chain) for r in got} == want
    assert len(got) == len(want)


# ---------------------------------------------------------------- rule changes


def plain_replay(rules: list[dict], requests: list[dict]) -> tuple[dict, set]:
    """The rules after all changes one by one, and the refused requests."""
    now, refused = {r["id"]: dict(r) for r in rules}, set()
    for q in sorted((q for q in requests if q["operation"] != "fix"), key=lambda q: (q["requested_at"], q["request_id"])):
        here, known_mode = q["rule_id"] in now, q["mode"] in (None, "auto", "suggest", "off")
        fine = 1 <= len(q["name"] or "") <= 255 and q["trigger_condition"] and q["action_description"] and q["issue_type"] in rule_changes.ISSUE_TYPES
        if q["operation"] == "create" and q["rule_id"] is not None and not here and known_mode and fine:
            now[q["rule_id"]] = {c: q[c] for c in rule_changes.TEXTS} | {
                "id": q["rule_id"], "mode": q["mode"] or "suggest", "is_active": True, "created_at": q["requested_at"],
            }
        elif q["operation"] == "update" and here and known_mode:
            now[q["rule_id"]] |= {c: q[c] for c in ("mode", "is_active") if q[c] is not None}
        elif q["operation"] == "delete" and here:
            del now[q["rule_id"]]
        else:
            refused.add(q["request_id"])
    return now, refused


def as_dicts(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def test_rule_changes_of_the_fleet(spark, folder):
    t = Tables(spark, folder)
    want, _ = plain_replay(as_dicts(t.remediation_rules), as_dicts(t.remediation_requests))
    got = as_dicts(jobs.apply_rule_changes(spark, folder))
    assert {r["id"]: r for r in got} == want and len(got) == len(want)


def test_rule_changes_depend_on_what_came_before(spark):
    """Made-up changes to few ids, most of which are refused at some time."""
    draw = random.Random(8)
    texts = {"issue_type": "deadlock", "trigger_condition": "{}", "action_description": "d"}
    rules = [{"id": i, "name": i, **texts, "mode": "auto", "is_active": False, "created_at": at(-9)} for i in "ab"]
    requests = []
    for n in range(400):
        operation = draw.choice(["create", "update", "delete", "fix", "rename"])
        requests.append({c: None for c in REMEDIATION_REQUESTS.names} | {
            "request_id": n, "requested_at": at(draw.randrange(90)), "requested_by": "op", "operation": operation,
            "rule_id": draw.choice(["a", "b", "c", "d", None]), "mode": draw.choice([None, "off", "auto", "bad"]), "is_active": draw.choice([None, True, False]),
        } | ({"name": draw.choice(["n", "", "x" * 256, f"rule {n}"]), **texts} if operation == "create" else {}))
    actions = [{"id": f"{r}{m}", "rule_id": r, "status": "applied", "applied_at": at(m)} for r in ["a", "b", "c", "d", None] for m in (-5, 30, 95)]
    tables = table(spark, REMEDIATION_RULES, rules), table(spark, REMEDIATION_ACTIONS, actions)
    replayed = rule_changes.replay(tables[0], table(spark, REMEDIATION_REQUESTS, requests)).cache()
    parts = {name: as_dicts(df) for name, df in rule_changes.outcomes(*tables, replayed).items()}
    want, refused = plain_replay([dict.fromkeys(REMEDIATION_RULES.names) | r for r in rules], requests)
    assert {r["id"]: r for r in parts["remediation_rules"]} == want
    assert {r["request_id"] for r in parts["refused_changes"]} == refused and all(r["reason"] for r in parts["refused_changes"])

    # The audit log alone leads from the first rules to the last ones.
    images = {r["id"]: r["name"] for r in rules}
    assert len(parts["audit_log"]) == len([q for q in requests if q["operation"] != "fix"]) - len(refused)
    order = {registry_id: n for n, registry_id in enumerate(r["id"] for r in as_dicts(
        replayed.where("request_id IS NOT NULL AND reason IS NULL").orderBy("requested_at", "request_id").select(F.md5(F.concat(F.lit("rule change "), "request_id")).alias("id"))))}
    for row in sorted(parts["audit_log"], key=lambda r: order[r["id"]]):
        old, new = (json.loads(row[side]) if row[side] else None for side in ("old_data", "new_data"))
        assert (old or {}).get("name") == images.get(row["record_id"])
        images[row["record_id"]] = (new or {}).get("name")
    assert {i: name for i, name in images.items() if name is not None} == {i: r["name"] for i, r in want.items()}

    kept = {r["id"]: r["rule_id"] for r in parts["remediation_actions"]}
    assert len(kept) == len(actions)
    for rule in "abcd":
        assert kept[f"{rule}-5"] is None  # every id was deleted after that
        assert kept[f"{rule}95"] == (rule if rule in want else None)


# ---------------------------------------------------------------- counters over time


def test_a_second_purge_finds_nothing(spark, folder):
    t, cutoff = Tables(spark, folder), dt.datetime(2026, 2, 1)
    nxt, touched = registry.purge_resolved_issues(t.detected_issues, t.remediation_actions, t.plan_captures, cutoff)
    assert touched.count() > 0
    assert registry.purge_resolved_issues(*nxt.values(), cutoff)[1].count() == 0
    gone = touched.where("table_name = 'detected_issues'").select(F.col("row_id").alias("issue_id"))
    assert all(nxt[name].join(gone, "issue_id", "left_semi").count() == 0 for name in ("remediation_actions", "plan_captures"))


def test_a_second_ingest_puts_no_row_aside_again(spark, tmp_path):
    # made-up rows: one valid, two invalid and alike, one without a connection
    rows = [{"connection_id": "c", "snapshot_ts": at(0), "queryid": n, "query": "q", "calls": calls} for n, calls in ((1, 5), (2, -1), (2, -1))]
    table(spark, PG_STATEMENTS, [*rows, {"snapshot_ts": at(0), "calls": 1}]).write.parquet(f"{tmp_path}/landing/pg_statements.parquet")
    counts = []
    for _ in range(2):
        report, = ingest.ingest_table(spark, f"{tmp_path}/landing", f"{tmp_path}/out", "pg_statements").collect()
        counts.append((report.rows_quarantined, report.rows_written, spark.read.parquet(f"{tmp_path}/out/_quarantine/pg_statements").count()))
    assert counts == [(3, 1, 3), (3, 0, 3)]


# ---------------------------------------------------------------- health over time


def test_health_timeline_splits_states_at_midnight(spark):
    rows = [("a", at(0), 100, "Healthy"), ("a", at(60), 40, "At Risk"), ("a", at(60), 40, "At Risk"), ("a", at(36 * 60), None, None), ("a", at(37 * 60), 90, "Healthy"), ("b", at(0), 10, "At Risk")]
    scans = spark.createDataFrame(rows, "connection_id string, snapshot_ts timestamp, health_score int, band string")
    found = {r.health_date.day: tuple(r)[2:] for r in timeline.health_timeline(scans).collect()}
    hour = 3600.0
    assert found == {
        1: (hour, 0.0, 11 * hour, 0.0, pytest.approx((100 + 11 * 40) / 12), 40),
        2: (0.0, 0.0, 24 * hour, 0.0, 40.0, 40),
        3: (0.0, 0.0, 0.0, hour, None, None),
    }


def test_effective_access_of_owners_public_and_superusers(spark):
    """Made-up roles and grants of one database."""
    roles = spark.createDataFrame(
        [("c", at(5), name, login, boss, until) for name, login, boss, until in
         [("ann", True, False, None), ("bob", True, False, at(9)), ("root", True, True, None), ("gone", True, False, at(5)), ("group", False, False, None)]],
        "connection_id string, snapshot_ts timestamp, rolname string, rolcanlogin boolean, rolsuper boolean, rolvaliduntil timestamp",
    )
    grants = spark.createDataFrame(
        [("c", at(5), "ann", "s", "t", "UPDATE"), ("c", at(5), "PUBLIC", "s", "t", "SELECT"), ("c", at(5), "group", "s", "u", "SELECT"), ("c", at(1), "bob", "s", "u", "SELECT"), ("c", at(5), "bob", "pg_catalog", "x", "SELECT")],
        "connection_id string, snapshot_ts timestamp, grantee string, table_schema string, table_name string, privilege_type string",
    )
    policies = spark.createDataFrame([("c", at(5), "s", "t")], "connection_id string, snapshot_ts timestamp, schemaname string, tablename string")
    found = {(r.rolname, r.table_name): (r.privileges, r.only_public, r.row_limited) for r in access.effective_access(roles, grants, policies).collect()}
    every = (list(access.TABLE_PRIVILEGES), False, False)
    assert found == {("ann", "t"): (["SELECT", "UPDATE"], False, True), ("bob", "t"): (["SELECT"], True, True), ("root", "t"): every, ("root", "u"): every}
