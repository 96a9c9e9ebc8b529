"""Laws that hold whatever the data: idempotent loads, round trips, stream equals batch."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetwatch import jobs, work_dir
from fleetwatch.operators import registry, warehouse
from fleetwatch.operators.telemetry import row_fingerprint
from fleetwatch.sources import backup, ingest
from fleetwatch.sources.tables import Tables, read_if_present
from fleetwatch.testing import spark_rows


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_cube_grand_total_equals_summary_and_grid_sums_to_facts(spark, sf):
    inc = warehouse.extract_incidents(*(Tables(spark, sf).read(n) for n in ("detected_issues", "db_connections", "remediation_actions")))
    cube = warehouse.incident_cube(inc)
    top = cube.filter(F.col("grouping_id") == 63).collect()
    summ = warehouse.incident_summary(inc).collect()[0]
    assert len(top) == 1
    g = top[0]
    assert (g["total_incidents"], g["resolved_count"], g["avg_resolution_mins"], g["fix_success_rate"]) == (
        summ["total_incidents"], summ["total_resolved"], summ["avg_resolution_mins"], summ["fix_success_rate"])
    grid = warehouse.heatmap_grid(warehouse.incident_heatmap(inc))
    assert grid.count() == 168
    assert grid.agg(F.sum("incident_count")).first()[0] == inc.count()


def test_cube_chosen_dimensions_and_filters(spark, sf):
    inc = warehouse.extract_incidents(*(Tables(spark, sf).read(n) for n in ("detected_issues", "db_connections", "remediation_actions")))
    c = warehouse.incident_cube(inc, ["severity", "day"], ["total_incidents"], issue_type="table_bloat")
    rows = c.collect()
    assert {r["grouping_id"] for r in rows} <= {0, 1, 2, 3}
    total = [r for r in rows if r["grouping_id"] == 3][0]["total_incidents"]
    assert total == inc.filter(F.col("issue_category") == "table_bloat").count()
    assert all(r["resolved_count"] is None and r["issue_type"] is None for r in rows)
    with pytest.raises(ValueError):
        warehouse.incident_cube(inc, [], ["total_incidents"])


def test_second_star_load_adds_nothing(spark, sf):
    t = Tables(spark, sf)
    inc = warehouse.extract_incidents(t.detected_issues, t.db_connections, t.remediation_actions)
    star_dir = work_dir(spark, "star-test")
    warehouse.load_star(spark, star_dir, inc)
    first = {k: v.count() for k, v in warehouse.read_star(spark, star_dir).items()}
    deltas = warehouse.star_deltas(warehouse.read_star(spark, star_dir), inc)
    assert {k: v.count() for k, v in deltas.items()} == {k: 0 for k in deltas}
    warehouse.load_star(spark, star_dir, inc)
    assert {k: v.count() for k, v in warehouse.read_star(spark, star_dir).items()} == first
    _, a = spark_rows(warehouse.star_incidents(warehouse.read_star(spark, star_dir)))
    _, b = spark_rows(inc.select(*warehouse.INCIDENT_COLUMNS))
    assert a == b


def test_ingest_law_and_rerun(spark, sf):
    out = work_dir(spark, "ingest-test")
    r1 = ingest.ingest_snapshots(spark, sf, out).collect()
    assert all(r["rows_read"] == r["rows_quarantined"] + r["duplicates_dropped"] + r["rows_written"] for r in r1)
    for table in ("pg_activity", "scan_snapshots"):
        written = spark.read.parquet(f"{out}/{table}")
        raw = Tables(spark, sf).read(table)
        assert written.drop("snapshot_date").count() == raw.dropDuplicates().count()
    r2 = ingest.ingest_snapshots(spark, sf, out).collect()
    assert sum(r["rows_written"] for r in r2) == 0


def test_snapshot_then_restore_gives_the_rows_back(spark, tiny):
    t = Tables(spark, tiny)
    root = work_dir(spark, "backup-test")
    hist = backup.snapshot_tables(spark, {"detected_issues": t.detected_issues}, root, "fleet", dt.datetime(2026, 3, 15))
    h = hist.collect()[0]
    assert h["status"] == "success" and h["rows_written"] == t.detected_issues.count()
    assert h["backup_path"] == "fleet_2026-03-15T00-00-00-000Z/detected_issues"
    restored = backup.restore_snapshot(spark, root, h["id"], work_dir(spark, "restore-test"))
    _, a = spark_rows(restored)
    _, b = spark_rows(t.detected_issues)
    assert a == b
    with pytest.raises(backup.RestoreRefused):
        backup.restore_snapshot(spark, root, "no-such-backup", work_dir(spark, "restore-test"))


def test_stream_equals_batch(spark, tiny):
    _, s = spark_rows(jobs.stream_fleet_scan(spark, tiny))
    _, b = spark_rows(jobs.fleet_scan(spark, tiny))
    assert s == b


def test_stream_live_metrics_keep_latest_snapshot(spark, tiny):
    live = jobs.stream_live_metrics(spark, tiny)
    batch = jobs.live_metrics(spark, tiny)
    latest = batch.groupBy("connection_id").agg(F.max("snapshot_ts").alias("snapshot_ts")).join(
        batch, ["connection_id", "snapshot_ts"]
    )
    _, a = spark_rows(live.drop("cache_good", "has_slow"))
    _, b = spark_rows(latest.select(*live.drop("cache_good", "has_slow").columns))
    assert a == b


def _brute_force_bursts(rows, limit=10, window_us=300_000_000):
    by_key = defaultdict(list)
    for rid, key, ts in rows:
        by_key[key].append((ts, rid))
    flagged = {}
    for key, items in by_key.items():
        start, count = None, 0
        for ts, rid in sorted(items):
            us = int(ts.timestamp() * 1_000_000)
            if start is None or us > start + window_us:
                start, count = us, 0
            count += 1
            if count > limit:
                flagged[rid] = (key, count)
    return flagged


def test_event_feed_is_exactly_once(spark, tiny):
    feed = jobs.event_feed(spark, tiny)
    n = feed.count()
    assert feed.select("type", "source_id").distinct().count() == n
    acts = Tables(spark, tiny).remediation_actions.filter(F.col("status").isin("applied", "failed")).count()
    alerts = jobs.critical_alerts(spark, tiny).count()
    assert n == acts + alerts
    assert feed.filter(F.call_function("try_parse_json", F.col("payload")).isNull()).count() == 0


def test_cascade_delete_leaves_no_dangling_reference(spark, sf):
    t = Tables(spark, sf)
    ids = t.db_connections.filter(F.col("status") == "error").select("id")
    nxt, counts = registry.cascade_delete(t.db_connections, t.detected_issues, t.remediation_actions, t.plan_captures, ids)
    gone = {r["id"] for r in ids.collect()}
    assert not gone & {r["id"] for r in nxt["db_connections"].collect()}
    assert nxt["detected_issues"].filter(F.col("connection_id").isin(*gone)).count() == 0
    live_issues = {r["id"] for r in nxt["detected_issues"].select("id").collect()}
    dangling = nxt["remediation_actions"].filter(F.col("issue_id").isNotNull()).filter(~F.col("issue_id").isin(*live_issues))
    removed_issue_ids = {r["id"] for r in t.detected_issues.filter(F.col("connection_id").isin(*gone)).collect()}
    assert dangling.filter(F.col("issue_id").isin(*removed_issue_ids)).count() == 0
    c = {r["table_name"]: (r["rows_deleted"], r["rows_nulled"]) for r in counts.collect()}
    assert c["db_connections"][0] == len(gone)
    assert t.db_connections.count() - nxt["db_connections"].count() == c["db_connections"][0]
    assert t.plan_captures.count() - nxt["plan_captures"].count() == c["plan_captures"][0]


def test_status_update_audit_lists_exactly_changed_rows(spark, sf):
    t = Tables(spark, sf)
    before = t.db_connections
    after = registry.connection_status(before, t.scan_snapshots)
    audit = registry.audit_changes(before, after, "monitored_connections", "tester")
    changed = before.join(after, [before[c].eqNullSafe(after[c]) for c in before.columns], "left_anti").count()
    assert audit.count() == changed
    assert audit.filter(F.col("old_data").contains("password_encrypted")).count() == 0


def _brute_force_ledger(scans, findings, open_issues, sources):
    """Apply scans one at a time, per connection in time order, to a dict of open issues."""
    by_scan = defaultdict(list)
    for f in findings:
        by_scan[(f["connection_id"], f["snapshot_ts"])].append(f)
    open_now = {}
    for i in open_issues:
        open_now[(i["connection_id"], i["fingerprint"])] = {
            "first": i["detected_at"], "last": i["detected_at"], "severity": i["severity"], "title": i["title"],
            "issue_type": i["issue_type"], "touched": False,
        }
    counts_after = {k: i["last"] for k, i in open_now.items()}  # scans up to then don't count for an open ledger issue
    engine = {s["connection_id"]: s["engine"] for s in scans}
    out = []
    for s in sorted(scans, key=lambda r: (r["connection_id"], r["snapshot_ts"])):
        cid, ts, read = s["connection_id"], s["snapshot_ts"], set(s["sources_read"] or [])
        seen = {}
        for f in sorted(by_scan[(cid, ts)], key=lambda r: r["finding_no"]):
            seen[f["fingerprint"]] = f
        for fp, f in seen.items():
            if sources.get((engine[cid], f["issue_type"])) not in read or ts <= counts_after.get((cid, fp), dt.datetime.min):
                continue
            cur = open_now.get((cid, fp))
            if cur is None:
                cur = open_now[(cid, fp)] = {"first": ts, "issue_type": f["issue_type"]}
            cur.update(last=ts, severity=f["severity"], title=f["title"], issue_type=f["issue_type"], touched=True)
        for (c, fp), cur in list(open_now.items()):
            if c != cid or fp in seen or ts <= counts_after.get((c, fp), dt.datetime.min) or sources.get((engine.get(c), cur["issue_type"])) not in read:
                continue
            out.append((c, fp, cur["severity"], cur["title"], cur["first"], cur["last"], True, ts))
            del open_now[(c, fp)]
    for (c, fp), cur in open_now.items():
        if cur["touched"]:
            out.append((c, fp, cur["severity"], cur["title"], cur["first"], cur["last"], False, None))
    return sorted(out, key=str)


def test_rows_that_differ_in_nested_nulls_are_all_kept(spark):
    rows = [(1, x) for x in ([1, None], [1], [], [None], None, [None, 1], [1])]
    df = spark.createDataFrame(rows, "id int, pids array<int>")
    assert df.select(row_fingerprint(df)).distinct().count() == 6
    rows = [(1, [x]) for x in ((None, 1), (1, None), (1, 1), None, (1, None))]
    df = spark.createDataFrame(rows, "id int, pairs array<struct<a int, b int>>")
    assert df.select(row_fingerprint(df)).distinct().count() == 4


def test_only_a_missing_path_reads_as_no_table(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), "id int") is None
    (tmp_path / "bad.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "bad.parquet"), "id int").collect()


def test_star_refresh_replaces_changed_facts_only(spark, tiny):
    t = Tables(spark, tiny)
    issues = t.detected_issues
    star_dir = work_dir(spark, "star-refresh-test")
    warehouse.load_star(spark, star_dir, warehouse.extract_incidents(issues, t.db_connections, t.remediation_actions))
    # the same ledger later: every open issue has been resolved an hour after detection
    later = issues.withColumn("resolved_at", F.when(~F.col("is_resolved"), F.col("detected_at") + F.expr("INTERVAL 1 HOUR")).otherwise(F.col("resolved_at"))) \
        .withColumn("is_resolved", F.lit(True))
    inc_later = warehouse.extract_incidents(later, t.db_connections, t.remediation_actions)
    warehouse.load_star(spark, star_dir, inc_later)  # insert-only: nothing changes
    stored = warehouse.read_star(spark, star_dir)["fact_incidents"]
    assert stored.filter(F.col("is_resolved") == 0).count() > 0
    warehouse.load_star(spark, star_dir, inc_later, refresh=True)
    star = warehouse.read_star(spark, star_dir)
    _, a = spark_rows(warehouse.star_incidents(star))
    _, b = spark_rows(inc_later.select(*warehouse.INCIDENT_COLUMNS))
    assert a == b
