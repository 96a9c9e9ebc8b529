"""Ready-to-run jobs over a store folder.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``<root>/<table>.parquet``), reads what it needs with the declared schemas and
returns the job's result as a DataFrame.  Parameters default to the values the
dashboards use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.functions import cipher
from fleetwatch.operators import detectors as det
from fleetwatch.operators import (
    access,
    blocking,
    explain,
    governance,
    history,
    ledger,
    metrics,
    performance,
    registry,
    reports,
    rule_changes,
    scoring,
    telemetry,
    timeline,
    warehouse,
)
from fleetwatch.plans.fleet_scan import ALERT_COLUMNS, run_fleet_scan
from fleetwatch.plans.publish import mark_published, new_version, publish
from fleetwatch.session import work_dir
from fleetwatch.sources import backup, ingest, validate
from fleetwatch.sources.tables import Tables
from fleetwatch.streaming import bundles, events, fleet

# ---------------------------------------------------------------- telemetry


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.active_sessions(Tables(spark, root).pg_activity).select(*telemetry.ACTIVE_SESSIONS_COLUMNS)


def session_states(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.session_states(Tables(spark, root).pg_activity)


def session_counts(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.session_counts(Tables(spark, root).pg_activity)


def blocking_pairs(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.blocking_pairs(Tables(spark, root).pg_activity)


def root_blockers(spark: SparkSession, root: str) -> DataFrame:
    return blocking.root_blockers(Tables(spark, root).pg_activity)


def slow_queries(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.slow_queries(Tables(spark, root).pg_statements)


def top_statements(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.top_statements(Tables(spark, root).pg_statements)


def table_bloat(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.table_bloat(Tables(spark, root).pg_table_stats)


def bloat_summary(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.bloat_summary(Tables(spark, root).pg_table_stats)


def most_scanned_tables(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.most_scanned_tables(Tables(spark, root).pg_table_stats)


def least_used_indexes(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.least_used_indexes(Tables(spark, root).pg_table_stats)


# ---------------------------------------------------------------- scans and metrics


def scannable_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.scannable_snapshots(t.db_connections, t.scan_snapshots).select(
        "connection_id", "snapshot_ts", "engine", "connection_name", "sources_read"
    )


def scan_metrics_pg(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.scan_metrics_pg(t.db_connections, t.scan_snapshots, t.pg_activity, t.pg_statements)


def live_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.live_metrics(t.db_connections, t.scan_snapshots, t.pg_activity, t.pg_statements)


def scan_metrics_mssql(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.scan_metrics_mssql(t.db_connections, t.scan_snapshots, t.mssql_sessions)


# ---------------------------------------------------------------- detectors


def detect_low_cache_hit(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_low_cache_hit(Tables(spark, root).scan_snapshots)


def detect_idle_in_transaction(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_idle_in_transaction(Tables(spark, root).pg_activity)


def detect_table_bloat(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_table_bloat(Tables(spark, root).pg_table_stats)


def detect_missing_index(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_missing_index(Tables(spark, root).pg_table_stats)


def detect_slow_query(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_slow_query(Tables(spark, root).pg_statements)


def detect_long_transaction(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_long_transaction(Tables(spark, root).pg_activity)


def detect_lock_contention(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_lock_contention(Tables(spark, root).pg_activity)


def detect_mssql_blocking(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_mssql_blocking(Tables(spark, root).mssql_sessions)


def detect_mssql_slow_query(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_mssql_slow_query(Tables(spark, root).mssql_query_stats)


def _scans_and_findings(t: Tables) -> tuple[DataFrame, DataFrame]:
    scans = metrics.scannable_snapshots(t.db_connections, t.scan_snapshots)
    raw = det.raw_findings(
        t.scan_snapshots, t.pg_activity, t.pg_statements, t.pg_table_stats, t.mssql_sessions, t.mssql_query_stats
    )
    return scans, det.scan_findings_of(scans, raw)


def scan_findings(spark: SparkSession, root: str, severity: str | None = None) -> DataFrame:
    _, f = _scans_and_findings(Tables(spark, root))
    if severity is not None:
        f = f.filter(f["severity"] == severity)
    return f.select(*det.SCAN_FINDINGS_OUTPUT)


def scan_health_score(spark: SparkSession, root: str) -> DataFrame:
    scans, f = _scans_and_findings(Tables(spark, root))
    return scoring.scan_health_score(scans, f)


def severity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    scans, f = _scans_and_findings(Tables(spark, root))
    return scoring.severity_breakdown(scans, f)


def deadlock_cycles(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.deadlock_cycles(Tables(spark, root).pg_activity)


# ---------------------------------------------------------------- fleet scan, ledger and rules


def fleet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole fleet scan (findings, ledger, rule matches, alerts published together); the scan rows."""
    paths = run_fleet_scan(spark, root)
    return spark.read.parquet(paths["scans"])


def reconcile_issue_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Apply every scan to the ledger; publish the changes and the next ledger version together.

    Returns the issues opened, refreshed or resolved.
    """
    t = Tables(spark, root)
    scans, f = _scans_and_findings(t)
    issues = t.detected_issues
    version = new_version(work_dir(spark, "ledger"))
    # The ledger steps use the findings several times; stored, the detectors run once.
    f.write.parquet(f"{version}/findings")
    ledger.reconcile(scans, spark.read.parquet(f"{version}/findings"), issues).write.parquet(f"{version}/ledger_changes")
    changes = spark.read.parquet(f"{version}/ledger_changes")
    ledger.next_ledger(issues, changes).write.parquet(f"{version}/detected_issues")
    mark_published(spark, version)
    return changes.select(*ledger.LEDGER_OUTPUT)


def match_auto_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, f = _scans_and_findings(t)
    return ledger.match_auto_rules(f, t.remediation_rules)


def apply_action_resolutions(spark: SparkSession, root: str) -> DataFrame:
    """Resolve issues from logged actions, write the next ledger version; the resolved rows."""
    t = Tables(spark, root)
    issues = t.detected_issues
    resolved = ledger.action_resolutions(issues, t.remediation_actions)
    out = work_dir(spark, "ledger")
    resolved.write.parquet(f"{out}/resolved")
    changed = spark.read.parquet(f"{out}/resolved")
    ledger.apply_updates(issues, changed).write.parquet(f"{out}/detected_issues")
    return changed.select(
        "id", "connection_id", "issue_type", "severity", "is_resolved", "resolved_at", "resolved_by",
        "resolution_notes", "detected_at",
    )


def apply_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the requested fixes; ledger, action log and refused requests are published together."""
    t = Tables(spark, root)
    parts = ledger.apply_fix_requests(t.detected_issues, t.remediation_actions, t.remediation_rules, t.remediation_requests)
    version = publish(spark, work_dir(spark, "fixes"), parts)
    return spark.read.parquet(f"{version}/fixes")


def backfill_issue_columns(spark: SparkSession, root: str) -> DataFrame:
    b = ledger.backfill_issue_columns(Tables(spark, root).detected_issues)
    return b.select("id", "source", "fingerprint", "issue_type", "severity", "is_resolved", "detected_at")


# ---------------------------------------------------------------- ledger and registry reports


def recent_issues(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_issues(Tables(spark, root).detected_issues)


def issue_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.issue_summary(Tables(spark, root).detected_issues)


def issue_trend_24h(spark: SparkSession, root: str) -> DataFrame:
    """Issues of the 24 hours before the ledger's latest detection."""
    return reports.issue_trend_24h(Tables(spark, root).detected_issues)


def issue_age_report(spark: SparkSession, root: str) -> DataFrame:
    """Open issues by age band at the ledger's latest detection."""
    return reports.issue_age_report(Tables(spark, root).detected_issues)


def fingerprint_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return reports.fingerprint_recurrence(Tables(spark, root).detected_issues)


def stored_health_score(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.stored_health_score(t.db_connections, t.detected_issues)


def open_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_severity_counts(Tables(spark, root).detected_issues)


def fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.fleet_summary(t.db_connections, t.detected_issues)


def connection_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.connection_health(t.db_connections, t.detected_issues)


def connection_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.connection_list(Tables(spark, root).db_connections)


def cluster_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.cluster_status(Tables(spark, root).db_connections)


def connection_availability(spark: SparkSession, root: str) -> DataFrame:
    return reports.connection_availability(Tables(spark, root).db_connections)


def rule_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.rule_list(Tables(spark, root).remediation_rules)


def rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.rule_counts(Tables(spark, root).remediation_rules)


def rule_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.rule_effectiveness(t.remediation_rules, t.remediation_actions)


def action_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.action_log(t.remediation_actions, t.detected_issues, t.db_connections, t.remediation_rules)


def applied_fixes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.applied_fixes(t.remediation_actions, t.detected_issues)


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.performance_report(
        t.db_connections, t.pg_statements, t.pg_table_stats, t.detected_issues, t.remediation_actions
    )


# ---------------------------------------------------------------- incident warehouse


def _incidents(t: Tables) -> DataFrame:
    return warehouse.extract_incidents(t.detected_issues, t.db_connections, t.remediation_actions)


def load_incident_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the star and read the facts back with their members."""
    star_dir = work_dir(spark, "star")
    warehouse.load_star(spark, star_dir, _incidents(Tables(spark, root)))
    return warehouse.star_incidents(warehouse.read_star(spark, star_dir))


def incident_cube(spark: SparkSession, root: str) -> DataFrame:
    """The cube over all six dimensions with all four measures, no filters."""
    return warehouse.incident_cube(_incidents(Tables(spark, root)))


def incident_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.incident_heatmap(_incidents(Tables(spark, root)))


def heatmap_grid(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.heatmap_grid(warehouse.incident_heatmap(_incidents(Tables(spark, root))))


def incident_trend(spark: SparkSession, root: str) -> DataFrame:
    """The 30 days before the latest incident."""
    return warehouse.incident_trend(_incidents(Tables(spark, root)))


def incident_summary(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.incident_summary(_incidents(Tables(spark, root)))


# ---------------------------------------------------------------- captured plans


def _plans(spark: SparkSession, root: str) -> DataFrame:
    return explain.plans_table(Tables(spark, root).plan_captures)


def ingest_plan_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write the plans table (document kept) and the quarantine; the plan rows without the document."""
    rows, bad = explain.plan_rows(Tables(spark, root).plan_captures)
    out = work_dir(spark, "plans")
    rows.write.parquet(f"{out}/query_plans")
    bad.write.parquet(f"{out}/_quarantine")
    return spark.read.parquet(f"{out}/query_plans").select(
        "capture_id", "connection_id", "query_hash", "query_text", "plan_type", "total_cost", "execution_ms",
        "rows_examined", "has_seq_scan", "has_index_scan", "issue_id", "captured_at",
    )


def recent_plans(spark: SparkSession, root: str) -> DataFrame:
    newest = explain.first_captures(Tables(spark, root).plan_captures, 100)
    return explain.recent_plans(explain.plans_table(newest))


def seq_scan_plans(spark: SparkSession, root: str) -> DataFrame:
    return explain.seq_scan_plans(_plans(spark, root))


def issue_plans(spark: SparkSession, root: str, issue_id: str | None = None) -> DataFrame:
    """Plans of one issue; by default the issue of the most recent parsable capture that names one."""
    captures = Tables(spark, root).plan_captures.where(F.col("issue_id").isNotNull())
    if issue_id is None:
        parsable = captures.where(explain.parse_json(F.col("plan_json")).isNotNull())
        issue_id = parsable.select(F.max_by("issue_id", F.struct("captured_at", "capture_id"))).scalar()
    return explain.issue_plans(explain.plans_table(captures.where(F.col("issue_id") == issue_id)), issue_id)


DEFAULT_PLAN_PATTERN = [{"Plan": {"Node Type": "Seq Scan"}}]


def search_plans(spark: SparkSession, root: str) -> DataFrame:
    """Plans whose root operation is a sequential scan, found by JSON containment."""
    found = explain.first_captures(Tables(spark, root).plan_captures, 50, DEFAULT_PLAN_PATTERN)
    return explain.search_plans(explain.plans_table(found))


def large_seq_scans(spark: SparkSession, root: str) -> DataFrame:
    found = explain.first_captures(Tables(spark, root).plan_captures, 50, min_rows=10000)
    return explain.large_seq_scans(explain.plans_table(found))


def plan_diff(spark: SparkSession, root: str) -> DataFrame:
    return explain.plan_diff(_plans(spark, root))


# ---------------------------------------------------------------- registry changes and governance


def connection_status(spark: SparkSession, root: str) -> DataFrame:
    """Apply the latest probes, write the next registry version; id, status and check columns."""
    t = Tables(spark, root)
    nxt = registry.connection_status(t.db_connections, t.scan_snapshots)
    out = work_dir(spark, "registry")
    nxt.write.parquet(f"{out}/db_connections")
    return spark.read.parquet(f"{out}/db_connections").select("id", "status", "last_checked_at", "last_error")


def audit_connection_changes(spark: SparkSession, root: str, actor: str = "fleet-scan") -> DataFrame:
    t = Tables(spark, root)
    before = t.db_connections
    after = registry.connection_status(before, t.scan_snapshots)
    return registry.audit_changes(before, after, "monitored_connections", actor)


def cascade_delete_connections(spark: SparkSession, root: str) -> DataFrame:
    """Delete the connections in 'error' with their dependants; writes all four next versions together."""
    t = Tables(spark, root)
    conns = t.db_connections
    ids = conns.filter(F.col("status") == "error").select("id")
    nxt, counts = registry.cascade_delete(conns, t.detected_issues, t.remediation_actions, t.plan_captures, ids)
    version = publish(spark, work_dir(spark, "cascade"), {**nxt, "_counts": counts})
    return spark.read.parquet(f"{version}/_counts")


def apply_row_policies(spark: SparkSession, root: str) -> DataFrame:
    """Publish critical issues and open manual issues."""
    d = governance.apply_row_policies(Tables(spark, root).detected_issues, governance.LEDGER_ROW_POLICIES)
    return d.select("id", "connection_id", "issue_type", "severity", "is_resolved", "detected_at")


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    return governance.authorize_requests(Tables(spark, root).api_requests)


def encrypt_connection_secrets(spark: SparkSession, root: str, secret: str) -> DataFrame:
    c = Tables(spark, root).db_connections
    return c.select("id", cipher.encrypt(F.col("username"), secret).alias("username_encrypted"))


def validate_rules(spark: SparkSession, root: str) -> DataFrame:
    """Remediation rules failing the registration rules, with all their reasons."""
    checked = validate.rule_checks(Tables(spark, root).remediation_rules)
    return checked.filter(F.size("reasons") > 0).select("id", "reasons")


def validate_plan_captures(spark: SparkSession, root: str) -> DataFrame:
    """Plan captures failing the capture rules (formats, plan type, document, foreign keys), with reasons."""
    t = Tables(spark, root)
    checked = validate.capture_checks(t.plan_captures, t.db_connections, t.detected_issues)
    return checked.filter(F.size("reasons") > 0).select("capture_id", "reasons")


def validate_connections(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean registry and the quarantine; the failing rows with their reasons."""
    clean, bad = validate.validate_connections(Tables(spark, root).db_connections)
    out = work_dir(spark, "registry_checks")
    clean.write.parquet(f"{out}/db_connections")
    bad.write.parquet(f"{out}/_quarantine")
    return spark.read.parquet(f"{out}/_quarantine")


def purge_resolved_issues(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 2, 1)) -> DataFrame:
    """Delete issues resolved before ``cutoff`` (UTC); the next versions of all three tables are published together."""
    t = Tables(spark, root)
    nxt, touched = registry.purge_resolved_issues(t.detected_issues, t.remediation_actions, t.plan_captures, cutoff)
    version = publish(spark, work_dir(spark, "purge"), {**nxt, "_touched": touched})
    return spark.read.parquet(f"{version}/_touched")


def apply_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the logged rule changes; rules, action log, audit rows and refusals are published together."""
    t = Tables(spark, root)
    folder = work_dir(spark, "rule_changes")
    rule_changes.replay(t.remediation_rules, t.remediation_requests).write.parquet(f"{folder}/replayed")
    parts = rule_changes.outcomes(t.remediation_rules, t.remediation_actions, spark.read.parquet(f"{folder}/replayed"))
    version = publish(spark, folder, parts)
    return spark.read.parquet(f"{version}/remediation_rules")


# ---------------------------------------------------------------- access


def role_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return governance.role_inventory(governance.current_access(t.pg_roles, t.pg_roles))


def grant_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return governance.grant_inventory(governance.current_access(t.pg_roles, t.pg_table_grants))


def policy_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return governance.policy_inventory(governance.current_access(t.pg_roles, t.pg_policies))


def effective_access(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.effective_access(t.pg_roles, t.pg_table_grants, t.pg_policies)


def audit_access_changes(spark: SparkSession, root: str) -> DataFrame:
    """Find what changed between access snapshots; the changes and their audit rows are published together."""
    t = Tables(spark, root)
    folder = work_dir(spark, "access")
    history.access_changes(t.pg_roles, t.pg_table_grants, t.pg_policies).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    version = publish(spark, folder, {"changes": found.drop("old_data", "new_data"), "audit_log": history.access_audit(found)})
    return spark.read.parquet(f"{version}/changes")


# ---------------------------------------------------------------- history


def statement_workload(spark: SparkSession, root: str) -> DataFrame:
    return history.statement_workload(Tables(spark, root).pg_statements)


def unused_indexes(spark: SparkSession, root: str) -> DataFrame:
    return history.unused_indexes(Tables(spark, root).pg_table_stats)


def health_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline.health_timeline(scoring.fleet_scan_rows(*_scans_and_findings(Tables(spark, root))))


def fix_durability(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.fix_durability(t.remediation_actions, t.detected_issues)


# ---------------------------------------------------------------- landing and backups


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_snapshots(spark, root)


OPERATIONAL_TABLES = ("db_connections", "detected_issues", "remediation_rules", "remediation_actions", "plan_captures")


def _snapshot_all(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    t = Tables(spark, root)
    as_of = t.detected_issues.agg(F.max("detected_at")).first()[0]
    backup_root = work_dir(spark, "backups")
    hist = backup.snapshot_tables(spark, {n: t.read(n) for n in OPERATIONAL_TABLES}, backup_root, "fleet", as_of)
    return backup_root, hist


def snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export the operational tables as one snapshot named after the ledger's latest detection time."""
    _, hist = _snapshot_all(spark, root)
    return hist.drop("id")


def backup_report(spark: SparkSession, root: str) -> DataFrame:
    """Report on an export of the whole fleet and one of the connection whose issue was seen last."""
    backup_root, _ = _snapshot_all(spark, root)
    t = Tables(spark, root)
    known = t.detected_issues.join(t.db_connections.select(F.col("id").alias("connection_id")), "connection_id", "left_semi")
    last = known.agg(F.max(F.struct("detected_at", "connection_id")).alias("x")).select("x.*").first()
    if last["connection_id"] is not None:
        own = {n: t.read(n).where(F.col("connection_id") == last["connection_id"]) for n in ("detected_issues", "plan_captures")}
        backup.snapshot_tables(spark, own, backup_root, last["connection_id"], last["detected_at"], last["connection_id"])
    return backup.backup_report(backup.backup_history(spark, backup_root), t.db_connections)


# ---------------------------------------------------------------- streams
#
# Each stream job lands the tables (or data derived from them) in arrival
# order in two installments and runs the streaming query once per
# installment from the same checkpoint, as a stream that is stopped and
# restarted between arrivals.


def _snapshot_tables(t: Tables) -> dict[str, DataFrame]:
    return {n: t.read(n) for n in ("scan_snapshots", "pg_activity", "pg_statements", "pg_table_stats", "mssql_sessions", "mssql_query_stats")}


def _arrive(slices: list[DataFrame], landing: str, start, legs: int = 2) -> None:
    """Land ``slices`` in ``legs`` installments; after each, run the stream until it has caught up."""
    per = max(1, -(-len(slices) // legs))
    for i in range(0, len(slices), per):
        for s in slices[i : i + per]:
            bundles.append_slice(s, landing)
        q = start()
        q.awaitTermination()


def _run_fleet_stream(
    spark: SparkSession, root: str, then: Callable[[fleet.FleetScanStream], StreamingQuery] | None = None
) -> fleet.FleetScanStream:
    """Scan the arriving snapshots; ``then`` starts a stream over the results after each installment."""
    t = Tables(spark, root)
    base = work_dir(spark, "fleet_stream")
    stream = fleet.FleetScanStream(spark, t.db_connections, t.detected_issues, t.remediation_rules, f"{base}/out")
    slices = bundles.bundle_slices(_snapshot_tables(t), parts=4)
    landing, ckpt = f"{base}/landing", f"{base}/checkpoint"

    def start() -> StreamingQuery:
        scan = stream.start(landing, ckpt, trigger={"availableNow": True})
        if then is None:
            return scan
        scan.awaitTermination()
        return then(stream)

    _arrive(slices, landing, start)
    return stream


def stream_fleet_scan(spark: SparkSession, root: str) -> DataFrame:
    return _run_fleet_stream(spark, root).scans()


def critical_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _run_fleet_stream(spark, root).alerts().select(*ALERT_COLUMNS)


def stream_live_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = work_dir(spark, "live_stream")
    stream = fleet.LiveMetricsStream(spark, t.db_connections, f"{base}/out")
    slices = bundles.bundle_slices(_snapshot_tables(t), parts=4)
    landing, ckpt = f"{base}/landing", f"{base}/checkpoint"
    _arrive(slices, landing, lambda: stream.start(landing, ckpt, trigger={"availableNow": True}))
    return stream.current()


def _time_slices(df: DataFrame, ts: str, parts: int) -> list[DataFrame]:
    t = F.unix_micros(ts)
    lo, hi = (F.lit(x).cast("long") for x in df.agg(F.min(t), F.max(t)).first())
    p = F.floor((t - lo) * parts / F.greatest(hi - lo + 1, F.lit(1))).cast("int")
    d = df.withColumn("_part", p)
    return [d.filter(F.col("_part") == i).drop("_part") for i in range(parts)]


def _run_event_feed(spark: SparkSession, root: str) -> str:
    """Stream the arriving remediation actions and the alerts of the streamed fleet scan into one feed."""
    base = work_dir(spark, "event_feed")
    feed, landing = f"{base}/feed", f"{base}/actions_landing"
    _arrive(
        _time_slices(Tables(spark, root).remediation_actions, "applied_at", 4),
        landing,
        lambda: events.start_action_feed(spark, landing, feed, f"{base}/ckpt_actions", trigger={"availableNow": True}),
    )
    _run_fleet_stream(
        spark, root, lambda scan: events.start_alert_feed(spark, f"{scan.out}/alerts", feed, f"{base}/ckpt_alerts", trigger={"availableNow": True})
    )
    return feed


def event_feed(spark: SparkSession, root: str) -> DataFrame:
    return events.read_feed(spark, _run_event_feed(spark, root))


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    feed = _run_event_feed(spark, root)
    base = work_dir(spark, "latest_events")
    s = events.LatestEventsStream(spark, f"{base}/out")
    s.start(feed, f"{base}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return s.current()


def login_bursts(spark: SparkSession, root: str, slices: list[DataFrame] | None = None) -> DataFrame:
    """Flag login bursts over the API request log read as a stream.

    The log arrives in ``slices`` (default: four spans of time, oldest first); their
    order doesn't change the result.
    """
    base = work_dir(spark, "login_bursts")
    landing, changes = f"{base}/landing", f"{base}/changes"
    _arrive(
        slices if slices is not None else _time_slices(Tables(spark, root).api_requests, "ts", 4),
        landing,
        lambda: events.start_login_bursts(spark, landing, changes, f"{base}/checkpoint", trigger={"availableNow": True}),
    )
    return events.login_bursts(spark, changes)
