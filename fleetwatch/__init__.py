"""fleetwatch: database-fleet health analytics on Spark.

Statistics snapshots of PostgreSQL and SQL Server databases (sessions, statement
statistics, table statistics, SQL Server sessions and query statistics) are
tables keyed by ``(connection_id, snapshot_ts)``.  Every job in this package is a
DataFrame transformation (or a Structured Streaming query) over those tables:
threshold detectors, per-scan health scores, the issue ledger, remediation rule
matching, captured EXPLAIN plan analysis and an incident star schema with cube,
heatmap and trend reports.
"""

from fleetwatch.session import configure, work_dir

__all__ = ["configure", "work_dir"]
