"""Table snapshots (exports) with a backup history, and restores from them.

``snapshot_tables`` writes each operational table under one named folder,
``<name>_<as_of ISO-8601 UTC with ':' and '.' turned to '-'>``, with a
distributed Parquet write per table.  Each table gets a history row that is
first recorded as 'running' and then as 'success' (rows written, size in MiB
to 2 decimals from the files' sizes) or 'failed' (error message).

``restore_snapshot`` accepts only a successful snapshot whose files exist,
writes the snapshot's rows as a new version of the table, and records an
audit row.  History and audit are append-only tables; the latest row of a
backup id is its state.  ``backup_path`` is relative to the backup root, so a
root can be moved.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.schemas import AUDIT_LOG, BACKUP_HISTORY


def _utcnow() -> dt.datetime:
    """The current UTC time as a naive timestamp (the session zone is UTC)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def snapshot_folder(name: str, as_of: dt.datetime) -> str:
    """``name_<ISO time>`` with every ':' and '.' replaced by '-' (e.g. x_2026-03-15T00-00-00-000Z)."""
    t = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of
    iso = t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"
    return f"{name}_{iso}".replace(":", "-").replace(".", "-")


def _history_row(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BACKUP_HISTORY)


def _files_size(spark: SparkSession, path: str) -> float:
    sizes = (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        .distinct()
        .agg(F.sum("s"))
        .first()[0]
    )
    return float(sizes or 0)


def snapshot_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    backup_root: str,
    name: str,
    as_of: dt.datetime,
    connection_id: str | None = None,
) -> DataFrame:
    """Export ``tables`` under one snapshot folder; returns the final history row of each table."""
    folder = snapshot_folder(name, as_of)
    history = f"{backup_root.rstrip('/')}/_backup_history"
    started = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None) if as_of.tzinfo else as_of
    finals = []
    for table_name, df in tables.items():
        bid = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{backup_root}/{folder}/{table_name}"))
        backup_path = f"{folder}/{table_name}"
        path = f"{backup_root.rstrip('/')}/{backup_path}"
        _history_row(spark, [(bid, connection_id, table_name, backup_path, "running", None, None, None, started, None)]).write.mode(
            "append"
        ).parquet(history)
        try:
            df.write.mode("errorifexists").parquet(path)
            written = spark.read.parquet(path).count()
            size_mb = round(_files_size(spark, path) / (1024 * 1024), 2)
            row = (bid, connection_id, table_name, backup_path, "success", written, size_mb, None, started, _utcnow())
        except Exception as e:  # the history records the failure; nothing else is changed
            row = (bid, connection_id, table_name, backup_path, "failed", None, None, str(e), started, _utcnow())
        _history_row(spark, [row]).write.mode("append").parquet(history)
        finals.append(row)
    out = _history_row(spark, finals)
    return out.select(
        "table_name", "backup_path", "status", "rows_written", "error_message", "started_at", "completed_at", "size_mb", "id"
    )


def backup_history(spark: SparkSession, backup_root: str) -> DataFrame:
    """The latest state of every backup id."""
    h = spark.read.schema(BACKUP_HISTORY).parquet(f"{backup_root.rstrip('/')}/_backup_history")
    order = F.when(F.col("status") == "running", 0).otherwise(1)
    w = Window.partitionBy("id").orderBy(order.desc(), F.col("completed_at").desc_nulls_last())
    return h.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def backup_report(history: DataFrame, connections: DataFrame, connection_id: str | None = None, n: int = 50) -> DataFrame:
    """Backups with the connection's name and duration text, latest start first.

    Duration is '<n>ms', '<s>s' or '<m>m <s>s' (seconds rounded before
    splitting), missing unless both times exist.
    """
    from fleetwatch.operators.reports import ranked_top

    h = history
    if connection_id is not None:
        h = h.filter(F.col("connection_id") == connection_id)
    con = connections.select(F.col("id").alias("connection_id"), F.col("name").alias("db_name"))
    j = h.join(con, "connection_id", "left")
    ms = F.unix_millis("completed_at") - F.unix_millis("started_at")
    secs = F.floor(ms / 1000.0 + 0.5).cast("long")
    dur = (
        F.when(ms.isNull(), F.lit(None).cast("string"))
        .when(ms < 1000, F.format_string("%dms", ms))
        .when(secs < 60, F.format_string("%ds", secs))
        .otherwise(F.format_string("%dm %ds", F.floor(secs / 60).cast("long"), secs % 60))
    )
    cols = ["id", "connection_id", "db_name", "table_name", "backup_path", "status", "rows_written", "size_mb",
            "error_message", "started_at", "completed_at"]
    r = ranked_top(j.withColumn("duration", dur).select(*cols, "duration"), [F.col("started_at").desc(), F.col("id").asc()], n)
    return r.select("rank", *cols, "duration")


class RestoreRefused(Exception):
    """The backup is not a successful snapshot with existing files."""


def restore_snapshot(
    spark: SparkSession, backup_root: str, backup_id: str, target_root: str, actor: str | None = None
) -> DataFrame:
    """Restore the table of backup ``backup_id`` as a new version under ``target_root``.

    Refuses (raising ``RestoreRefused``, changing nothing) unless the backup's
    latest state is 'success' and its folder can be read.  On success the
    rows are written to ``<target_root>/<table>/v=<version>`` and an audit row
    (operation UPDATE on backup_history, record = backup id) is appended.
    Returns the restored version as read back.
    """
    h = backup_history(spark, backup_root).filter(F.col("id") == backup_id).select(
        "status", "backup_path", "table_name"
    ).first()
    if h is None or h["status"] != "success":
        raise RestoreRefused(f"backup {backup_id} is not a successful snapshot")
    try:
        rows = spark.read.parquet(f"{backup_root.rstrip('/')}/{h['backup_path']}")
    except Exception as e:
        raise RestoreRefused(f"backup {backup_id} has no readable files: {e}") from e
    version = _utcnow().strftime("%Y%m%d%H%M%S%f")
    dest = f"{target_root.rstrip('/')}/{h['table_name']}/v={version}"
    rows.write.mode("errorifexists").parquet(dest)
    audit = spark.createDataFrame(
        [(str(uuid.uuid4()), "backup_history", "UPDATE", backup_id, None, f'{{"restored_to": "{dest}"}}', actor, _utcnow())],
        AUDIT_LOG,
    )
    audit.write.mode("append").parquet(f"{target_root.rstrip('/')}/_audit_log")
    return spark.read.parquet(dest)
