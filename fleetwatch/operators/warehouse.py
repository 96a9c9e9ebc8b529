"""The incident star schema: extract, dimension and fact loads, and its analytics.

``extract_incidents`` turns ledger issues of registered connections into
denormalised incident rows.  ``load_star`` appends unseen dimension members and
new facts to a star folder (``fact_incidents`` partitioned by ``full_date``;
dimension rows are never updated; a second load adds nothing).  Surrogate keys
are 64-bit hashes of natural keys (``time_id`` is ``yyyyMMddHH``), so loads need
no global numbering and retries agree.

The analytics (cube, heatmap, grid, trend, summary) take the denormalised
incident rows, either from ``extract_incidents`` or read back from a star with
``star_incidents``.  Each aggregates at its finest grain first, so a six
dimension cube expands pre-aggregated cells rather than facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.functions.numeric import intdiv, micros_between, pct_2dp_exact
from fleetwatch.schemas import STAR
from fleetwatch.sources.tables import read_if_present

INCIDENT_COLUMNS = [
    "source_issue_id", "database_source_id", "database_name", "db_type", "host", "issue_category",
    "full_date", "hour_of_day", "day_of_week", "fix_type", "severity_level", "is_resolved", "fix_success",
    "resolution_minutes", "detected_at",
]


def severity_level(sev: Column) -> Column:
    """critical 4, high 3, warning or medium 2, anything else 1."""
    return (
        F.when(sev == "critical", 4).when(sev == "high", 3).when(sev.isin("warning", "medium"), 2).otherwise(1)
    ).cast("int")


def latest_fix_types(actions: DataFrame) -> DataFrame:
    """Per issue: the action type of its latest applied action (ties: greatest action id)."""
    return (
        actions.filter((F.col("status") == "applied") & F.col("issue_id").isNotNull())
        .groupBy("issue_id")
        .agg(F.max_by("action_type", F.struct("applied_at", "id")).alias("fix_type"))
    )


def extract_incidents(issues: DataFrame, connections: DataFrame, actions: DataFrame) -> DataFrame:
    """Incident rows for every issue of a registered connection."""
    con = connections.select(
        F.col("id").alias("connection_id"),
        F.col("name").alias("database_name"),
        "db_type",
        "host",
    )
    fixes = latest_fix_types(actions).withColumnRenamed("issue_id", "id")
    j = issues.join(con, "connection_id", "inner").join(fixes, "id", "left")
    us = micros_between(F.col("resolved_at"), F.col("detected_at"))
    minutes = F.floor((us + F.lit(30_000_000)) / F.lit(60_000_000.0))
    resolved = F.when(F.col("is_resolved"), 1).otherwise(0).cast("int")
    return j.select(
        F.col("id").alias("source_issue_id"),
        F.col("connection_id").alias("database_source_id"),
        "database_name",
        "db_type",
        "host",
        F.col("issue_type").alias("issue_category"),
        F.to_date("detected_at").alias("full_date"),
        F.hour("detected_at").cast("int").alias("hour_of_day"),
        (F.dayofweek("detected_at") - 1).cast("int").alias("day_of_week"),
        F.coalesce("fix_type", F.lit("none")).alias("fix_type"),
        severity_level(F.col("severity")).alias("severity_level"),
        resolved.alias("is_resolved"),
        resolved.alias("fix_success"),
        F.when(us.isNotNull(), F.greatest(F.lit(0), minutes)).cast("int").alias("resolution_minutes"),
        "detected_at",
    )


# ---------------------------------------------------------------- star load


def _key(*cols: Column) -> Column:
    return F.xxhash64(*cols)


def _time_id(full_date: Column, hour: Column) -> Column:
    return (F.date_format(full_date, "yyyyMMdd").cast("long") * 100 + hour).cast("long")


def read_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The star tables of ``star_dir``; missing tables read as empty."""
    out = {}
    for name, schema in STAR.items():
        path = f"{star_dir.rstrip('/')}/{name}"
        found = read_if_present(spark, path, schema)
        out[name] = spark.createDataFrame([], schema) if found is None else found
    return out


def star_deltas(star: dict[str, DataFrame], incidents: DataFrame) -> dict[str, DataFrame]:
    """Rows to append to each star table: unseen members and facts with a new source_issue_id."""
    dim_db = (
        incidents.select(
            F.col("database_source_id").alias("source_id"), "database_name", "db_type", "host"
        )
        .dropDuplicates(["source_id"])
        .join(star["dim_database"].select("source_id"), "source_id", "left_anti")
        .select(_key(F.col("source_id")).alias("database_id"), "source_id", "database_name", "db_type", "host")
    )
    dim_type = (
        incidents.select(F.col("issue_category"))
        .distinct()
        .join(star["dim_issue_type"].select("issue_category"), "issue_category", "left_anti")
        .select(_key(F.col("issue_category")).alias("issue_type_id"), "issue_category", F.lit(None).cast("string").alias("subcategory"))
    )
    dim_time = (
        incidents.select("full_date", "hour_of_day", "day_of_week")
        .distinct()
        .join(star["dim_time"].select("full_date", "hour_of_day"), ["full_date", "hour_of_day"], "left_anti")
        .select(
            _time_id(F.col("full_date"), F.col("hour_of_day")).alias("time_id"),
            "full_date",
            "hour_of_day",
            "day_of_week",
            F.month("full_date").cast("int").alias("month_num"),
            F.quarter("full_date").cast("int").alias("quarter_num"),
            F.year("full_date").cast("int").alias("year_num"),
        )
    )
    dim_fix = (
        incidents.select(F.col("fix_type").alias("fix_type_name"))
        .distinct()
        .join(star["dim_fix_type"].select("fix_type_name"), "fix_type_name", "left_anti")
        .select(_key(F.col("fix_type_name")).alias("fix_type_id"), "fix_type_name")
    )
    facts = incidents.join(
        star["fact_incidents"].select(F.col("source_issue_id")), "source_issue_id", "left_anti"
    ).select(
        _key(F.col("source_issue_id")).alias("incident_id"),
        "source_issue_id",
        _key(F.col("database_source_id")).alias("database_id"),
        _key(F.col("issue_category")).alias("issue_type_id"),
        _time_id(F.col("full_date"), F.col("hour_of_day")).alias("time_id"),
        _key(F.col("fix_type")).alias("fix_type_id"),
        "severity_level",
        "is_resolved",
        "fix_success",
        "resolution_minutes",
        "detected_at",
        "full_date",
    )
    return {
        "dim_database": dim_db,
        "dim_issue_type": dim_type,
        "dim_time": dim_time,
        "dim_fix_type": dim_fix,
        "fact_incidents": facts,
    }


FACT_MEASURES = ("fix_type_id", "severity_level", "is_resolved", "fix_success", "resolution_minutes")


def load_star(spark: SparkSession, star_dir: str, incidents: DataFrame, refresh: bool = False) -> None:
    """Append unseen dimension members and new facts to the star in ``star_dir``.

    Dimensions are written before facts, so a reader never sees a fact whose
    members are missing.  Every delta is computed against the star as it was
    before this load, so a second load of the same incidents appends nothing.
    With ``refresh`` the facts whose issue changed since they were loaded (for
    example resolved later) are replaced as well: only the date partitions
    that hold such facts are rewritten, from a checkpointed copy.
    """
    star = read_star(spark, star_dir)
    deltas = star_deltas(star, incidents)
    for name in ("dim_database", "dim_issue_type", "dim_time", "dim_fix_type"):
        deltas[name].write.mode("append").parquet(f"{star_dir.rstrip('/')}/{name}")
    facts_path = f"{star_dir.rstrip('/')}/fact_incidents"
    new_facts = deltas["fact_incidents"]
    if refresh:
        _refresh_facts(spark, facts_path, star["fact_incidents"], incidents)
        # the rewritten partitions replaced files the first read listed: compare against a fresh read
        new_facts = star_deltas(read_star(spark, star_dir), incidents)["fact_incidents"]
    new_facts.write.mode("append").partitionBy("full_date").parquet(facts_path)


def _refresh_facts(spark: SparkSession, facts_path: str, facts: DataFrame, incidents: DataFrame) -> None:
    """Rewrite the date partitions holding facts whose current values differ from the stored ones."""
    current = star_deltas({**{k: spark.createDataFrame([], v) for k, v in STAR.items()}}, incidents)["fact_incidents"]
    cur = current.select("source_issue_id", *[F.col(c).alias(f"_new_{c}") for c in FACT_MEASURES])
    j = facts.join(cur, "source_issue_id", "inner")
    differs = F.lit(False)
    for c in FACT_MEASURES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    changed = j.filter(differs).select("source_issue_id", "full_date")
    dates = changed.select("full_date").distinct()
    keep = facts.join(dates, "full_date", "left_semi").join(changed.select("source_issue_id"), "source_issue_id", "left_anti")
    fresh = current.join(changed, ["source_issue_id", "full_date"], "left_semi")
    cols = [f.name for f in STAR["fact_incidents"].fields]
    rewritten = keep.select(*cols).unionByName(fresh.select(*cols)).checkpoint(eager=True)
    (
        rewritten.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("full_date")
        .parquet(facts_path)
    )


def star_incidents(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows joined to their dimensions, in the incident row layout.

    The dimensions are small next to the fact (bounded by connections, issue
    types, date-hours and fix types); Spark broadcasts them when their measured
    size allows and shuffles otherwise.
    """
    f = star["fact_incidents"]
    db = star["dim_database"].select(
        "database_id", F.col("source_id").alias("database_source_id"), "database_name", "db_type", "host"
    )
    it = star["dim_issue_type"].select("issue_type_id", "issue_category")
    tm = star["dim_time"].select("time_id", F.col("full_date").alias("_d"), "hour_of_day", "day_of_week")
    fx = star["dim_fix_type"].select("fix_type_id", F.col("fix_type_name").alias("fix_type"))
    j = f.join(db, "database_id", "left").join(it, "issue_type_id", "left").join(tm, "time_id", "left").join(fx, "fix_type_id", "left")
    return j.select(*INCIDENT_COLUMNS)


# ---------------------------------------------------------------- analytics

CUBE_DIMENSIONS = {
    "issue_type": ("issue_category", "string"),
    "db_name": ("database_name", "string"),
    "hour": ("hour_of_day", "int"),
    "day": ("day_of_week", "int"),
    "severity": ("severity_level", "int"),
    "fix_type": ("fix_type", "string"),
}
CUBE_MEASURES = ("total_incidents", "resolved_count", "avg_resolution_mins", "fix_success_rate")


def incident_cube(
    incidents: DataFrame,
    dimensions: Sequence[str] = tuple(CUBE_DIMENSIONS),
    measures: Sequence[str] = CUBE_MEASURES,
    start_date: str | None = None,
    end_date: str | None = None,
    db_name: str | None = None,
    issue_type: str | None = None,
) -> DataFrame:
    """GROUP BY CUBE over the chosen dimensions with the chosen measures.

    Rolled-up dimensions are null; ``grouping_id`` has a 1 bit per rolled-up
    dimension, the first chosen dimension being the highest bit.  Filters are
    ANDed; an empty string or None means no filter.  Facts are first summed at
    the finest grain of the chosen dimensions, so the cube expands cells.
    """
    dims = list(dimensions)
    if not dims or any(d not in CUBE_DIMENSIONS for d in dims):
        raise ValueError(f"dimensions must be a non-empty subset of {list(CUBE_DIMENSIONS)}")
    if not measures or any(m not in CUBE_MEASURES for m in measures):
        raise ValueError(f"measures must be a non-empty subset of {list(CUBE_MEASURES)}")
    f = incidents
    if start_date:
        f = f.filter(F.col("full_date") >= F.lit(start_date).cast("date"))
    if end_date:
        f = f.filter(F.col("full_date") <= F.lit(end_date).cast("date"))
    if db_name:
        f = f.filter(F.col("database_name") == db_name)
    if issue_type:
        f = f.filter(F.col("issue_category") == issue_type)
    cells = f.groupBy(*[F.col(CUBE_DIMENSIONS[d][0]).alias(d) for d in dims]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_resolved").alias("res"),
        F.sum("resolution_minutes").alias("min_sum"),
        F.count("resolution_minutes").alias("min_n"),
        F.sum("fix_success").alias("fix"),
    )
    c = cells.cube(*dims).agg(
        F.grouping_id().alias("grouping_id"),
        F.sum("n").alias("n"),
        F.sum("res").alias("res"),
        F.sum("min_sum").alias("min_sum"),
        F.sum("min_n").alias("min_n"),
        F.sum("fix").alias("fix"),
    )
    values = {
        "total_incidents": F.col("n").cast("long"),
        "resolved_count": F.col("res").cast("long"),
        "avg_resolution_mins": F.when(F.col("min_n") > 0, intdiv(F.col("min_sum"), F.col("min_n"))).cast("int"),
        "fix_success_rate": pct_2dp_exact(F.col("fix"), F.col("n")),
    }
    types = {"total_incidents": "long", "resolved_count": "long", "avg_resolution_mins": "int", "fix_success_rate": "double"}
    return c.select(
        *[
            (F.col(d) if d in dims else F.lit(None)).cast(t).alias(d)
            for d, (_, t) in CUBE_DIMENSIONS.items()
        ],
        F.col("grouping_id").cast("long").alias("grouping_id"),
        *[(values[m] if m in measures else F.lit(None)).cast(types[m]).alias(m) for m in CUBE_MEASURES],
    )


def incident_heatmap(incidents: DataFrame) -> DataFrame:
    """Incidents and integer mean severity level by UTC weekday (Sunday 0) and hour."""
    return incidents.groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.when(F.count("severity_level") > 0, intdiv(F.sum("severity_level"), F.count("severity_level")))
        .cast("int")
        .alias("avg_severity"),
    )


def heatmap_grid(heatmap: DataFrame) -> DataFrame:
    """The full 7 x 24 weekday-hour grid, zero-filled, with count / largest count as intensity.

    The grid is 168 generated cells left-joined to the heatmap's cells; the
    largest count is a window over those 168 rows.
    """
    spark = heatmap.sparkSession
    grid = spark.range(168).select(
        (F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour_of_day")
    )
    j = grid.join(heatmap.select("day_of_week", "hour_of_day", "incident_count"), ["day_of_week", "hour_of_day"], "left")
    j = j.withColumn("incident_count", F.coalesce("incident_count", F.lit(0)).cast("long"))
    top = F.max("incident_count").over(Window.partitionBy(F.lit(0)))
    return j.select(
        "day_of_week",
        "hour_of_day",
        "incident_count",
        F.when(top > 0, F.col("incident_count") / top).otherwise(F.lit(0.0)).alias("intensity"),
    )


def incidents_as_of(incidents: DataFrame) -> Column:
    """The latest detection time among the incidents, as a scalar column (the default report time)."""
    return incidents.select(F.max("detected_at")).scalar()


def incident_trend(incidents: DataFrame, as_of: Column | str | None = None, days: int = 30) -> DataFrame:
    """Per UTC date and issue type: total, resolved and integer mean minutes, for dates from as_of - days.

    A date counts when its midnight (UTC) is at or after as_of - days.
    """
    if as_of is None:
        t = incidents_as_of(incidents)
    elif isinstance(as_of, str):
        t = F.lit(as_of).cast("timestamp")
    else:
        t = as_of
    f = incidents.filter(F.col("full_date").cast("timestamp") >= t - F.make_dt_interval(F.lit(days)))
    return f.groupBy("full_date", F.col("issue_category").alias("issue_type")).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("is_resolved").cast("long").alias("resolved"),
        F.when(F.count("resolution_minutes") > 0, intdiv(F.sum("resolution_minutes"), F.count("resolution_minutes")))
        .cast("int")
        .alias("avg_resolution_mins"),
    )


def incident_summary(incidents: DataFrame) -> DataFrame:
    """One row: incidents, resolved, fix success rate (2 decimals), integer mean minutes, distinct databases."""
    g = incidents.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.sum("is_resolved").alias("res"),
        F.sum("fix_success").alias("fix"),
        F.sum("resolution_minutes").alias("min_sum"),
        F.count("resolution_minutes").alias("min_n"),
        F.count_distinct("database_source_id").alias("databases_monitored"),
    )
    return g.select(
        "total_incidents",
        F.coalesce(F.col("res"), F.lit(0)).cast("long").alias("total_resolved"),
        pct_2dp_exact(F.col("fix"), F.col("total_incidents")).alias("fix_success_rate"),
        F.when(F.col("min_n") > 0, intdiv(F.col("min_sum"), F.col("min_n"))).cast("int").alias("avg_resolution_mins"),
        "databases_monitored",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

INCIDENTS_SQL = """
WITH fx AS (SELECT issue_id, arg_max(action_type, (applied_at, id)) AS fix_type
            FROM remediation_actions WHERE status = 'applied' AND issue_id IS NOT NULL GROUP BY issue_id)
SELECT i.id AS source_issue_id, c.id AS database_source_id, c.name AS database_name, c.db_type, c.host,
       i.issue_type AS issue_category,
       CAST(timezone('UTC', i.detected_at) AS DATE) AS full_date,
       CAST(hour(timezone('UTC', i.detected_at)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', i.detected_at)) AS INTEGER) AS day_of_week,
       coalesce(fx.fix_type, 'none') AS fix_type,
       CAST(CASE WHEN i.severity = 'critical' THEN 4 WHEN i.severity = 'high' THEN 3
                 WHEN i.severity IN ('warning', 'medium') THEN 2 ELSE 1 END AS INTEGER) AS severity_level,
       CAST(CASE WHEN i.is_resolved THEN 1 ELSE 0 END AS INTEGER) AS is_resolved,
       CAST(CASE WHEN i.is_resolved THEN 1 ELSE 0 END AS INTEGER) AS fix_success,
       CAST(CASE WHEN i.resolved_at IS NOT NULL THEN
            greatest(0, floor((epoch_us(i.resolved_at) - epoch_us(i.detected_at) + 30000000) / 60000000.0)) END
            AS INTEGER) AS resolution_minutes,
       i.detected_at
FROM detected_issues i JOIN db_connections c ON c.id = i.connection_id
LEFT JOIN fx ON fx.issue_id = i.id
"""

INCIDENT_HEATMAP_SQL = f"""
WITH f AS ({INCIDENTS_SQL})
SELECT day_of_week, hour_of_day, count(*) AS incident_count,
       CAST(sum(severity_level) // count(severity_level) AS INTEGER) AS avg_severity
FROM f GROUP BY day_of_week, hour_of_day
"""

HEATMAP_GRID_SQL = f"""
WITH f AS ({INCIDENTS_SQL}),
h AS (SELECT day_of_week, hour_of_day, count(*) AS n FROM f GROUP BY ALL),
g AS (SELECT CAST(d AS INTEGER) AS day_of_week, CAST(hh AS INTEGER) AS hour_of_day
      FROM range(7) t(d), range(24) u(hh)),
j AS (SELECT g.day_of_week, g.hour_of_day, coalesce(h.n, 0) AS incident_count FROM g LEFT JOIN h USING (day_of_week, hour_of_day))
SELECT day_of_week, hour_of_day, incident_count,
       CASE WHEN max(incident_count) OVER () > 0 THEN incident_count / max(incident_count) OVER () ELSE 0.0 END AS intensity
FROM j
"""

INCIDENT_TREND_SQL = f"""
WITH f AS ({INCIDENTS_SQL})
SELECT full_date, issue_category AS issue_type, count(*) AS total, sum(is_resolved) AS resolved,
       CAST(sum(resolution_minutes) // count(resolution_minutes) AS INTEGER) AS avg_resolution_mins
FROM f
WHERE epoch_us(CAST(full_date AS TIMESTAMP)) >= epoch_us((SELECT max(detected_at) FROM f)) - CAST(30 AS BIGINT) * 86400000000
GROUP BY full_date, issue_category
"""

INCIDENT_SUMMARY_SQL = f"""
WITH f AS ({INCIDENTS_SQL})
SELECT count(*) AS total_incidents, coalesce(sum(is_resolved), 0) AS total_resolved,
       CASE WHEN count(*) > 0 THEN CAST((CAST(sum(fix_success) AS HUGEINT) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
         AS fix_success_rate,
       CAST(sum(resolution_minutes) // count(resolution_minutes) AS INTEGER) AS avg_resolution_mins,
       count(DISTINCT database_source_id) AS databases_monitored
FROM f
"""

INCIDENT_CUBE_SQL = f"""
WITH f AS ({INCIDENTS_SQL})
SELECT issue_category AS issue_type, database_name AS db_name, hour_of_day AS hour, day_of_week AS day,
       severity_level AS severity, fix_type,
       CAST(GROUPING(issue_category, database_name, hour_of_day, day_of_week, severity_level, fix_type) AS BIGINT)
         AS grouping_id,
       count(*) AS total_incidents, sum(is_resolved) AS resolved_count,
       CAST(sum(resolution_minutes) // count(resolution_minutes) AS INTEGER) AS avg_resolution_mins,
       CAST((CAST(sum(fix_success) AS HUGEINT) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS fix_success_rate
FROM f
GROUP BY CUBE (issue_category, database_name, hour_of_day, day_of_week, severity_level, fix_type)
HAVING count(*) > 0
"""

LOAD_INCIDENT_WAREHOUSE_SQL = INCIDENTS_SQL
