"""How long each database was healthy, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.detectors import FLEET_SCAN_SQL

# Columns of the daily durations and the health band that each adds up.
BANDS = {"healthy_s": "Healthy", "degraded_s": "Degraded", "at_risk_s": "At Risk", "unknown_s": None}


def health_timeline(scans: DataFrame) -> DataFrame:
    """Seconds per connection and UTC date in each health band, with the mean and the worst score.

    ``scans`` has ``connection_id, snapshot_ts, health_score, band``.  The state a scan finds
    holds until the connection's next scan, however late that is; the last one's holds
    for no time.  Scores are weighted by the time they held; unknown time has none.

    The next scan is looked for within the day and then among the first scans of later
    days, so no task reads a connection's whole history.
    """
    scans = scans.select("connection_id", "snapshot_ts", "health_score", "band").dropDuplicates(["connection_id", "snapshot_ts"])
    scans = scans.withColumn("day", F.to_date("snapshot_ts"))
    in_day = Window.partitionBy("connection_id", "day").orderBy("snapshot_ts")
    days = scans.groupBy("connection_id", "day").agg(F.min("snapshot_ts").alias("first"))
    days = days.select("connection_id", "day", F.lead("first").over(Window.partitionBy("connection_id").orderBy("day")).alias("later"))
    spans = (
        scans.withColumn("next", F.lead("snapshot_ts").over(in_day))
        .join(days, ["connection_id", "day"])
        .withColumn("until", F.coalesce("next", "later"))
        .where(F.col("until") > F.col("snapshot_ts"))
        .withColumn("health_date", F.explode(F.sequence("day", F.to_date("until"))))
    )
    start = F.greatest("snapshot_ts", F.col("health_date").cast("timestamp"))
    end = F.least("until", F.date_add("health_date", 1).cast("timestamp"))
    held, known = F.col("held"), F.col("band").isNotNull()
    return (
        spans.withColumn("held", F.unix_micros(end) - F.unix_micros(start))
        .where("held > 0")
        .groupBy("connection_id", "health_date")
        .agg(
            *((F.sum(F.when(F.col("band").eqNullSafe(F.lit(band)), held).otherwise(0)) / 1e6).alias(name) for name, band in BANDS.items()),
            (F.sum(F.when(known, F.col("health_score") * held)) / F.sum(F.when(known, held))).alias("mean_score"),
            F.min(F.when(known, F.col("health_score"))).cast("int").alias("worst_score"),
        )
    )


HEALTH_TIMELINE_SQL = f"""
WITH s AS (SELECT connection_id, snapshot_ts AS a, lead(snapshot_ts) OVER (PARTITION BY connection_id ORDER BY snapshot_ts) AS b, health_score, band
           FROM ({FLEET_SCAN_SQL})),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM s WHERE b > a),
h AS (SELECT *, epoch_us(least(b::TIMESTAMP, day + INTERVAL 1 DAY)) - epoch_us(greatest(a::TIMESTAMP, day)) AS held FROM d)
SELECT connection_id, CAST(day AS DATE) AS health_date,
       coalesce(sum(held) FILTER (band = 'Healthy'), 0) / 1e6 AS healthy_s, coalesce(sum(held) FILTER (band = 'Degraded'), 0) / 1e6 AS degraded_s,
       coalesce(sum(held) FILTER (band = 'At Risk'), 0) / 1e6 AS at_risk_s, coalesce(sum(held) FILTER (band IS NULL), 0) / 1e6 AS unknown_s,
       sum(health_score * held) FILTER (band IS NOT NULL) / sum(held) FILTER (band IS NOT NULL) AS mean_score,
       CAST(min(health_score) FILTER (band IS NOT NULL) AS INTEGER) AS worst_score
FROM h WHERE held > 0 GROUP BY connection_id, day
"""
