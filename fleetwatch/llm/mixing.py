"""Mix sources to target weights that change while a model trains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import WORD, run_folder, running_total, stored

MAX_REPEATS = 3


def rising_and_falling(rank: Column) -> Column:
    """Weight schedule of the source with this rank, as ``[(until, weight), ...]``.

    Sources weigh 1, 2, 3, 1, 2, 3, ... over the whole training.  Those of odd rank
    start at half their weight and end at one and a half; the others do the reverse.
    """
    weight = (rank % 3 + 1).cast("double")
    early = F.when(rank % 2 == 1, 0.5).otherwise(1.5)
    return F.array(
        *(
            F.struct(F.lit(until).alias("until"), (weight * share).alias("weight"))
            for until, share in ((0.25, early), (0.5, F.lit(1.0)), (0.75, F.lit(1.0)), (1.0, 2 - early))
        )
    )


def _integrate(schedule: Column) -> Column:
    """Phases with their start, end and the integral of the weight up to each."""
    start = F.struct(F.lit(0.0).alias("t"), F.lit(0.0).alias("demand"), F.array().cast("array<struct<t0:double,t1:double,d0:double,d1:double>>").alias("phases"))

    def step(acc: Column, phase: Column) -> Column:
        demand = acc["demand"] + (phase["until"] - acc["t"]) * phase["weight"]
        done = F.struct(acc["t"].alias("t0"), phase["until"].alias("t1"), acc["demand"].alias("d0"), demand.alias("d1"))
        return F.struct(phase["until"].alias("t"), demand.alias("demand"), F.concat(acc["phases"], F.array(done)).alias("phases"))

    return F.aggregate(schedule, start, step)


def _targets(sources: DataFrame) -> DataFrame:
    """Share all words by weight; a target stops at ``MAX_REPEATS`` times its source.

    What is above is shared again by weight among the others until none is above.
    Each round is one sum over the sources; only its three numbers reach the driver.
    """
    limit = F.col("source_size") * MAX_REPEATS
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        capped = limit <= rate * F.col("weight")
        n, used, weight = sources.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, limit).otherwise(0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == full or not weight:
            break
        rate, full = (total - used) / weight, n
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * rate))


def mix(docs: DataFrame, schedule: Callable[[Column], Column] = rising_and_falling) -> DataFrame:
    """Choose how often each document is trained on, and when.

    ``docs`` also has ``source`` (null is a source of its own, ranked last).  A
    source's weight is the integral of its schedule.  Its documents stand in a fixed
    random order, repeated up to three times; the mix takes words from the front of
    that stream until the target is reached, so the last document may be taken in
    part.  A word that lies at a share ``x`` of its source's target is trained on at
    the time by which the schedule has asked for ``x`` of the source.

    Returns per document ``doc_id, source, size`` (words), ``source_size, target,
    taken`` (words, repeats counted) and ``positions`` (training time from 0 to 1 of
    each pass over the document, the part of a pass included), sorted by the first
    position; documents that are not taken come last.  Documents without words have
    size 0, are never taken and have no position.
    """
    folder = run_folder(docs, "mixing")
    sizes = stored(
        docs.where(F.col("doc_id").isNotNull()).select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        ),
        folder,
        "sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_total(sources, [F.col("source").asc_nulls_last()], F.lit(1), folder, "sources").withColumnRenamed("before", "rank")
    curve = _integrate(schedule(F.col("rank")))
    weighed = stored(ranked.withColumn("curve", curve).select("*", F.col("curve.demand").alias("weight")), folder, "weights")
    targets = stored(_targets(weighed), folder, "targets").withColumnRenamed("source", "_source")

    joined = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "source", "size", "rank")
    placed = running_total(joined, [F.xxhash64("doc_id"), F.col("doc_id")], F.col("size"), folder, "streams", group="rank")
    placed = placed.drop("source").join(targets.withColumnRenamed("_source", "source"), "rank")

    goal = F.round("target").cast("long")
    starts = [F.col("source_size") * k + F.col("before") for k in range(MAX_REPEATS)]
    parts = [F.greatest(F.lit(0), F.least(F.col("size"), goal - start)) for start in starts]

    def time_of(start: Column) -> Column:
        demand = start / goal * F.col("weight")
        phase = F.element_at(F.filter("curve.phases", lambda p: (p["d1"] > demand) | (p["t1"] >= 1)), 1)
        return phase["t0"] + (demand - phase["d0"]) / (phase["d1"] - phase["d0"]) * (phase["t1"] - phase["t0"])

    positions = F.array_compact(F.array(*(F.when(part > 0, time_of(start)) for start, part in zip(starts, parts))))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", sum(parts[1:], parts[0]).alias("taken"), positions.alias("positions")
    ).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
