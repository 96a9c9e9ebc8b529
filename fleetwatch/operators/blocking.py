"""Who holds up whom: the sessions at the head of blocking chains."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.text import left
from fleetwatch.operators.telemetry import K, distinct_rows

CHAIN = "array<struct<root_pid: int, direct_waiters: bigint, waiting_sessions: bigint, longest_chain: int>>"


def chains(sessions: list[dict]) -> list[dict]:
    """The roots among a snapshot's sessions (``pid, blocking_pids``) and how many wait behind each.

    From every root the search goes from blocker to waiter, one step further at a time,
    so each session is reached over the fewest steps and a cycle ends it.
    """
    present = {s["pid"] for s in sessions}
    waiters: dict[int, set[int]] = {}
    held = set()
    for s in sessions:
        for blocker in present.intersection(s["blocking_pids"] or ()):
            waiters.setdefault(blocker, set()).add(s["pid"])
            held.add(s["pid"])
    found = []
    for root in sorted(waiters.keys() - held):
        reached, edge, steps = {root}, waiters[root], 0
        while edge:
            reached |= edge
            steps += 1
            edge = {w for s in edge for w in waiters.get(s, ())} - reached
        found.append({"root_pid": root, "direct_waiters": len(waiters[root]), "waiting_sessions": len(reached) - 1, "longest_chain": steps})
    return found


def root_blockers(activity: DataFrame) -> DataFrame:
    """One row per session that waits on none and on which others wait, directly or through others.

    ``waiting_sessions`` counts all sessions behind the root, ``direct_waiters`` those right
    behind it, and ``longest_chain`` is the largest number of steps from a waiting session
    to the root, each on its shortest way.  Blockers that aren't in the snapshot count for
    nothing, and a cycle that no root holds up gives no row.

    A snapshot's sessions are gathered in one row (bounded by its server's connections) in
    one shuffle, and snapshots without a blocked session are dropped before the search.
    """

    @F.arrow_udf(CHAIN)
    def search(snapshots: pa.Array) -> pa.Array:
        types = [("root_pid", pa.int32()), ("direct_waiters", pa.int64()), ("waiting_sessions", pa.int64()), ("longest_chain", pa.int32())]
        return pa.array([chains(s) for s in snapshots.to_pylist()], pa.list_(pa.struct(types)))

    rows = distinct_rows(activity, keep=["pid", "usename", "state", left(F.col("query"), 200).alias("query_200"), "blocking_pids"])
    snapshots = rows.groupBy(*K).agg(F.collect_list(F.struct("pid", "blocking_pids", "usename", "state", "query_200")).alias("sessions"))
    blocked = snapshots.where(F.exists("sessions", lambda s: F.size(s["blocking_pids"]) > 0))
    edges = F.transform("sessions", lambda s: F.struct(s["pid"].alias("pid"), s["blocking_pids"].alias("blocking_pids")))
    roots = blocked.withColumn("root", F.explode(search(edges)))
    own = F.filter("sessions", lambda s: s["pid"] == F.col("root.root_pid"))[0]
    return roots.withColumn("own", own).select(
        *K, "root.root_pid", "own.usename", "own.state", "own.query_200", "root.direct_waiters", "root.waiting_sessions", "root.longest_chain"
    )
