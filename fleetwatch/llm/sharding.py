"""Deal documents into equal shards that keep linked documents together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import run_folder, running_total, stored


PLACED = 10_000  # groups with more than this part of all rows get their shard one by one


def _shard_of(place: Column, quotas: list[int]) -> Column:
    """The shard in whose quota a running number falls; one quota per shard."""
    ends, end = [], 0
    for quota in quotas:
        end += quota
        ends.append(F.lit(end))
    return F.size(F.filter(F.array(*ends), lambda e: e <= place))


def _place(groups: list[tuple[bytes, int]], room: list[int]) -> list[tuple[bytes, int, int, int]]:
    """``link, since, until, shard`` for groups given as link and size; ``room`` shrinks accordingly.

    The largest come first, each into the fullest shard that can hold it.  A group that
    fits nowhere is spread over the shards with most room, by running number.
    """
    parts = []
    for link, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        since = 0
        while since < size:
            fits = [s for s, r in enumerate(room) if r >= size - since]
            goal = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            until = min(size, since + room[goal])
            parts.append((link, since, until, goal))
            room[goal] -= until - since
            since = until
    return parts


def _propagate(linked: DataFrame, quotas: list[int], rounds: int, folder: str) -> DataFrame:
    """Move documents to the shard where most of their neighbours are, while it has room.

    ``linked`` has ``doc_id, link, shard``; documents with one link are neighbours.
    In a round, all documents that a link has in one shard ask to move together to
    the link's largest shard.  Requests are admitted in order of size up to the room
    left there, so no quota is ever exceeded.  It ends when none is admitted.
    """
    room = F.element_at(F.array(*map(F.lit, quotas)), F.col("goal") + 1)
    for k in range(rounds):
        blocks = stored(linked.groupBy("link", "shard").count(), folder, f"blocks-{k}")
        used = blocks.groupBy(F.col("shard").alias("goal")).agg(F.sum("count").alias("used"))
        largest = blocks.groupBy("link").agg(F.max_by("shard", F.struct("count", -F.col("shard"))).alias("goal"), F.count("*").alias("shards"))
        asks = blocks.join(largest.where("shards > 1").drop("shards"), "link").where("shard <> goal")
        queued = running_total(asks, [F.col("count"), F.col("link"), F.col("shard")], F.col("count"), folder, f"asks-{k}", group="goal")
        moves = stored(
            queued.join(used, "goal").where(F.col("used") + F.col("before") + F.col("count") <= room).select("link", "shard", "goal"),
            folder,
            f"moves-{k}",
        )
        if moves.isEmpty():
            break
        linked = stored(
            linked.join(moves, ["link", "shard"], "left").withColumn("shard", F.coalesce("goal", "shard")).drop("goal"), folder, f"round-{k}"
        )
    return linked


def shard(docs: DataFrame, shards: int = 40, slack: float = 0.1, rounds: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    Documents with equal texts are linked; a repeated row counts as a document of its own.
    Large groups are placed first, whole wherever a shard has room for them.  Small groups
    follow in runs of neighbours that leave ``slack`` of each shard free, and balanced label
    propagation then brings those together that a border has cut, as far as there is room.
    Documents without a link cut nothing wherever they are, so they fill what is left of
    each shard exactly.  A group that fits no shard is spread over as few as possible.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law`` ("rows"), ``shard``, ``slot`` (place in the shard from 0) and
    ``grown_shard`` (always null: under this law a further shard means a new deal).
    """
    folder = run_folder(docs, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.where(F.col("doc_id").isNotNull()).select(
            "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("link")
        ),
        folder,
        "rows",
    )
    groups = stored(rows.groupBy("link").count().where("count > 1"), folder, "groups")
    total, linked_rows = rows.count(), groups.agg(F.sum("count")).first()[0] or 0
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    free = min(math.ceil(slack * (total // shards)), (total - linked_rows) // shards)

    room, least = list(quotas), total // PLACED
    large = [(bytes(r["link"]), r["count"]) for r in groups.where(F.col("count") > least).collect()]
    parts = F.broadcast(docs.sparkSession.createDataFrame(_place(large, room), "link binary, since bigint, until bigint, shard int"))
    placed = running_total(rows.join(parts, "link", "left_semi"), [F.col("doc_id")], F.lit(1), folder, "large", group="link")
    placed = placed.join(parts, "link").where("before >= since AND before < until").drop("before", "since", "until")

    small = rows.join(groups.where(F.col("count") <= least), "link", "left_semi")
    small = running_total(small, [F.col("link"), F.col("doc_id")], F.lit(1), folder, "small")
    small = small.withColumn("shard", _shard_of(F.col("before"), [r - min(free, r) for r in room])).drop("before")
    linked = stored(placed.unionByName(small), folder, "start")
    linked = _propagate(linked, quotas, rounds, folder)

    used = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    single = running_total(rows.join(groups, "link", "left_anti"), [F.col("doc_id"), F.col("link")], F.lit(1), folder, "single")
    single = single.withColumn("shard", _shard_of(F.col("before"), [q - used.get(s, 0) for s, q in enumerate(quotas)])).drop("before")

    placed = running_total(linked.unionByName(single), [F.col("doc_id"), F.col("link")], F.lit(1), folder, "slots", group="shard")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("before").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
