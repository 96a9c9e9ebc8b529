"""Documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import identified, run_folder, stored
from fleetwatch.llm.components import components
from fleetwatch.llm.shingles import shingle_sets
from fleetwatch.llm.tokens import chunks

PERCENT = 75
# Multipliers that give each further order of the shingles.
ORDERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
CHUNK = 1 << 20  # bytes of text hashed at once; a longer text counts alone
MARK_BITS = 23  # 1 MB, whatever the number of documents
MEETINGS = 12
WINDOW = 4 << 20  # shingles among which repeated ones are counted together
MEASURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("often", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _needed(size: int) -> int:
    """How many of its shingles a text shares at least with any text it is linked to."""
    return -(-PERCENT * size // 100)


def _meetings(size: int) -> int:
    """How many shingles linked texts share at their starts, if starts are that much longer."""
    return min(MEETINGS, max(1, size // 10))


class Order:
    """A total order of all shingles: frequent ones last, the others by a hash."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = np.sort(frequent)  # by shingle
        self.rank = np.argsort(frequent, kind="stable")  # most frequent first

    def prefix(self, shingles: np.ndarray, factor: int = 1, meetings: int = 1) -> np.ndarray:
        """The first shingles, of which linked texts share ``meetings``, whatever the order."""
        size = len(shingles)
        at = np.minimum(np.searchsorted(self.frequent, shingles), max(0, len(self.frequent) - 1))
        often = self.frequent[at] == shingles if len(self.frequent) else np.zeros(size, bool)
        late = np.where(often, len(self.frequent) - self.rank[at] if len(self.frequent) else 0, 0)
        return shingles[np.lexsort((shingles * np.uint64(factor), late))[: size - _needed(size) + meetings]]


def _often(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
    """The shingles that several of these texts share, as a row without a document."""
    found, times = np.unique(np.concatenate(list(sets.values())), return_counts=True)
    row = [None, None, None, found[times > 1].view(np.int64), times[times > 1]]
    return pa.RecordBatch.from_arrays([pa.array([v], field.type) for v, field in zip(row, MEASURES)], schema=MEASURES)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and identity of each text and, now and then, the shingles met repeatedly."""
    window: dict[int, np.ndarray] = {}
    held = 0
    for batch in chunks(batches, most=CHUNK):
        sets = shingle_sets(batch["text"])
        nodes = [_node(s) if len(s) else None for s in sets]
        nothing = pa.nulls(len(sets), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), nothing, nothing], schema=MEASURES)
        window |= {node: s for node, s in zip(nodes, sets) if len(s)}
        held += sum(map(len, sets))
        if held > WINDOW:
            yield _often(window)
            window, held = {}, 0
    if window:
        yield _often(window)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch["set_a"], batch["set_b"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _place(doc_ids: np.ndarray) -> np.ndarray:
    return (doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _mark(doc_ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every ``doc_id``, and by chance of others."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << MARK_BITS, bool)
        for batch in batches:
            bits[_place(batch["doc_id"].to_numpy())] = True
        yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for row in doc_ids.repartition(4).mapInArrow(mark, "bits binary").toLocalIterator():
        marks |= np.frombuffer(row["bits"], np.uint8)
    return marks


def _possible(x: str, y: str) -> Column:
    """Whether two texts can be similar enough if this is their first common shingle."""
    left = F.least(F.col(f"{x}.size") - F.col(f"{x}.place"), F.col(f"{y}.size") - F.col(f"{y}.place"))
    return left * (100 + PERCENT) >= PERCENT * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def link(docs: DataFrame, frequent: int = 100_000) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a similarity of 0.75 or more.

    Returns ``doc_id, n_shingles, component_id``: the smallest ``doc_id`` that a document
    reaches over links, itself included.  A text without words is linked with nothing.

    Equal sets count as one.  Linked sets share a shingle among the first quarter of each
    under every total order of shingles.  The main order puts shingles last that many
    documents share (the ``frequent`` most common ones, which bounds what is broadcast),
    so chance meetings are few.  Starts are a little longer than that, so that linked texts
    meet several times, and texts with fewer meetings are out.  Pairs that are left must
    also meet under two further orders before their whole sets are compared.

    Within a group of near copies not all pairs are compared.  First a group is compared
    with one of its texts; then only texts that are not yet connected are, all of them, so
    no link that would join two components is lost.
    """
    folder = run_folder(docs, "near-duplicates")
    docs = identified(docs)
    measured = stored(docs.mapInArrow(_measure, "doc_id bigint, n_shingles bigint, node bigint, often array<bigint>, times array<bigint>"), folder, "sets")
    sets = measured.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "node")
    counts = measured.where("doc_id IS NULL").select(F.explode(F.arrays_zip("often", "times")).alias("x")).groupBy("x.often").agg(F.sum("x.times").alias("times"))
    top = counts.orderBy(F.desc("times"), "often").limit(frequent).toPandas()["often"].to_numpy(np.int64).view(np.uint64)
    order = docs.sparkSession.sparkContext.broadcast(Order(top))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in chunks(batches, most=CHUNK):
            parts: dict[int, tuple[np.ndarray, int]] = {}
            for shingles in shingle_sets(batch["text"]):
                if len(shingles) and (node := _node(shingles)) not in seen:
                    seen.add(node)
                    parts[node] = order.value.prefix(shingles, meetings=_meetings(len(shingles))), len(shingles)
            if parts:
                lengths = [len(p) for p, _ in parts.values()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shingle": pa.array(np.concatenate([p for p, _ in parts.values()]).view(np.int64)),
                        "node": pa.array(np.repeat(np.array(list(parts), np.int64), lengths)),
                        "size": pa.array(np.repeat(np.array([s for _, s in parts.values()], np.int32), lengths)),
                        "place": pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                    }
                )

    def several(rows: DataFrame) -> DataFrame:
        """Postings of the shingles that more than one node has."""
        same = Window.partitionBy("shingle")
        found = rows.withColumn("first", F.min("node").over(same)).withColumn("last", F.max("node").over(same))
        return found.where("first <> last").drop("first", "last")

    met = stored(several(docs.mapInArrow(prefixes, "shingle bigint, node bigint, size int, place int")).distinct(), folder, "met")
    # A linked text has at least as many meetings as the smallest text it can be linked to asks for.
    asked = F.least(F.lit(MEETINGS), F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * PERCENT / 100) / 10)))
    enough = met.groupBy("node", "size").count().where(F.col("count") >= asked).select("node")
    shared = stored(several(met.join(enough, "node")), folder, "shared")

    def read(nodes: DataFrame, columns: dict[str, tuple[str, Callable]], name: str) -> DataFrame:
        """Compute ``columns`` from the shingles of one document of each node (and of a few others)."""
        chosen = sets.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
        marks = docs.sparkSession.sparkContext.broadcast(_mark(chosen))

        def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, most=CHUNK):
                at = _place(batch["doc_id"].to_numpy())
                wanted = batch["text"].filter(pa.array(marks.value[at >> 3] >> (at & 7) & 1 == 1))
                found = list({_node(x): x for x in shingle_sets(wanted) if len(x)}.items())
                values = [[make_one(x) for _, x in found] for _, make_one in columns.values()]
                yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in found], pa.int64())} | {c: pa.array(v, pa.binary() if k == "binary" else pa.list_(pa.int32())) for (c, (k, _)), v in zip(columns.items(), values)})

        return stored(docs.mapInArrow(make, ", ".join(["node bigint", *(f"{c} {kind}" for c, (kind, _) in columns.items())])), folder, name)

    def start(factor: int) -> Callable:
        return lambda x: order.value.prefix(x, factor).astype(np.uint32).view(np.int32)  # half of each hash will do to rule pairs out

    further = read(shared.select("node").distinct(), {f"order_{k}": ("array<int>", start(factor)) for k, factor in enumerate(ORDERS)}, "orders")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(further.select(F.col("node").alias(side), *(F.col(f"order_{k}").alias(f"{side}_{k}") for k in range(len(ORDERS)))), side)
        for k in range(len(ORDERS)):
            pairs = pairs.where(F.arrays_overlap(f"a_{k}", f"b_{k}"))
        pairs = stored(pairs.select("a", "b").distinct(), folder, f"pairs-{name}")
        full = read(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), {"shingles": ("binary", np.ndarray.tobytes)}, f"full-{name}")
        for side in "ab":
            pairs = pairs.join(full.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        return stored(pairs.select("a", "b", "set_a", "set_b").mapInArrow(_compare, "a bigint, b bigint"), folder, name)

    links = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    groups = docs.sparkSession.createDataFrame([], "node bigint, component bigint")
    for step in range(2):
        now = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        lead = now.groupBy("shingle").agg(
            F.min_by(F.struct("node", "size", "place", "component"), F.struct("place", "node")).alias("lead"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        open_ = stored(now.join(lead.where("low <> high").drop("low", "high"), "shingle").withColumn("x", F.struct("node", "size", "place", "component")), folder, f"open-{step}")
        apart = open_.where("component <> lead.component")
        if step == 0:
            pairs = apart.select("x", F.col("lead").alias("y"))
        else:
            others = open_.select("shingle", F.col("x").alias("y"))
            pairs = apart.select("shingle", "x", "lead").join(others, "shingle").where(
                (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("lead.component")) | (F.col("x.node") < F.col("y.node"))) & _possible("x", "y")
            )
        pairs = pairs.where(_possible("x", "y")).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        links = links.union(verified(pairs, f"links-{step}"))
        groups = stored(components(links, folder, f"components-{step}"), folder, f"groups-{step}")

    known = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = stored(known.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), folder, "named")
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    reached = stored(named.join(firsts, "component").select("node", "component_id"), folder, "reached")
    return sets.join(reached, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
