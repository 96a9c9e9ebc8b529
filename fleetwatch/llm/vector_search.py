"""Exact top-k search by inner product over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import run_folder, stored

BLOCK_ROWS, BLOCK_VALUES = 1 << 18, 1 << 24  # most rows and components of a block
QUERY_ROWS = 128  # fewer queries aren't worth a task of their own
SLICES = 6  # bits kept of each quantised attribute


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as bitmaps of 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


class SlicedBlock:
    """A block of integer vectors as bitmaps: one per dimension and bit of the quantised value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.shift = max(0, max(int(vectors.max(initial=0)), -int(vectors.min(initial=0))).bit_length() + 1 - SLICES)
        self.slices = np.zeros((vectors.shape[1], SLICES, -(-len(ids) // 64)), np.uint64)
        # What quantising loses, apart from a part that all rows share.
        self.rest = self.norm = 0.0
        for start in range(0, len(ids), 1 << 13):
            some = vectors[start : start + (1 << 13)].astype(np.int64)
            coarse = some >> self.shift
            lost = some - (coarse << self.shift) - ((1 << self.shift) - 1) / 2
            self.rest = max(self.rest, np.sqrt((lost**2).sum(axis=1).max()))
            self.norm = max(self.norm, np.sqrt((coarse.astype(float) ** 2).sum(axis=1).max()) * 2.0**self.shift)
            for b in range(SLICES):
                bits = _pack((coarse + (1 << SLICES - 1) >> b & 1).astype(bool).T)
                self.slices[:, b, start // 64 : start // 64 + bits.shape[1]] = bits
        self.gaps = ~self.slices
        self.all = _pack(np.ones((1, len(ids)), bool))[0]

    def _sum(self, factors: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of every row's sum of factor times attribute, lowest bit first.

        A factor is a sum and difference of few powers of two.  What is taken off is
        added as its complement instead, which shifts all sums alike.
        """
        top = int(np.abs(factors).sum()) * 2 << SLICES
        due = [[] for _ in range(top.bit_length() + 1)]  # bitmaps still to be added, by place

        def add(place: int, bitmap: np.ndarray) -> None:
            while len(due[place]) == 2:
                one, two = due[place]
                odd = one ^ two
                due[place] = [odd ^ bitmap]
                place, bitmap = place + 1, one & two | odd & bitmap
            due[place].append(bitmap)

        for dim, factor in enumerate(factors.tolist()):
            bit = 0
            while factor:
                if factor & 1:
                    digit = 2 - (factor & 3)
                    factor -= digit
                    for place, bitmap in enumerate((self.slices if digit > 0 else self.gaps)[dim], bit):
                        add(place, bitmap)
                factor, bit = factor >> 1, bit + 1
        nothing = np.zeros_like(self.all)
        for place in range(len(due) - 1):
            if len(due[place]) == 2:
                add(place, nothing)
        return [maps[0] if maps else nothing for maps in due]

    def top(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(vec_id, score)`` of the block, but for the query itself."""
        size = int(np.abs(query).max(initial=0)).bit_length()
        shift = max(0, size - SLICES + 1)
        factors = query + (1 << shift >> 1) >> shift
        total = self._sum(factors)
        # From the highest slice down: the value that k + 1 rows reach.
        wanted, left, floor = min(k + 1, len(self.ids)), self.all, 0
        for bit in range(len(total) - 1, -1, -1):
            high = left & total[bit]
            count = int(np.bitwise_count(high).sum())
            if count >= wanted:
                left, floor = high, floor | 1 << bit
            else:
                wanted, left = wanted - count, left & ~total[bit]
        # Quantising moves a score by this much at most; all rows within twice of it are looked at exactly.
        slip = np.linalg.norm(query) * self.rest + np.linalg.norm(query - (factors << shift)) * self.norm
        floor = max(0, floor - int(2 * slip / 2.0 ** (shift + self.shift)) - 2)
        above, equal = np.zeros_like(self.all), self.all
        for bit in range(len(total) - 1, -1, -1):
            if floor >> bit & 1:
                equal = equal & total[bit]
            else:
                above, equal = above | equal & total[bit], equal & ~total[bit]
        rows = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little")[: len(self.ids)])
        rows = rows[self.ids[rows] != own_id]
        scores = self.vectors[rows].astype(np.int64) @ query
        if len(rows) > k:
            keep = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[keep], scores[keep]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return list(zip(self.ids[rows[best]].tolist(), scores[best].tolist()))


def _vectors(lists: pa.ListArray, width: int) -> np.ndarray:
    """Equally long integer rows; shorter vectors end in zeros."""
    values = lists.flatten().to_numpy()
    out = np.zeros((len(lists), width), values.dtype)
    out[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return out


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query, ties to the smaller id.

    Both sides have ``vec_id, embedding``; a component x counts as ``floor(256 * x)``.
    Vectors that are null or hold a null, infinite or undefined component take no part,
    and a query doesn't find its own ``vec_id``.  Shorter vectors count as ending in
    zeros.  Identical rows count once; if different rows share an id, all can be found,
    and the smallest of them is the query.  Returns ``query_id, rank, vec_id, score``.

    Every task indexes one block of vectors, bounded in rows and bytes, and answers the
    queries as they stream past it, so its memory doesn't grow with either side.  It
    returns ``k`` rows a query, however many vectors are alike.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors, "vector-search")

    def whole(side: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda v: v.cast("double"))
        fit = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
        return side.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fit).select(
            "vec_id", F.transform(x, lambda v: F.floor(v * 256).cast("long")).alias("v")
        )

    rows = stored(whole(vectors).distinct(), folder, "vectors")
    asked = stored(whole(queries).groupBy("vec_id").agg(F.min("v").alias("v")), folder, "queries")
    measures = [F.count("*"), F.max(F.size("v")), F.max(F.array_max("v")), F.min(F.array_min("v"))]
    (total, *sizes), (questions, *asked_sizes) = rows.agg(*measures).first(), asked.agg(*measures).first()
    width, high, low = ([x or 0 for x in pair] for pair in zip(sizes, asked_sizes))
    width, largest = max(width), max(*high, -min(low))
    kind = "smallint" if largest < 1 << 15 else "int" if largest < 1 << 31 else "bigint"
    blocks = max(1, -(-total // BLOCK_ROWS), -(-total * width // BLOCK_VALUES))
    # With fewer blocks than cores, several tasks share the queries of a block.
    shares = max(1, min(-(-questions // QUERY_ROWS), -(-spark.sparkContext.defaultParallelism // blocks)))

    def dealt(side: DataFrame, is_query: bool) -> DataFrame:
        """The rows of one side, each in every task that needs it."""
        block, share = (F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int") for n in (blocks, shares))
        task = F.sequence(F.lit(0), F.lit(blocks - 1)) if is_query else F.sequence(F.lit(0), F.lit(shares - 1))
        task = F.transform(task, lambda n: n * shares + share if is_query else block * shares + n)
        return side.select(F.explode(task).alias("task"), F.lit(is_query).alias("is_query"), F.col("vec_id").cast("long"), F.col("v").cast(f"array<{kind}>"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's vectors come first, then its queries."""
        ids, parts, index = [], [], None
        for batch in batches:
            vec_ids, vectors = batch["vec_id"].to_numpy(), _vectors(batch["v"], width)
            start = len(batch) - batch["is_query"].true_count
            if start:
                ids.append(vec_ids[:start])
                parts.append(vectors[:start])
            if start == len(batch) or not parts and index is None:
                continue
            if index is None:
                index, ids, parts = SlicedBlock(np.concatenate(ids), np.concatenate(parts)), [], []
            found = [(q, i, s) for q, v in zip(vec_ids[start:].tolist(), vectors[start:].astype(np.int64)) for i, s in index.top(v, q, k)]
            yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

    meetings = dealt(rows, False).unionByName(dealt(asked, True)).repartitionById(blocks * shares, "task").sortWithinPartitions("is_query")
    found = meetings.select("is_query", "vec_id", "v").mapInArrow(answer, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
