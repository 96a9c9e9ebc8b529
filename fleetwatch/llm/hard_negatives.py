"""Mine hard negatives: rows of another label that score just below a positive.

Both searches, for positives and for negatives, are threshold joins (Anastasiu and
Karypis, "L2AP: Fast Cosine Similarity Search With Prefix L-2 Norm Bounds", 2014).
Groups of anchors meet blocks of vectors; a block's index gathers partial scores,
strongest dimensions first, and drops a row as soon as the norms of what remains can't
lift it over any anchor's threshold.  Thresholds start high and are lowered for those
anchors only whose windows aren't full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import run_folder, stored

CELL = 16 << 20  # bytes of vectors in a block and of anchors in a group
TOGETHER = 64  # anchors that look through a block at once
SLAB = 16  # dimensions between two looks at the bounds


def _norms(vectors: np.ndarray) -> np.ndarray:
    """For each slab, the norm of every row from there on, and zeros at the end."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], SLAB), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([tails, np.zeros((len(vectors), 1))], axis=1)).T * (1 + 1e-9)


class Index:
    """Partial scores of a block of vectors by dimension, as far as thresholds ask for them."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.order])
        self.norms = _norms(self.vectors)

    def above(self, asked: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``anchor, row, score`` of all pairs that reach the anchor's ``floor``."""
        asked, rows = asked[:, self.order], np.arange(len(self.vectors))
        norms, partial, found = _norms(asked), np.zeros((len(asked), len(rows))), []
        for slab in range(len(norms)):
            bound = partial + norms[slab][:, None] * self.norms[slab][rows]
            alive = (bound >= floor[:, None]).any(axis=0)
            rows, partial = rows[alive], partial[:, alive]
            # Dimensions from here on aren't indexed for rows that they alone can't lift to a floor:
            # those that got this far by the dimensions before are scored to the end.
            with np.errstate(divide="ignore"):
                need = np.where(floor > 0, norms[slab] / floor, np.inf).max(initial=0)
            ends = self.norms[slab][rows] * need < 1 if slab < len(norms) - 1 else np.ones(len(rows), bool)
            start = slab * SLAB
            score = partial[:, ends] + asked[:, start:] @ self.vectors[rows[ends], start:].T
            anchor, at = np.nonzero(score >= floor[:, None])
            found.append((anchor, rows[ends][at], score[anchor, at]))
            rows, partial = rows[~ends], partial[:, ~ends]
            partial = partial + asked[:, start : start + SLAB] @ self.vectors[rows, start : start + SLAB].T
        return tuple(np.concatenate(column) for column in zip(*found))


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of every group: highest scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < k]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long rows; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _positives(anchors: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` nearest rows of each anchor's own label in a block."""
    index, ids, labels = Index(_matrix(rows["v"], width)), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    asked, own, wanted = _matrix(anchors["v"], width), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    most = np.sqrt((asked**2).sum(axis=1)) * index.norms[0].max()
    found = []
    for start in range(0, len(asked), TOGETHER):
        left = np.arange(start, min(start + TOGETHER, len(asked)))
        for part in (0.8, 0.5, 0.2, -np.inf):
            if not len(left):
                break
            floor = most[left] * part if part > 0 else np.full(len(left), -np.inf)
            anchor, row, score = index.above(asked[left], floor)
            fits = (wanted[left][anchor] == labels[row]) & (own[left][anchor] != ids[row])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            full = (np.bincount(anchor, minlength=len(left)) >= k) | (part < 0)
            best = _first(anchor, score, ids[row], k)
            best = best[full[anchor[best]]]
            found.append((own[left][anchor[best]], ids[row[best]], score[best]))
            left = left[~full]
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, width: int, k: int, low: int, high: int) -> pa.Table:
    """The ``k`` best rows of other labels in the window below each positive, in a block."""
    index, ids, labels = Index(_matrix(rows["v"], width)), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    asked, own, label = _matrix(anchors["v"], width), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    positives = anchors["positives"].combine_chunks()
    size, each = positives.value_lengths().to_numpy(), positives.flatten()
    positive, goal, before = each.field("id").to_numpy(), each.field("score").to_numpy(), np.cumsum(size) - size
    lowest = np.minimum.reduceat(goal, before) if len(goal) else goal
    found = []
    for start in range(0, len(asked), TOGETHER):
        left = np.arange(start, min(start + TOGETHER, len(asked)))
        for part in ((low + high) / 2, (3 * low + high) / 4, low):
            if not len(left):
                break
            anchor, row, score = index.above(asked[left], lowest[left] * part / 100 * (1 - 1e-9))
            other = label[left][anchor] != labels[row]
            anchor, row, score = anchor[other], row[other], score[other]
            # Each row against all positives of its anchor.
            times = size[left][anchor]
            pair = np.repeat(np.arange(len(anchor)), times)
            window = np.repeat(before[left][anchor] - np.cumsum(times) + times, times) + np.arange(len(pair))
            fits = (100 * score[pair] >= low * goal[window]) & (100 * score[pair] <= high * goal[window])
            pair, window = pair[fits], window[fits]
            best = _first(window, score[pair], ids[row[pair]], k)
            lacks = np.bincount(window, minlength=len(goal)) < k
            full = ~np.logical_or.reduceat(lacks, before)[left] | (part == low)
            best = best[full[anchor[pair[best]]]]
            pair, window = pair[best], window[best]
            found.append((own[left][anchor[pair]], positive[window], ids[row[pair]], goal[window], score[pair]))
            left = left[~full]
    return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table(columns, names)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The best rows of other labels whose score is ``low`` to ``high`` percent of a positive's.

    Both sides have ``vec_id, embedding, label``; a component x counts as ``floor(256 * x)``
    and a row's score is its inner product with the anchor.  Higher scores come first,
    ties by smaller ``vec_id``.  The positives of an anchor are its first ``positives`` other
    rows of the same label; for each, the first ``negatives`` rows in the window follow, or
    all, if there are fewer.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; a positive with no row in its window gives none.

    Rows without an id or a label and vectors that are null or hold a null, infinite or
    undefined component take no part.  Identical rows count once; if different rows
    share an id, all can be found, and the smallest of them is the anchor.  Shorter
    vectors count as ending in zeros.  Scores are exact up to 2**53.

    Cells of vectors and anchors are bounded in bytes, and each meeting of two cells returns
    a few rows an anchor, however many vectors are alike or share a label.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors, "hard-negatives")

    def whole(side: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda v: v.cast("double"))
        finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
        fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
        v = F.transform(x, lambda v: F.floor(v * 256).cast("double"))
        return side.where(fit).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), v.alias("v")).distinct()

    rows = stored(whole(vectors), folder, "vectors")
    chosen = whole(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
    asked = stored(chosen, folder, "anchors")
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    questions, asked_width = asked.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 1, asked_width or 1, 1)
    # At least a block for each core, if there are vectors enough.
    blocks = max(-(-total * width * 8 // CELL), min(spark.sparkContext.defaultParallelism, total // 1024), 1)
    groups = max(-(-questions * width * 8 // CELL), 1)

    def cell(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def meet(side: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        left = side.withColumn("group", cell(groups)).withColumn("block", every(blocks)).groupBy("group", "block")
        right = rows.withColumn("block", cell(blocks)).withColumn("group", every(groups)).groupBy("group", "block")
        return left.cogroup(right).applyInArrow(lambda a, b: find(a, b) if len(a) and len(b) else _table([], [c.split()[0] for c in schema.split(", ")]), schema)

    near = meet(asked, lambda a, b: _positives(a, b, width, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where((F.col("rank") <= positives) & (F.col("positive_score") >= 0))
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    hard = meet(stored(asked.join(near, "vec_id"), folder, "positives"), lambda a, b: _negatives(a, b, width, negatives, low, high), schema)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
