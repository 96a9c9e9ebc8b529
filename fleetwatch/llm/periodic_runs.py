"""Find passages that repeat themselves at once, over and over, and reduce each to its first copy.

A run is a stretch of words in which every word equals the one ``period`` words
later.  Generated loops, menus and copied tables leave such runs in a corpus.
Every period is tried on a grid of its own multiples: a run of four copies covers
three equal neighbours of that grid, wherever it starts.  How far such a candidate
really extends is read off a grammar of the text, without a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import identified
from fleetwatch.llm.tokens import chunks

COPIES, WORDS = 4, 6  # a run has at least this many copies and words
TEXT = 4 << 20  # bytes of text worked on at a time
RUN = "struct<start: bigint, length: bigint, period: bigint>"


class Grammar:
    """A run-length grammar of a sequence by recompression (Jez, "Recompression", 2016).

    Levels alternate: one gives each block of equal letters a name, the next each
    pair of a left and a right letter, sides being drawn for each letter.  Names
    depend on what they stand for only, so equal stretches get equal names but for a
    few letters at their ends.  Lengths shrink geometrically from level to level.
    """

    def __init__(self, letters: np.ndarray):
        self.letters, self.up, self.first, self.last, self.blocks = [letters], [], [], [], []
        sides, block = np.random.default_rng(0), True
        while len(letters) > 1:
            names = int(letters.max()) + 1
            if block:
                opens = letters[1:] != letters[:-1]
            else:
                left = sides.random(names) < 0.5
                opens = ~(left[letters[:-1]] & ~left[letters[1:]])
            if not opens.all():
                opens = np.concatenate([[True], opens])
                first = np.flatnonzero(opens)
                last = np.append(first[1:], len(letters)) - 1
                rest = last - first if block else np.where(last > first, letters[last] + 1, 0)
                known, letters = np.unique(letters[first] * (int(rest.max()) + 1) + rest, return_inverse=True)
                for column, values in zip((self.letters, self.up, self.first, self.last, self.blocks), (letters, np.cumsum(opens) - 1, first, last, block)):
                    column.append(values)
                if len(known) == len(letters):  # nothing is repeated any more
                    break
            elif not block and names == len(letters):
                break
            block = not block

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from positions ``a`` and ``b`` on, to the right (``step`` 1) or left (-1).

        The sequence must hold different letters at the ends of what is compared.
        """
        near, far = (self.first, self.last) if step > 0 else (self.last, self.first)
        origin, a, b = a, a.copy(), b.copy()
        top = np.zeros(len(a), np.int64)
        climbing = np.arange(len(a))
        for level, up in enumerate(self.up):
            x, y, letters = a[climbing], b[climbing], self.letters[level]
            same = letters[x] == letters[y]
            climbing, x, y = climbing[same], x[same], y[same]
            inside = (near[level][up[x]] != x) | (near[level][up[y]] != y)
            if self.blocks[level]:
                # Inside a block: its rest agrees as far as the shorter one goes.
                rests = np.abs(far[level][up[x]] - x) + 1, np.abs(far[level][up[y]] - y) + 1
                jump, ends = np.where(inside, np.minimum(*rests), 0), inside & (rests[0] != rests[1])
            else:
                jump, ends = inside.astype(np.int64), np.zeros(len(x), bool)
            x, y = x + step * jump, y + step * jump
            a[climbing], b[climbing] = x, y
            climbing = climbing[~ends]
            # One side may have reached its last letter: the sequence's end differs from all others.
            a[climbing], b[climbing] = up[a[climbing]], up[b[climbing]]
            top[climbing] = level + 1
        for level in range(len(self.up) - 1, -1, -1):
            falling = np.flatnonzero(top > level)
            x, y = a[falling], b[falling]
            letters = self.letters[level]
            sizes = np.minimum(self.last[level][x] - self.first[level][x], self.last[level][y] - self.first[level][y]) + 1
            x, y = near[level][x], near[level][y]
            jump = np.where(letters[x] == letters[y], sizes if self.blocks[level] else 1, 0)
            a[falling], b[falling] = x + step * jump, y + step * jump
        return np.abs(a - origin)


def _candidates(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``period, first, last``: where three neighbours of a period's grid equal their successors.

    Documents are ordered by falling size, so that a period is tried on those only that
    are long enough.
    """
    ends = np.cumsum(sizes + 1)
    found = []
    for period in range(1, int(sizes[0]) // COPIES + 1):
        grid = words[: ends[np.searchsorted(-sizes, -COPIES * period, side="right") - 1] : period]
        equal = grid[1:] == grid[:-1]
        hits = np.flatnonzero(equal[2:] & equal[1:-1] & equal[:-2])
        for between in (period // 2, period + period // 3, 1):  # inside a run these are equal too
            if len(hits):
                hits = hits[words[hits * period + between] == words[(hits + 1) * period + between]]
        if len(hits):
            breaks = np.flatnonzero(np.diff(hits) > 1)
            first, last = hits[np.concatenate([[0], breaks + 1])], hits[np.append(breaks, len(hits) - 1)]
            found.append(np.stack([np.full(len(first), period), first * period, last * period]))
    return np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)


def runs_of(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Columns ``start, length, period`` of all runs of the documents laid end to end in ``words``.

    Documents have falling ``sizes`` and are each followed by a letter that occurs
    nowhere else.  Starts count from the beginning of ``words``.
    """
    period, at, last = _candidates(words, sizes)
    if not len(at):
        return np.zeros((3, 0), np.int64)
    # The grammar covers the documents with candidates only, behind a letter of its own.
    ends = np.cumsum(sizes + 1)
    change = np.zeros(len(sizes) + 1, np.int64)
    np.add.at(change, np.searchsorted(ends, at, side="right"), 1)
    np.add.at(change, np.searchsorted(ends, last + 3 * period, side="right") + 1, -1)
    chosen = np.repeat(np.cumsum(change[:-1]) > 0, sizes + 1)
    place, origin = np.cumsum(chosen), np.concatenate([[-1], np.flatnonzero(chosen)])
    grammar = Grammar(np.unique(np.concatenate([[-1], words[chosen]]), return_inverse=True)[1])
    found, most = [], 1
    while len(at):
        # Twice as many places of each stretch as before, so that few steps pass over chance hits.
        count = np.minimum(most, (last - at) // period + 1)
        ends_at = np.cumsum(count)
        step = np.repeat(period, count)
        here = np.repeat(at, count) + (np.arange(ends_at[-1]) - np.repeat(ends_at - count, count)) * step
        a = place[here]
        right, left = grammar.common(a, a + step, 1), grammar.common(a, a + step, -1)
        # Both counts hold the word at the candidate itself.
        length = right + left - 1 + step
        fits = length >= np.maximum(WORDS, COPIES * step)
        found.append(np.stack([origin[a - left + 1], length, step])[:, fits])
        beyond = here[ends_at - 1] + right[ends_at - 1]
        at = -(-beyond // period) * period  # the first place of the grid beyond these
        more = at <= last
        period, at, last, most = period[more], at[more], last[more], most * 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Multiples of a run's period give the same stretch again.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.lexsort((period[new], start[new]))
    return np.stack([start[new][order], length[new][order], period[new][order]])


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats, joined by single spaces."""
    lists = pc.ascii_split_whitespace(texts)
    words, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[offsets]
    words, sizes = words.filter(real), np.diff(before)
    order = np.argsort(-sizes, kind="stable")
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # Lay the documents end to end by falling size, each closed by a letter of its own.
    starts = np.concatenate([[0], np.cumsum(sizes[order] + 1)])
    shift = np.empty(len(sizes), np.int64)
    shift[order] = starts[:-1] - before[:-1][order]
    laid = np.empty(starts[-1], np.int64)
    laid[np.arange(len(codes)) + np.repeat(shift, sizes)] = codes
    laid[starts[1:] - 1] = len(codes) + np.arange(len(sizes))
    start, length, period = runs_of(laid, sizes[order]) if len(codes) else np.zeros((3, 0), np.int64)

    owner = order[np.searchsorted(starts, start, side="right") - 1] if len(start) else start
    start = start - shift[owner]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    keep = np.cumsum(change[:-1]) == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[before]
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(keep))), " ")

    by_document = np.argsort(owner, kind="stable")
    start, length, period, owner = (v[by_document] for v in (start, length, period, owner))
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
    columns = [pa.array(v, pa.int64()) for v in (start - before[:-1][owner], length, period)]
    runs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), text


def collapse(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` of every document, its repeats at once removed.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest ``period``
    of all maximal runs of at least four copies and six words, by start and period.
    Of each run the first copy stays; words are joined by one space.  A null text is
    an empty one and has no runs.  Rows are handled one by one, so a repeated id gives
    as many rows.  Documents never leave their task, and about 4 MB of text are
    worked on at a time, or one document if it is longer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=TEXT):
            runs, text = _collapse(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], runs, text], ["doc_id", "runs", "text"])

    rows = identified(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, text string")


def summary(collapsed: DataFrame) -> DataFrame:
    """One line for each collapsed document: its longest run, and digests by which two corpora can be compared.

    The longest run is the first of those with the greatest length; ``exponent_milli``
    is how often its period fits into it, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
