"""Remove passages that other documents already have."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import clustered, identified, run_folder, stored
from fleetwatch.llm.tokens import chunks

# Characters from which a repeated run of lines counts as a passage.  Shorter ones, such
# as a heading or closing brackets, recur in texts that have nothing else in common.
PASSAGE = 50


# Rolling hashes over this many lines set the borders of chunks; one line in ``EVERY`` ends a chunk.
WINDOW = 2
EVERY = 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _borders(lines: list[str]) -> list[int]:
    """Where the chunks of a text end, as numbers of lines, the last one included.

    A border depends on the ``WINDOW`` lines before it alone, so lines put in or taken
    out elsewhere don't shift it.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    rolling = hashes.copy()
    for _ in range(1, WINDOW):
        rolling[1:] = rolling[:-1] * FACTOR + hashes[1:]
    ends = np.flatnonzero((rolling >> np.uint64(32)) % np.uint64(EVERY) == 0) + 1
    return sorted({*ends.tolist(), len(lines)})


def _pieces(text: str) -> tuple[list[str], list[tuple[int, int]], list[int | None]]:
    """The lines of a text that aren't blank, its pieces as (start, end) in order, and the chunk each piece lies in.

    Pieces are the chunks between borders, and the shortest passage from each line on
    and up to each line.  A chunk is found wherever it recurs.  The short passages cover
    what a repeated passage has beyond its whole chunks, and passages without a whole chunk:
    together they cover every line of a passage, and none reaches beyond it.  The last
    list holds the place of the chunk around a short passage, -1 if there is none, and
    None for chunks themselves.
    """
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    if not lines:
        return [], [], []
    total = np.cumsum([0, *(len(line.strip()) for line in lines)])
    ends = np.searchsorted(total, total[:-1] + PASSAGE).tolist()
    starts = (np.searchsorted(total, total[1:] - PASSAGE, side="right") - 1).tolist()
    runs = {(a, b) for a, b in enumerate(ends) if b <= len(lines)} | {(a, b) for b, a in enumerate(starts, 1) if a >= 0}
    borders = _borders(lines)
    chunk_of = {a: (a, b) for a, b in zip([0, *borders], borders) if total[b] - total[a] >= PASSAGE}
    pieces = sorted(runs | set(chunk_of.values()))
    place = {piece: k for k, piece in enumerate(pieces)}
    inside: list[int | None] = []
    for a, b in pieces:
        around = chunk_of.get(([0, *borders])[bisect_right(borders, a)])
        inside.append(None if (a, b) == around else place[around] if around and b <= around[1] else -1)
    return lines, pieces, inside


def _without(text: str, gone: list[int]) -> tuple[str, int]:
    """A text without the pieces numbered in ``gone``, and how many lines that takes away."""
    pieces, dropped = _pieces(text)[1], set()
    for piece in gone:
        dropped.update(range(*pieces[piece]))
    lines, left, place = text.split("\n"), [], -1
    for line in lines:
        place += bool(line) and not line.isspace()
        if place not in dropped:
            left.append(line)
    return "\n".join(left), len(lines) - len(left)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Keep each passage only where it occurs first, by ``doc_id`` and place.

    A passage is a run of one or more whole lines with at least ``PASSAGE`` characters,
    not counting white space around lines.  Lines end at a line feed.  Every line that is
    part of a passage found further ahead goes, if the bytes are equal and not just their
    hash; so the first occurrence of any line stays.  Blank lines aren't compared and
    share the fate of the line before them.  Returns ``doc_id, text`` (what is left,
    perhaps nothing), ``lines`` (before) and ``removed_lines``.  Repeated rows of a
    document are treated alike; rows that share an id but not the text are compared
    like documents of different ids.

    Texts are cut into chunks of lines whose borders depend on the lines alone.  Of chunks
    that recur, all but the first go whole; short passages are compared only where they
    aren't inside such a chunk.  (A chunk that has the hash, but not the bytes, of an earlier
    piece stays whole.)

    Only hashes are compared across the whole corpus; contents travel for pieces whose
    hash repeats.  A piece that very many documents share is combined before the
    shuffle, and adaptive execution splits its join.  Texts are shuffled once, into
    buckets that both later joins read as they lie.
    """
    folder = run_folder(docs, "line-dedup")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for doc_id, version, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text"))):
                lines, pieces, inside = _pieces(text)
                rows += [
                    (doc_id, version, place, chunk, xxhash.xxh3_64_intdigest("\n".join(lines[a:b])) - (1 << 63))
                    for place, ((a, b), chunk) in enumerate(zip(pieces, inside))
                ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "version", "place", "inside", "hash"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=2 << 20):
            rows = []
            for doc_id, version, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text", "places"))):
                lines, pieces, _ = _pieces(text)
                rows += [(doc_id, version, place, "\n".join(lines[slice(*pieces[place])])) for place in places]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "version", "place", "content"])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for doc_id, text, gone in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["gone"].to_pylist()):
                left, removed = _without(text, gone) if gone else (text, 0)
                rows.append((doc_id, left, text.count("\n") + 1, removed))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["doc_id", "text", "lines", "removed_lines"])

    # Rows that share an id but not the text are documents of their own.
    docs, key = identified(docs).withColumn("version", F.xxhash64("text")), ["doc_id", "version"]
    docs = clustered(docs, key, F.octet_length("text"), folder, "texts")
    at = F.struct(*key, "place")
    pieces = stored(docs.mapInArrow(digest, "doc_id bigint, version bigint, place bigint, inside bigint, hash bigint"), folder, "pieces")
    repeated = stored(pieces.groupBy("hash").agg(F.count("*").alias("n"), F.min(at).alias("first")).where("n > 1").drop("n"), folder, "repeated")
    again = stored(pieces.join(repeated, "hash").select(*key, "place", "inside", (at != F.col("first")).alias("later")), folder, "again")
    whole = again.where("inside IS NULL AND later").select(*key, F.col("place").alias("inside"))
    places = stored(again.join(whole, [*key, "inside"], "left_anti").groupBy(*key).agg(F.collect_set("place").alias("places")), folder, "places")

    found = docs.join(places.hint("shuffle_hash"), key).mapInArrow(contents, "doc_id bigint, version bigint, place bigint, content string")
    found = stored(found, folder, "contents").withColumn("hash", F.xxhash64("content")).withColumn("at", at)
    firsts = stored(found.groupBy("hash").agg(F.min("at").alias("first"), F.min_by("content", "at").alias("kept")), folder, "firsts")
    gone = found.join(firsts, "hash").where((F.col("content") == F.col("kept")) & (F.col("at") != F.col("first")))
    gone = stored(gone.groupBy(*key).agg(F.collect_set("place").alias("gone")), folder, "gone")
    return docs.join(gone.hint("shuffle_hash"), key, "left").mapInArrow(rebuild, "doc_id bigint, text string, lines bigint, removed_lines bigint")
