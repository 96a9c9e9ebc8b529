"""Pack documents into training sequences along a space-filling curve."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import identified, run_folder, stored
from fleetwatch.llm.tokens import chunks, encode_documents, encoder

DIMENSIONS, BITS = 4, 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (a row of integers below ``2 ** bits``) along the Hilbert curve.

    Skilling's transform ("Programming the Hilbert curve", 2004), for all points at once.
    """
    x = [np.asarray(c, np.int64).copy() for c in points.T]
    last = len(x) - 1
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for c in x:
            high = (c >> b & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ c) & low)
            x[0] ^= np.where(high, low, swap)
            c ^= swap
    for i in range(1, last + 1):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[last] >> b & 1, (1 << b) - 1, 0)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | ((c ^ flip) >> b & 1)
    return key


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents, laid end to end in the order of their contents, into sequences.

    A document is a vector of hashed token counts, projected to four numbers that the
    spread of the whole corpus scales.  Documents are sorted by their place on the
    Hilbert curve through that space, so neighbours in a sequence resemble each other.
    Every sequence is full but the last one.

    Returns one row per piece: ``doc_id, start`` (the document's ids before it),
    ``length, ids_crc32`` (of its little-endian unsigned 32-bit ids), ``doc_tokens``
    (with the closing ``end_id``), ``sequence_id`` and ``offset`` there.  An empty text
    is a document of one id.  Repeated rows are packed as often as they occur.
    """
    folder = run_folder(docs, "packing")
    dims = [f"p{i}" for i in range(DIMENSIONS)]
    width = encoder(tokenizer).dtype

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(7).standard_normal((encoder(tokenizer).tokenizer.get_vocab_size(), DIMENSIONS)).astype(np.float32)
        for batch in chunks(batches):
            ids, starts = encode_documents(batch, tokenizer, end_id)
            parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
            sums = np.array([directions[part].sum(axis=0) / len(part) for part in parts], np.float64)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n": pa.array(np.diff(starts), pa.int64()), "ids": pa.array([p.tobytes() for p in parts], pa.binary())}
                | {name: pa.array(sums[:, i]) for i, name in enumerate(dims)}
            )

    encoded = stored(identified(docs).mapInArrow(project, f"doc_id bigint, n bigint, ids binary, {', '.join(f'{d} double' for d in dims)}"), folder, "encoded")
    spread = encoded.agg(*(f(d) for d in dims for f in (F.avg, F.stddev_pop))).first()
    center, scale = np.array([v or 0.0 for v in spread[::2]]), np.array([v or 1.0 for v in spread[1::2]])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (np.column_stack([batch[d].to_numpy() for d in dims]) - center) / scale  # four spreads to either side
            cells = np.clip((at + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n"], batch["ids"], pa.array(hilbert_keys(cells), pa.int64())], ["doc_id", "n", "ids", "curve"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch["n"].to_numpy()
            ends = before + np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n"], batch["ids"], pa.array(np.full(len(n), part), pa.int32()), pa.array(ends - n, pa.int64())], ["doc_id", "n", "ids", "part", "inside"]
            )
            before = int(ends[-1]) if len(n) else before

    curve = encoded.mapInArrow(keyed, "doc_id bigint, n bigint, ids binary, curve bigint").repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    ordered = stored(curve.mapInArrow(follow, "doc_id bigint, n bigint, ids binary, part int, inside bigint"), folder, "ordered")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    bases = ordered.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, at, packed in zip(batch["doc_id"].to_pylist(), batch["at"].to_pylist(), batch["ids"].to_pylist()):
                ids = np.frombuffer(packed, width).astype("<u4")
                cuts = [0, *range(length - at % length, len(ids), length), len(ids)]
                rows += [(doc_id, a, b - a, zlib.crc32(ids[a:b]), len(ids), (at + a) // length, (at + a) % length) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(PIECE), PIECE)

    placed = ordered.join(bases, "part").select("doc_id", "ids", (F.col("base") + F.col("inside")).alias("at"))
    return placed.mapInArrow(cut, ", ".join(f"{name} bigint" for name in PIECE))


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
