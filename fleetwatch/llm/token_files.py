"""Token files: every document compressed on its own with one shared dictionary.

A token file set is a folder with two Parquet tables.  ``dictionary`` has one row
(``hash``, ``content``, ``bytes_per_id``).  Each row of ``blocks`` holds neighbouring documents
in ascending ``doc_id`` order:

* ``shard, block``: place of the block; shards follow each other by ``doc_id``;
* ``dictionary``: hash of the dictionary that its frames need;
* ``first_id, last_id, ids``: its range of documents and the number of their ids;
* ``doc_ids``: the documents; ``starts``: ids in the shard before each of them;
* ``offsets``: where each document's frame begins in ``frames``, plus the end;
* ``frames``: zstandard frames, each the little-endian ids of one document.

One document is read by finding its block through the id range, which Parquet
statistics prune, and decompressing one frame.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import identified, run_folder, stored
from fleetwatch.llm.tokens import chunks, encode_documents, encoder

BLOCK_BYTES = 1 << 20
BLOCKS = "shard int, block int, dictionary string, first_id bigint, last_id bigint, ids bigint, doc_ids array<bigint>, starts array<bigint>, offsets array<bigint>, frames binary"


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, samples: int = 1000, size: int = 64 << 10) -> bytes:
    """A compression dictionary from about ``samples`` documents, 16 KB of ids from each at most.

    Only the dictionary is fitted to a sample; it changes how small the files get,
    never what they hold.
    """
    share = min(1.0, samples / max(1, docs.count()))

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids, starts = encode_documents(batch, tokenizer, end_id)
            yield pa.RecordBatch.from_pydict({"ids": [ids[a:b].tobytes()[: 16 << 10] for a, b in zip(starts[:-1], starts[1:])]})

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = sorted(row["ids"] for row in chosen.mapInArrow(serialize, "ids binary").collect())
    try:
        return zstandard.train_dictionary(size, found).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: their bytes serve as they are
        return b"".join(found)[-size:].ljust(8, b"\0")


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenize every whole text, close it with ``end_id`` and write a token file set to ``path``.

    Texts are compressed where they are read and only frames are shuffled into order.
    They are stored first, as sorting by range reads its input twice.
    Repeated rows are written as often as they occur, in any order among themselves.
    """
    docs = identified(docs)
    spark = docs.sparkSession
    content = train_dictionary(docs, tokenizer, end_id)
    digest = hashlib.sha256(content).hexdigest()
    width = encoder(tokenizer).dtype.itemsize
    spark.createDataFrame([(digest, content, width)], "hash string, content binary, bytes_per_id int").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content)).compress
        for batch in chunks(batches):
            ids, starts = encode_documents(batch, tokenizer, end_id)
            frames = [squeeze(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(starts), pa.int64()), "frame": pa.array(frames, pa.binary())})

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in chunks(batches, "frame", BLOCK_BYTES):
            counts, frames = batch["n_tokens"].to_numpy(), batch["frame"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            starts = start + np.cumsum(counts) - counts
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            row = (shard, block, digest, doc_ids[0], doc_ids[-1], int(counts.sum()), doc_ids, starts.tolist(), offsets.tolist(), b"".join(frames))
            yield pa.RecordBatch.from_arrays([pa.array([v], field.type) for v, field in zip(row, SCHEMA)], schema=SCHEMA)
            start, block = start + int(counts.sum()), block + 1

    frames = stored(docs.mapInArrow(compress, "doc_id bigint, n_tokens bigint, frame binary"), run_folder(docs, "token-files"), "frames")
    frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(lay_out, BLOCKS).write.parquet(f"{path}/blocks")


SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("dictionary", pa.string()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("frames", pa.binary()),
    ]
)


def _opened(spark: SparkSession, path: str) -> tuple[str, bytes, int]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["hash"], bytes(row["content"]), row["bytes_per_id"]


def _frames(batches: Iterator[pa.RecordBatch], digest: str, content: bytes, width: int) -> Iterator[tuple[dict, list[np.ndarray]]]:
    """Every block with the ids of its documents."""
    expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k] for name in batch.schema.names}
            if row["dictionary"].as_py() != digest:
                raise ValueError("the block was written with another dictionary")
            frames, offsets = memoryview(row["frames"].as_buffer()), row["offsets"].as_py()
            yield row, [np.frombuffer(expand(frames[a:b]), f"<u{width}") for a, b in zip(offsets[:-1], offsets[1:])]


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file set back: ``doc_id, start, n_tokens, ids_crc32`` of each document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """
    opened = _opened(spark, path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, documents in _frames(batches, *opened):
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([row["shard"].as_py()] * len(documents), pa.int32()),
                    "doc_id": row["doc_ids"].values,
                    "inside": row["starts"].values,
                    "n_tokens": pa.array(map(len, documents), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4")) for ids in documents], pa.int64()),
                }
            )

    blocks = spark.read.parquet(f"{path}/blocks")
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    bases = blocks.groupBy("shard").agg(F.sum("ids").alias("ids")).select("shard", F.coalesce(F.sum("ids").over(ahead), F.lit(0)).alias("base"))
    rows = blocks.drop("first_id", "last_id", "ids").mapInArrow(check, "shard int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(bases, "shard").select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def fetch(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of a few documents, reading only the blocks whose range holds one of them."""
    opened, wanted = _opened(spark, path), set(doc_ids)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, documents in _frames(batches, *opened):
            found = [(i, ids.tolist()) for i, ids in zip(row["doc_ids"].as_py(), documents) if i in wanted]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([i for i, _ in found], pa.int64()), "ids": pa.array([x for _, x in found], pa.list_(pa.int64()))})

    held = F.lit(False)
    for i in wanted:
        held |= F.lit(i).between(F.col("first_id"), F.col("last_id"))
    return spark.read.parquet(f"{path}/blocks").where(held).mapInArrow(pick, "doc_id bigint, ids array<bigint>")
