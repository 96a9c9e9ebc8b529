"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetwatch.llm.tokens import chunks, forget

BUCKETS, ORDERS = 1 << 15, (2, 3, 4)
UNKNOWN = "und"
BLOCK = 64  # languages scored at once; with BUCKETS, this bounds a matrix to 8 MB
# Below 128 everything but letters reads as a space.
LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram that starts at each character, one row per order, and where texts start.

    Texts are lower-cased.  An n-gram that would reach beyond its text gets the
    bucket ``BUCKETS``, which weighs nothing, so neighbours in a batch don't mix.
    """
    pad = "\0" * (max(ORDERS) - 1)
    lowered = [t.lower().replace("\0", " ") for t in texts]
    starts = np.cumsum([0, *(len(t) + len(pad) for t in lowered[:-1])])
    codes = np.frombuffer((pad.join(lowered) + pad).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = codes != 0
    codes = np.where(codes < 128, LETTERS[np.minimum(codes, 127)], codes)
    length, rows = len(codes) - len(pad), []
    mixed, whole = codes[:length], inside[:length]
    for n in range(1, max(ORDERS)):
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) + codes[n : length + n]
        whole = whole & inside[n : length + n]
        if n + 1 in ORDERS:
            rows.append(np.where(whole, (mixed * np.uint32(0x9E3779B1)) >> np.uint32(17), BUCKETS))
    return np.array(rows), starts


@dataclass
class Model:
    """Languages and their log-probabilities in blocks of ``BLOCK`` languages: one row per bucket, the last one zero."""

    languages: list[str]
    blocks: list[np.ndarray]

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its probability among all languages."""
        grams, starts = _grams(texts)
        best, top, odds = np.zeros(len(texts), np.int64), np.full(len(texts), -np.inf), np.zeros(len(texts))
        starts = np.minimum(starts, max(grams.shape[1] - 1, 0))  # an empty last text has no character of its own
        for place, block in enumerate(self.blocks):
            total = np.zeros((len(texts), block.shape[1]))
            if grams.shape[1]:
                for k, weights in enumerate(block.T.copy()):
                    total[:, k] = np.add.reduceat(sum(weights[row] for row in grams), starts, dtype=np.float64)
            highest = total.max(axis=1)
            best = np.where(highest > top, place * BLOCK + total.argmax(axis=1), best)
            ahead, top = top, np.maximum(top, highest)
            odds = odds * np.exp(ahead - top) + np.exp(total - top[:, None]).sum(axis=1)
        return best, 1 / odds


def train(labelled: DataFrame, samples: int = 2000) -> Model:
    """Learn every language in ``doc_id, text, lang``; rows without a language are ignored.

    The model is fitted to about ``samples`` documents of each language, chosen by a
    hash of their id, or to all if there are fewer.  It takes 128 KB for each language.
    """
    labelled = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in sizes)
    if not languages:
        return Model([], [])
    limits = [(row["lang"], int(min(1.0, samples / row["count"]) * (1 << 20))) for row in sizes]
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, most int")
    chosen = labelled.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("most"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(lang: str, found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"lang": pa.array([lang], pa.string()), "counts": pa.array([found.astype("<i4").tobytes()], pa.binary())})

        forget()
        current, found = None, np.zeros(BUCKETS + 1, np.int64)
        for batch in chunks(batches):
            by: dict[str, list[str]] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                by.setdefault(lang, []).append(text)
            for lang, texts in by.items():
                if lang != current:
                    if current is not None:
                        yield row(current, found)
                    current, found = lang, np.zeros(BUCKETS + 1, np.int64)
                found += np.bincount(_grams(texts)[0].ravel(), minlength=BUCKETS + 1)
        if current is not None:
            yield row(current, found)

    # Few languages are dealt out in parts; of many, each is counted in one task, so that little comes back.
    part = F.pmod(F.hash("doc_id"), F.lit(-(-8 // len(languages))))
    dealt = chosen.select("text", "lang", part.alias("part")).repartition("lang", "part").sortWithinPartitions("lang")
    counts: dict[str, np.ndarray] = {}
    for row in dealt.select("text", "lang").mapInArrow(count, "lang string, counts binary").collect():
        counts[row["lang"]] = counts.get(row["lang"], 0) + np.frombuffer(row["counts"], "<i4")[:BUCKETS]

    blocks, mean = [], np.zeros((BUCKETS, 1))
    for start in range(0, len(languages), BLOCK):
        found = np.array([counts.pop(lang, np.zeros(BUCKETS)) for lang in languages[start : start + BLOCK]]) + 0.5
        weights = np.log(found / found.sum(axis=1, keepdims=True)).T
        mean += weights.sum(axis=1, keepdims=True) / len(languages)
        blocks.append(np.zeros((BUCKETS + 1, len(found)), np.float32))
        blocks[-1][:BUCKETS] = weights
    for block in blocks:
        block[:BUCKETS] -= mean  # only differences between languages count
    return Model(languages, blocks)


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (all columns of a document), ``lang_pred, score`` of every whole text.

    Nothing but the text is looked at.  A text without a letter, an empty or a null
    one is ``und`` with score 0; so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.where(F.col("doc_id").isNotNull())
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    shape = rows.select(F.struct("*").alias("row"), readable.alias("readable"))
    place = rows.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for whole in batches:
            # The row holds the text already; it isn't sent a second time.
            texts = whole["row"].field(place)
            for batch in chunks([whole.append_column("text", texts)], most=2 << 20):
                known = batch["readable"].to_numpy(zero_copy_only=False)
                languages, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
                if known.any():
                    best, scores[known] = shared.value.score(batch["text"].filter(batch["readable"]).to_pylist())
                    languages[known] = np.array(shared.value.languages, object)[best]
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(languages, pa.string()), pa.array(scores)], ["row", "lang_pred", "score"])

    return shape.mapInArrow(label, StructType([shape.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; see ``classify``."""
    return classify(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
