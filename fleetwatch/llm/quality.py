"""Quality scores learned from trusted good documents and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import identified
from fleetwatch.llm.tokens import chunks

# Classes of UTF-8 bytes: other signs, lower case, upper case, digit, blank, line end, full stop or comma, beyond ASCII.
CLASS = np.array(
    [
        7 if b > 127 else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 5 if b in b"\n\r" else 4 if chr(b).isspace() else 6 if b in b".,;" else 0
        for b in range(256)
    ],
    np.int64,
)
FEATURES = 64 + 4


def features(texts: list[str]) -> np.ndarray:
    """One row per whole text: which kinds of characters follow each other, repetition and length."""
    data = [t.encode("utf-8", "replace") for t in texts]
    out = np.zeros((len(texts), FEATURES), np.float64)
    for k, (text, raw) in enumerate(zip(texts, data)):
        kinds = CLASS[np.frombuffer(raw, np.uint8)]
        if len(kinds) > 1:
            out[k, :64] = np.sqrt(np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64) / (len(kinds) - 1))
        words = text.split()
        n = max(1, len(words))
        out[k, 64:] = sum(map(eq, words, words[1:])) / n, len(set(words)) / n, np.log1p(len(words)) / 10, len(raw) / n / 50
    return np.minimum(out, 4.0)


@dataclass
class Model:
    """A network with one small hidden layer over scaled features."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.forward((rows - self.center) / self.scale)[1]))

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.tanh(x @ w1 + b1)
        return hidden, np.clip(hidden @ w2 + b2, -30, 30)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, hidden: int = 16) -> Model:
    """Minimise the non-negative risk of positive-unlabelled learning (Kiryo et al., 2017) by Adam.

    The risk is ``prior * loss(positive, 1) + max(0, loss(unlabelled, 0) - prior *
    loss(positive, 0))`` with the logistic loss.  When the second part falls below
    zero, the model fits single documents, and the step undoes that part.
    """
    rng = np.random.default_rng(11)
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02
    layers = [rng.normal(0, 0.15, (FEATURES, hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(())]
    model = Model(center, scale, layers)
    positive, unlabelled = (positive - center) / scale, (unlabelled - center) / scale
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), 512)]
        u = unlabelled[rng.integers(0, len(unlabelled), 1024)]
        x = np.concatenate([p, u])
        h, out = model.forward(x)
        sure, good = 1 / (1 + np.exp(-out)), np.arange(len(x)) < len(p)
        negative = np.logaddexp(0, out[~good]).mean() - prior * np.logaddexp(0, out[good]).mean()
        slope = np.where(good, -prior * sure / len(p), sure / len(u))  # of the negative part
        slope = np.where(good, prior * (sure - 1) / len(p), 0) + slope if negative >= 0 else -slope
        back = np.outer(slope, layers[2]) * (1 - h * h)
        for k, g in enumerate((x.T @ back + 1e-4 * layers[0], back.sum(axis=0), h.T @ slope + 1e-4 * layers[2], slope.sum())):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            layers[k] -= 0.01 * (1 - step / steps) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, samples: int = 10_000) -> Model | None:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    Positives are documents labelled 1; the unlabelled side is any documents, their
    labels unseen.  About ``samples`` of each are used, chosen by a hash of the id.  The
    share of good documents is estimated from the labels.  Without a positive
    document there is nothing to learn, and the result is None.
    """
    docs = identified(docs)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good, rated = known.agg(F.sum("quality"), F.count("*")).first()
    total = docs.count()
    if not good or not total:
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_pydict({"x": [row.tobytes() for row in features(batch["text"].to_pylist())]})

    def sample(rows: DataFrame, count: int) -> np.ndarray:
        found = rows.where(place < int(min(1.0, samples / count) * (1 << 20))).select("text").mapInArrow(measure, "x binary").collect()
        return np.array(sorted(bytes(row["x"]) for row in found), f"V{FEATURES * 8}").view(np.float64).reshape(-1, FEATURES)

    positive = sample(docs.join(known.where("quality = 1").where(place < int(min(1.0, samples / good) * (1 << 20))), "doc_id", "left_semi"), good)
    unlabelled = sample(docs, total)
    return fit(positive, unlabelled, min(0.98, good / rated)) if len(positive) and len(unlabelled) else None


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score`` of every whole text, from 0 to 1; only the text is looked at.

    Empty and null texts are scored as texts without characters.  Without a model
    every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores = shared.value.score(features(batch["text"].to_pylist())) if shared.value else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return identified(docs).mapInArrow(rate, "doc_id bigint, score double")
