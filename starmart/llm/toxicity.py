"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

Features are the presence of words, of neighbouring pairs and of pairs with
one word between them. Every coordinate learns at its own rate, and L1 leaves
few weights, which are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.text_arrays import text_slices, words

FEATURE_BITS = 20
PAIR, SKIP = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)), (np.uint64(0x165667B19E3779F9), np.uint64(0xD6E8FEB86659FD93))


class Rates(NamedTuple):
    """FTRL-proximal settings: learning rate ``alpha`` / (``beta`` + root of squared gradients), L1 and L2."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0
    passes: int = 3


class ToxicityModel(NamedTuple):
    """Weights that aren't zero, their features, and the weight that every text has."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts, repeats included, and the text each belongs to."""
    values, numbers, bounds = words([t.lower() for t in texts])
    hashes = np.fromiter((xxh64_intdigest(v) for v in values.to_pylist()), np.uint64, len(values))[numbers]
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    features, owners = [hashes], [owner]
    for gap, (first, second) in ((1, PAIR), (2, SKIP)):
        same = owner[gap:] == owner[:-gap]
        features.append((hashes[:-gap] * first + hashes[gap:] * second)[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(owners)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, rates: Rates) -> ToxicityModel:
    """Learn from each example's distinct features in turn."""
    size = 1 << FEATURE_BITS
    pull, squares = np.zeros(size), np.zeros(size)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    bias, bias_squares = float(np.log(share / (1 - share))), 1.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        rate = (rates.beta + np.sqrt(squares[at])) / rates.alpha + rates.l2
        return np.where(np.abs(z) > rates.l1, (np.sign(z) * rates.l1 - z) / rate, 0.0)

    for _ in range(rates.passes):
        for at, label in zip(examples, labels, strict=True):
            own = weights(at)
            error = 1 / (1 + np.exp(-np.clip(own.sum() + bias, -35, 35))) - label
            grown = squares[at] + error * error
            pull[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / rates.alpha * own
            squares[at] = grown
            bias_squares += error * error
            bias -= rates.alpha * error / np.sqrt(bias_squares)
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    return ToxicityModel(kept.astype(np.int32), final[kept], bias)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, rates: Rates = Rates(),
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Fit to about ``max_documents`` labelled documents, chosen by a hash of their ids, in one task.

    Labels other than 0 and 1, and labels without a document, are left out;
    of repeated labels of a document the larger counts. Without any examples
    every text scores one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("labelled_id")).agg(F.max(label_col).alias("label"))
    spread = F.shiftrightunsigned(F.xxhash64("labelled_id"), 33) / float(1 << 31)
    chosen = known.where(spread < max_documents / max(1, known.count()))
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    examples = own.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # bounded by max_documents

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(2).to_pylist()):
                features, owner = text_features(texts)
                pairs = np.unique((owner.astype(np.int64) << FEATURE_BITS) | features)
                bounds = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(texts) + 1)).astype(np.int32)
                own = pa.ListArray.from_arrays(pa.array(bounds), pa.array((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)))
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), own], names=["id", "label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, truth = [], []
        for batch in batches:
            found += [f.values.to_numpy() for f in batch.column(1)]
            truth += batch.column(0).to_pylist()
        model = ftrl(found, np.array(truth, float), rates) if found else ToxicityModel(np.zeros(0, np.int32), np.zeros(0), 0.0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.features, np.int32(-1))), pa.array(np.append(model.weights, model.bias))], names=["feature", "weight"]
        )

    rows = examples.select(F.xxhash64("doc_id").alias("id"), F.col("label").cast("int"), "text").mapInArrow(
        featured, "id long, label int, features array<int>"
    )
    ordered = rows.repartition(1).sortWithinPartitions("id").select("label", "features")
    found = ordered.mapInArrow(learn, "feature int, weight double").toPandas()
    inner = found[found["feature"] >= 0]
    return ToxicityModel(inner["feature"].to_numpy(), inner["weight"].to_numpy(), float(found.loc[found["feature"] < 0, "weight"].sum()))


def score_texts(texts: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text; ``weights`` has one for each hashed feature."""
    features, owner = text_features(texts)
    heavy = weights[features] != 0
    pairs = np.unique((owner[heavy].astype(np.int64) << FEATURE_BITS) | features[heavy])
    sums = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(sums + bias, -35, 35)))


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every whole text.

    Null and empty texts have the score of a text without features. Each row
    is scored by its text alone, repeated or not; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most one weight for each hashed feature

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[shared.value.features] = shared.value.weights
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                score = score_texts(texts, weights, shared.value.bias)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, score double, predicted int")
