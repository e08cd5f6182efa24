"""Shared classifier training utilities: size-limited sampling by label and score calibration."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import create_small_df
from stafflake.llm.corpus import select_texts

_NEWTON_STEPS = 100


@dataclass(frozen=True)
class SampleBound:
    """Maximum row count and total text size in bytes for one label's training sample."""

    rows: int
    text_bytes: int


def sample_by_label(
    docs: DataFrame, labels: DataFrame, bounds: Mapping[int, SampleBound]
) -> dict[int, list[str]]:
    """Collect a pseudo-random sample of distinct, untruncated texts per label, within its bound.

    ``labels`` has ``doc_id`` and ``label`` columns. Null ids, null labels, labels with no matching
    document and empty texts are skipped. The sample and its order are independent of partitioning,
    and only sampled texts are shuffled.
    """
    texts = select_texts(docs).withColumn("digest", F.xxhash64("text"))
    doc_labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    doc_labels = doc_labels.join(
        texts.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    candidates = [
        row
        for label, bound in bounds.items()
        for row in doc_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .take(bound.rows)
    ]
    candidate_ids = create_small_df(docs.sparkSession, candidates, doc_labels.schema)
    candidate_sizes = texts.join(F.broadcast(candidate_ids), "doc_id").select(
        "digest", "doc_id", "label", F.octet_length("text").alias("size")
    )

    remaining_bytes = {label: bound.text_bytes for label, bound in bounds.items()}
    selected = {}
    for row in candidate_sizes.orderBy("digest", "doc_id", "label").take(
        len(candidates)
    ):
        if (
            0 < row.size <= remaining_bytes[row.label]
            and (row.digest, row.label) not in selected
        ):
            selected[row.digest, row.label] = row
            remaining_bytes[row.label] -= row.size

    selected_ids = create_small_df(
        docs.sparkSession, selected.values(), candidate_sizes.schema
    )
    selected_texts = texts.join(F.broadcast(selected_ids), ["doc_id", "digest"])
    sample = {label: [] for label in bounds}
    for _, label, text in sorted(
        selected_texts.select("digest", "label", "text").distinct().collect()
    ):
        sample[label].append(text)
    return sample


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Calibration:
    """A logistic regression that maps a text's raw features to the probability of label 1."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.05
    ) -> "Calibration":
        """Fit with Newton's method. ``ridge`` keeps weights finite on separable or single-class data."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-6
        design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
        coefficients = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ coefficients)
            hessian = (design.T * probs * (1 - probs)) @ design + ridge * np.eye(
                len(coefficients)
            )
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + ridge * coefficients
            )
            coefficients -= step / max(1.0, np.abs(step).max())
        weights = coefficients[1:] / scale
        return cls(weights, float(coefficients[0] - mean @ weights))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights).sum(axis=1) + self.intercept)
