"""Shared classifier utilities: bounded sampling of labelled texts and an optimizer for smooth loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from jotflow.llm.arrays import mark_first_occurrences, factorize
from jotflow.llm.corpus import deduplicate_by_id, select_texts
from jotflow.llm.tasks import save

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, untruncated texts and their labels, up to ``max_rows`` and ``max_bytes``.

    Documents are sampled in order of hashed id, so the result does not depend on the partitioning.
    ``labels`` holds (doc_id, label) rows. Labels other than 0 and 1 are ignored, and a document with
    several labels gets the highest.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    candidates = deduplicate_by_id(
        save(
            select_texts(
                docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
                "label",
                "draw",
            )
        )
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for id_hash, size in sorted(
        candidates.select("draw", octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_hashes.append(id_hash)
            remaining_bytes -= size
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = candidates.join(broadcast(selected_df), "draw").toArrow().sort_by("draw")
    texts = sample["text"].combine_chunks()
    is_first = mark_first_occurrences(factorize(texts))
    return texts.filter(is_first), sample["label"].to_numpy()[is_first] == 1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimize(
    loss_fn: LossFunction,
    initial_params: np.ndarray,
    tolerance: float = 1e-6,
    history_size: int = 12,
) -> np.ndarray:
    """Minimize a convex, non-negative function with L-BFGS. ``loss_fn`` returns the loss and its gradient.

    Stops when a step reduces the loss by no more than ``tolerance`` times the loss.
    """
    params, (loss, gradient), history = (
        initial_params,
        loss_fn(initial_params),
        deque(maxlen=history_size),
    )
    while gradient.any():
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            new_loss, new_gradient = loss_fn(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        improvement = loss - new_loss
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if not improvement > tolerance * loss:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    gradient = gradient * (step @ gradient_delta / (gradient_delta @ gradient_delta))
    for step, gradient_delta in history:
        gradient = (
            gradient
            + (alphas.pop() - gradient_delta @ gradient / (step @ gradient_delta))
            * step
        )
    return gradient
