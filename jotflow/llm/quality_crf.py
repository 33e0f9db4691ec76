"""A quality classifier: a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score is a weighted sum of its own features and those of the previous and next lines, and a
transition penalty applies where adjacent labels differ (Lafferty, McCallum and Pereira, 2001). With two labels,
each message of the forward-backward algorithm is a single log-odds value.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jotflow.llm.arrays import (
    TokenizedTexts,
    count_bytes,
    to_list_array,
    factorize,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
    mark_run_starts,
    sorted_unique_pairs,
    split_lines,
)
from jotflow.llm.corpus import select_texts
from jotflow.llm.learning import sample_labelled_texts, minimize, sigmoid
from jotflow.llm.tasks import Columns, map_texts, split_text_batches

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    b"!?",
    string.punctuation.encode().translate(None, f"{_PROSE_PUNCTUATION}!?".encode()),
)
_N_OWN_FEATURES = len(_BYTE_CLASSES) + 10


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: feature weights for a line and its two neighbours, and the label transition penalty."""

    weights: np.ndarray
    change_price: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 24 << 20,
        l2_penalty: float = 0.1,
    ) -> "QualityModel":
        """Fit the CRF by L2-regularized maximum likelihood. Lines inherit their document's ``label`` (1 is good).

        Training data comes from ``learning.sample_labelled_texts``, limited by ``max_rows`` and ``max_bytes``.
        Without labels, every score is 0.5.
        """
        texts, doc_labels = sample_labelled_texts(docs, labels, max_rows, max_bytes)
        batch_chains = [
            _Chains.of(batch["text"])
            for batch in split_text_batches([pa.record_batch({"text": texts})])
        ]
        chains = _Chains.joined(batch_chains or [_Chains.of(texts)])
        line_labels = np.repeat(doc_labels, chains.counts)

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            emissions = chains.evidence(parameters[:-1])
            marginals, expected_changes, log_partition = forward_backward(
                emissions, chains.counts, parameters[-1]
            )
            gradient = np.append(
                chains.feature_sums(marginals - line_labels), -expected_changes
            )
            loss = (
                log_partition
                - emissions @ line_labels
                + l2_penalty / 2 * parameters @ parameters
            )
            return loss, gradient + l2_penalty * parameters

        fitted = minimize(
            compute_loss_and_gradient, np.zeros(3 * _N_OWN_FEATURES + 1), tolerance=1e-5
        )
        return cls(fitted[:-1], float(fitted[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` from 0 (bad) to 1 (good), and zero-based ``bad_lines`` for each input row.

        The score is the length-weighted mean of the lines' marginal probabilities of being good. Blank lines
        are ignored, and a null, empty or blank text scores 0. Long texts are not truncated. Rows are scored
        independently, so null and duplicate ids pass through. Empty input returns an empty DataFrame.
        """
        return map_texts(
            select_texts(docs),
            self._score,
            "doc_id bigint, score double, bad_lines array<int>",
        )

    def _score(self, batch: pa.RecordBatch) -> Columns:
        chains = _Chains.of(batch["text"])
        marginals, _, _ = forward_backward(
            chains.evidence(self.weights), chains.counts, self.change_price
        )
        offsets = sizes_to_offsets(chains.counts)
        is_bad = marginals < 0.5
        scores = row_sums(marginals * chains.lengths, offsets, float) / np.maximum(
            row_sums(chains.lengths, offsets), 1
        )
        return {
            "doc_id": batch["doc_id"],
            "score": scores.round(9),
            "bad_lines": to_list_array(
                chains.line_nos[is_bad], sizes_to_offsets(is_bad)[offsets]
            ),
        }


def forward_backward(
    emissions: np.ndarray, line_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Return the per-line marginals, the expected number of label changes and the log partition function.

    ``line_counts`` holds the length of each chain. The unnormalized probability of a labelling is
    ``exp(emissions of its good lines - penalty * label changes)``. Each step is vectorized across all chains.
    """
    positions = concat_ranges(0, line_counts)
    by_position = np.argsort(positions, kind="stable")
    steps = [
        by_position[start:end]
        for start, end in pairwise(sizes_to_offsets(np.bincount(positions))[1:])
    ]

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(-penalty, log_odds) - np.logaddexp(0, log_odds - penalty)

    forward = emissions.copy()
    backward = emissions.copy()
    for lines in steps:
        forward[lines] += compute_message(forward[lines - 1])
    for lines in reversed(steps):
        backward[lines - 1] += compute_message(backward[lines])

    successors = np.flatnonzero(positions)
    left = forward[successors - 1]
    right = backward[successors]
    last_lines = np.cumsum(line_counts[line_counts > 0]) - 1
    expected_changes = sigmoid(
        np.logaddexp(left, right) - penalty - np.logaddexp(0, left + right)
    ).sum()
    log_partition = (
        np.logaddexp(0, left - penalty).sum()
        + np.logaddexp(0, forward[last_lines]).sum()
    )
    return sigmoid(forward + backward - emissions), expected_changes, log_partition


@dataclass(frozen=True)
class _Chains:
    """The non-blank lines of a batch of texts: the count per text, and each line's number, length and features."""

    counts: np.ndarray
    line_nos: np.ndarray
    lengths: np.ndarray
    follows: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Chains":
        lines, line_counts = split_lines(texts)
        lines = pc.ascii_trim_whitespace(lines)
        is_non_blank = pc.binary_length(lines).to_numpy() > 0
        lines = lines.filter(is_non_blank)
        doc_indices = sizes_to_row_indices(line_counts)[is_non_blank]
        return cls(
            counts=np.bincount(doc_indices, minlength=len(texts)),
            line_nos=concat_ranges(0, line_counts)[is_non_blank],
            lengths=pc.utf8_length(lines).to_numpy(),
            follows=~mark_run_starts(doc_indices),
            features=_extract_line_features(lines, doc_indices),
        )

    @classmethod
    def joined(cls, parts: list["_Chains"]) -> "_Chains":
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        as_current, as_previous, as_next = weights.reshape(3, -1) @ self.features.T
        return (
            as_current
            + np.roll(as_previous, 1) * self.follows
            + np.roll(as_next * self.follows, -1)
        )

    def feature_sums(self, line_weights: np.ndarray) -> np.ndarray:
        """Sum the features weighted by ``line_weights``. This is the transpose of the linear map ``evidence``."""
        context_weights = [
            line_weights,
            np.roll(line_weights * self.follows, -1),
            np.roll(line_weights, 1) * self.follows,
        ]
        return (np.array(context_weights) @ self.features).ravel()


def _extract_line_features(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Compute language-independent surface features for each line, each scaled to roughly between 0 and 1."""
    words = TokenizedTexts(lines)
    class_counts = count_bytes(words.vocabulary, *_BYTE_CLASSES)
    n_bytes = words.totals(pc.binary_length(words.vocabulary).to_numpy())
    n_distinct = np.bincount(
        sorted_unique_pairs(words.owners, words.ids)[0], minlength=len(lines)
    )
    line_codes = factorize(pa.array(doc_indices << 32 | factorize(lines)))
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list(".!?。"))
    )
    return np.column_stack(
        [
            np.ones(len(lines)),
            *(np.sqrt(words.totals(counts) / n_bytes) for counts in class_counts),
            np.sqrt(words.totals(class_counts[0] + class_counts[1] == 0) / words.sizes),
            np.sqrt(words.stutters() / words.sizes),
            words.stutters() / words.sizes,
            1 - n_distinct / words.sizes,
            np.tanh(np.log(words.sizes) / 4),
            np.tanh(np.log(n_bytes / words.sizes / 5)),
            np.tanh(np.log(n_bytes / words.sizes / 5)) ** 2,
            ends_sentence.to_numpy(zero_copy_only=False),
            np.bincount(line_codes)[line_codes] > 1,
        ]
    )
