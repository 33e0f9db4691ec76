"""A toxicity classifier: a sentence-level support vector machine (SVM) with a gap-weighted subsequence kernel.

Two words are similar if they share ordered pairs of characters, with each pair's weight decaying as the gap
between its characters grows (Lodhi et al., 2002). A toxic word with inserted or deleted characters therefore stays
close to the original. The sentence kernel is the sum of the word kernels, and uses a Nystroem approximation with a
few hundred landmark words (Williams and Seeger, 2001). A sentence's margin is then a sum of per-word scores, which
are computed once for each distinct word.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jotflow.llm.arrays import (
    TokenizedTexts,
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
from jotflow.llm.tasks import Columns, map_partitions, split_text_batches

# Longer words and sentences are split into consecutive chunks rather than truncated, so no text is lost.
_MAX_WORD_LETTERS = 32
_MAX_SENTENCE_WORDS = 40

_SPELT_OUT = r"\b(?:[a-z] ){3,}[a-z]\b"
_WORD_BATCH_SIZE = 512
_MAX_CACHE_ENTRIES = 1 << 20
_CLUSTER_THRESHOLDS = [0.2, 0.27, 0.35, 0.5]
_LOW_SIMILARITY = 0.05
_MINING_PASSES = 2
_SENTENCES_PER_PASS = 4000


class SubsequenceKernel:
    """A normalized length-2 subsequence kernel between words and fixed landmarks, raised to ``power``.

    Word boundary markers count as characters. The power keeps weak similarities from adding up to a false match.
    """

    def __init__(self, landmarks: list[str], decay: float = 0.6, power: int = 4):
        self.landmarks = landmarks
        self.decay = decay
        self.power = power
        # Characters and pairs that appear in no landmark map to column 0, which is ignored.
        alphabet = sorted({ord(char) for word in landmarks for char in f"^{word}$"})
        self._letters = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._columns = np.zeros((len(alphabet) + 1,) * 2, np.int32)
        for _, code_points in _batch_by_length(landmarks):
            self._columns[self._pairs(code_points)] = 1
        self._width = self._columns.sum() + 1
        self._columns[self._columns > 0] = np.arange(1, self._width)
        self._features = np.zeros((self._width, len(landmarks)), np.float32)
        for rows, code_points in _batch_by_length(landmarks):
            self._features[:, rows] = self._embed(code_points).T

    def matrix(self, words: list[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for rows, block in self.blocks(words):
            values[rows] += block
        return values

    def times(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ weights`` without materializing the matrix."""
        values = np.zeros(len(words))
        for rows, block in self.blocks(words):
            values[rows] += block @ weights.astype(np.float32)
        return values

    def blocks(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (word indices, partial kernel rows). A long word's row is the sum over its chunks."""
        for rows, code_points in _batch_by_length(words):
            cosines = self._embed(code_points) @ self._features
            block = cosines.copy()
            for _ in range(self.power - 1):
                block *= cosines
            run_starts = np.flatnonzero(mark_run_starts(rows))
            yield (
                (rows, block)
                if len(run_starts) == len(rows)
                else (rows[run_starts], np.add.reduceat(block, run_starts))
            )

    def _pairs(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        char_ids = self._letters[np.minimum(code_points, len(self._letters) - 1)]
        left_indices, right_indices = np.triu_indices(code_points.shape[1], 1)
        return char_ids[:, left_indices], char_ids[:, right_indices]

    def _embed(self, code_points: np.ndarray) -> np.ndarray:
        """Embed equal-length words as weights of the landmarks' character pairs, normalized over all pairs."""
        n_words, length = code_points.shape
        gaps = np.arange(length) - np.arange(length)[:, None] - 1
        weights = np.triu(self.decay**gaps, 1).astype(np.float32)
        char_matches = (code_points[:, :, None] == code_points[:, None, :]).astype(
            np.float32
        )
        norms = np.sqrt(
            np.einsum("nij,nij->n", weights @ char_matches @ weights.T, char_matches)
        )
        flat_indices = (
            self._columns[self._pairs(code_points)]
            + np.arange(n_words)[:, None] * self._width
        )
        features = np.zeros(n_words * self._width, np.float32)
        np.add.at(
            features,
            flat_indices.ravel(),
            (weights[gaps >= 0] / norms[:, None]).ravel(),
        )
        return features.reshape(n_words, -1)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM's landmark weights and bias, with a logistic calibration from margins to document scores."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 16 << 20,
        n_landmarks: int = 384,
        cost: float = 1.0,
    ) -> "ToxicityModel":
        """Train on ``learning.sample_labelled_texts``, capped by ``max_rows`` and ``max_bytes``. ``label`` 1 is toxic.

        A labelled text may contain one or more sentences. All sentences in a clean text are negatives. In a toxic
        text, the positives are initially the sentences with a toxic word, then those with a positive margin, as in
        multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002). Each pass mines hard negatives and
        adds obfuscated copies of some positives. If no word predicts the labels, all texts with words score the same.
        """
        texts, is_toxic = sample_labelled_texts(docs, labels, max_rows, max_bytes)
        sentences = _Sentences(texts)
        rng = np.random.default_rng(0)
        words = sentences.vocabulary
        toxic_word_ids = _select_toxic_words(sentences, is_toxic, n_landmarks // 2)
        clean_word_ids = _find_hard_negatives(
            sentences, is_toxic, toxic_word_ids, n_landmarks // 2
        )
        kernel = SubsequenceKernel(
            [words[word_id] for word_id in (*toxic_word_ids, *clean_word_ids)]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.matrix(kernel.landmarks).astype(float)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
            eigenvalues[eigenvalues > 1e-5]
        )

        in_toxic_doc = is_toxic[sentences.owners]
        shuffled = rng.permutation(len(in_toxic_doc))
        negative_pool = shuffled[~in_toxic_doc[shuffled]]
        negatives = np.zeros(0, np.int64)
        margins = (
            sentences.sums(np.bincount(toxic_word_ids, minlength=len(words))) - 0.5
        )
        margins += sentences.sums(np.bincount(clean_word_ids, minlength=len(words))) / (
            2 * _MAX_SENTENCE_WORDS
        )
        for _ in range(_MINING_PASSES):
            positives = shuffled[(in_toxic_doc & (margins > 0))[shuffled]][
                :_SENTENCES_PER_PASS
            ]
            negatives = np.union1d(
                negatives,
                negative_pool[
                    np.argsort(-margins[negative_pool], kind="stable")[
                        :_SENTENCES_PER_PASS
                    ]
                ],
            )
            examples = [
                (positives, words),
                (positives[::4], _obfuscate_toxic_words(words, toxic_word_ids, rng)),
                (negatives, words),
            ]
            features = np.concatenate(
                [
                    sentences.embed(sentence_ids, vocabulary, kernel)
                    for sentence_ids, vocabulary in examples
                ]
            )
            targets = np.concatenate(
                [in_toxic_doc[sentence_ids] for sentence_ids, _ in examples]
            )
            coefficients, bias = _fit_linear_svm(features @ whitening, targets, cost)
            weights = whitening @ coefficients
            margins = sentences.sums(kernel.times(words, weights)) + bias
        return cls(
            kernel, weights, bias, _fit_logistic(sentences.summaries(margins), is_toxic)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` from 0 (clean) to 1 (toxic), and ``n_toxic_sentences`` for each row.

        The score increases with the maximum sentence margin and the density of toxic sentences. Case and
        punctuation within words are ignored, and space-separated letters are joined. Null texts and texts
        without words score 0, and long texts are scored in full. Rows are processed independently, so null
        and duplicate IDs pass through, and empty input produces empty output.
        """
        return map_partitions(
            select_texts(docs),
            self._score,
            "doc_id bigint, score double, n_toxic_sentences bigint",
        )

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        score_cache: dict[str, float] = {}
        for batch in split_text_batches(batches, 4 << 20):
            sentences = _Sentences(batch["text"])
            if len(score_cache) > _MAX_CACHE_ENTRIES:
                score_cache.clear()
            uncached_words = [
                word for word in sentences.vocabulary if word not in score_cache
            ]
            score_cache.update(
                zip(
                    uncached_words,
                    self.kernel.times(uncached_words, self.weights).tolist(),
                )
            )
            margins = (
                sentences.sums(
                    np.fromiter(map(score_cache.get, sentences.vocabulary), float)
                )
                + self.bias
            )
            scores = sigmoid(sentences.summaries(margins) @ self.calibration) * (
                sentences.n_words > 0
            )
            yield {
                "doc_id": batch["doc_id"],
                "score": scores.round(4),
                "n_toxic_sentences": np.bincount(
                    sentences.owners[margins > 0], minlength=len(batch)
                ),
            }


class _Sentences:
    """A batch of texts split into sentences, each stored as a set of lowercase alphanumeric words.

    Attributes:
        vocabulary: The distinct words.
        ids, offsets: Each sentence's words, as indices into the vocabulary.
        owners: The index of the text that each sentence belongs to.
        n_words: The word count of each text.
    """

    def __init__(self, texts: pa.Array):
        lines, line_counts = split_lines(_join_spelt_out(pc.utf8_lower(texts)))
        tokens = TokenizedTexts(lines)
        normalized = pc.replace_substring_regex(
            tokens.vocabulary, r"[^\pL\pN]+", ""
        ).dictionary_encode()
        ends_sentence = pc.is_in(
            pc.utf8_slice_codeunits(tokens.vocabulary, -1), pa.array(list(".!?"))
        )
        is_start = mark_run_starts(tokens.owners)
        is_start[1:] |= ends_sentence.to_numpy(zero_copy_only=False)[tokens.ids[:-1]]
        is_start = (
            concat_ranges(0, np.diff(np.flatnonzero(is_start), append=len(is_start)))
            % _MAX_SENTENCE_WORDS
            == 0
        )
        sentence_ids, self.ids = sorted_unique_pairs(
            np.cumsum(is_start) - 1, normalized.indices.to_numpy()[tokens.ids]
        )
        self.vocabulary = normalized.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.offsets = sizes_to_offsets(np.bincount(sentence_ids))
        self.owners = sizes_to_row_indices(line_counts)[tokens.owners[is_start]]
        self.n_words = row_sums(tokens.sizes, sizes_to_offsets(line_counts))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values[self.ids], self.offsets, float)

    @cached_property
    def is_whole(self) -> np.ndarray:
        """Mask of the non-empty vocabulary words that fit in one chunk and are therefore eligible as landmarks."""
        return np.array(
            [0 < len(word) <= _MAX_WORD_LETTERS for word in self.vocabulary], bool
        )

    def holdings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word ID) pairs."""
        return sorted_unique_pairs(
            np.repeat(self.owners, np.diff(self.offsets)), self.ids
        )

    def summaries(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's calibration features: an intercept, tanh(maximum margin) and tanh(density).

        Density is the square root of the total positive margin per 40 words.
        """
        max_margins = np.full(len(self.n_words), -np.inf)
        np.maximum.at(max_margins, self.owners, margins)
        positive_sums = np.bincount(
            self.owners, np.maximum(margins, 0), len(self.n_words)
        )
        density = np.sqrt(
            positive_sums * _MAX_SENTENCE_WORDS / np.maximum(self.n_words, 1)
        )
        return np.column_stack(
            [np.ones(len(max_margins)), np.tanh(max_margins), np.tanh(density)]
        )

    def embed(
        self, sentence_ids: np.ndarray, vocabulary: list[str], kernel: SubsequenceKernel
    ) -> np.ndarray:
        """Compute the kernel between the given sentences and the landmarks, using the spellings in ``vocabulary``."""
        blocks = []
        for batch_ids in np.array_split(sentence_ids, len(sentence_ids) // 1024 + 1):
            sizes = np.diff(self.offsets)[batch_ids]
            word_ids, inverse = np.unique(
                self.ids[concat_ranges(self.offsets[batch_ids], sizes)],
                return_inverse=True,
            )
            word_features = kernel.matrix([vocabulary[word_id] for word_id in word_ids])
            blocks.append(
                row_sums(word_features[inverse], sizes_to_offsets(sizes), np.float32)
            )
        return np.concatenate(blocks)


def _join_spelt_out(texts: pa.Array) -> pa.Array:
    has_match = pc.match_substring_regex(texts, _SPELT_OUT)
    joined = [
        re.sub(_SPELT_OUT, lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(has_match).tolist()
    ]
    return (
        pc.replace_with_mask(texts, has_match, pa.array(joined, texts.type))
        if joined
        else texts
    )


def _batch_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, code points with boundary markers) for batches of equal-length words or word chunks."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    chunk_counts = -(-lengths // _MAX_WORD_LETTERS)
    rows = sizes_to_row_indices(chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * _MAX_WORD_LETTERS
    starts = sizes_to_offsets(lengths)[rows] + chunk_offsets
    sizes = np.minimum(lengths[rows] - chunk_offsets, _MAX_WORD_LETTERS)
    for size in np.unique(sizes):
        chunk_ids = np.flatnonzero(sizes == size)
        for batch_ids in np.array_split(
            chunk_ids, len(chunk_ids) // _WORD_BATCH_SIZE + 1
        ):
            padded = np.full((len(batch_ids), size + 2), ord("$"), code_points.dtype)
            padded[:, 0], padded[:, 1:-1] = (
                ord("^"),
                code_points[starts[batch_ids, None] + np.arange(size)],
            )
            yield rows[batch_ids], padded


def _select_toxic_words(
    sentences: _Sentences, is_toxic: np.ndarray, max_words: int
) -> np.ndarray:
    """Return up to ``max_words`` IDs of words significantly associated with toxic texts, alone or as a cluster."""
    words = sentences.vocabulary
    doc_indices, word_ids = sentences.holdings()
    if len(set(is_toxic[doc_indices])) < 2:
        return np.zeros(0, np.int64)

    # Estimate a text's near-duplicate count from the document frequency of its rarest words, so duplicates count once.
    doc_freq = np.bincount(word_ids)[word_ids]
    sizes = np.bincount(doc_indices)
    duplicate_counts = doc_freq[np.lexsort((doc_freq, doc_indices))][
        (sizes_to_offsets(sizes)[:-1] + sizes // 16)[doc_indices]
    ]
    toxic_freq = np.bincount(word_ids, is_toxic[doc_indices] / duplicate_counts)
    clean_freq = np.bincount(word_ids, ~is_toxic[doc_indices])

    # Log-odds that a word indicates toxicity, defined as being ten times rarer in clean texts.
    log_odds = sentences.is_whole * (
        toxic_freq * np.log(0.9 / is_toxic[doc_indices].mean() + 0.1)
        + clean_freq * np.log(0.1)
    )
    threshold = np.log(1 + np.count_nonzero(toxic_freq + clean_freq > 1))
    is_selected = log_odds > threshold
    is_unexplained = is_toxic & (
        np.bincount(doc_indices, is_selected[word_ids], len(is_toxic)) < 2
    )
    seed_ids = _top_positive_indices(
        log_odds
        * ~is_selected
        * (0.1 + np.bincount(word_ids, is_unexplained[doc_indices])),
        2 * max_words,
    )
    for cluster in _cluster_similar_words(words, seed_ids):
        # Clip each word's contribution so that no single toxic or common word dominates its cluster.
        if (
            np.clip(log_odds[cluster], -threshold / 3, threshold / 2).sum()
            > 2 * threshold
        ):
            is_selected[cluster] = log_odds[cluster] > 0
    return _top_positive_indices(log_odds * is_selected, max_words)


def _cluster_similar_words(words: list[str], seed_ids: np.ndarray) -> list[np.ndarray]:
    """For each seed word and threshold, return the IDs of words whose similarity to the seed meets the threshold."""
    neighbours = [(np.zeros(0, np.int64),) * 3]
    for rows, block in SubsequenceKernel(
        [words[seed_id] for seed_id in seed_ids]
    ).blocks(words):
        row, column = np.nonzero(block >= min(_CLUSTER_THRESHOLDS))
        neighbours.append((rows[row], column, block[row, column]))
    word_ids, columns, similarities = map(np.concatenate, zip(*neighbours))
    return [
        word_ids[(columns == i) & (similarities >= threshold)]
        for i in range(len(seed_ids))
        for threshold in _CLUSTER_THRESHOLDS
    ]


def _find_hard_negatives(
    sentences: _Sentences,
    is_toxic: np.ndarray,
    toxic_word_ids: np.ndarray,
    max_words: int,
) -> np.ndarray:
    """Return up to ``max_words`` IDs of words that are frequent in clean texts and most similar to the toxic words."""
    words = sentences.vocabulary
    doc_indices, word_ids = sentences.holdings()
    clean_freq = (
        np.bincount(word_ids[~is_toxic[doc_indices]], minlength=len(words))
        * sentences.is_whole
    )
    clean_freq[toxic_word_ids] = 0
    candidate_ids = _top_positive_indices(clean_freq, 256 * max_words)
    similarities = np.zeros(len(candidate_ids))
    for rows, block in SubsequenceKernel([words[i] for i in toxic_word_ids]).blocks(
        [words[i] for i in candidate_ids]
    ):
        similarities[rows] = block.max(axis=1, initial=0)
    return candidate_ids[
        _top_positive_indices(
            (similarities - _LOW_SIMILARITY) * np.log1p(clean_freq[candidate_ids]),
            max_words,
        )
    ]


def _obfuscate_toxic_words(
    words: list[str], toxic_word_ids: np.ndarray, rng: np.random.Generator
) -> list[str]:
    """Return a copy of the vocabulary with an underscore inserted at a random position in each toxic word."""
    words = list(words)
    for word_id in toxic_word_ids:
        position = rng.integers(len(words[word_id]) + 1)
        words[word_id] = f"{words[word_id][:position]}_{words[word_id][position:]}"
    return words


def _top_positive_indices(scores: np.ndarray, k: int) -> np.ndarray:
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return top_indices[scores[top_indices] > 0]


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its coefficients and bias."""
    signed_features = (
        np.column_stack([features, np.ones(len(labels))])
        * np.where(labels, 1, -1)[:, None]
    ).astype(np.float32)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - signed_features @ params.astype(np.float32), 0)
        return params @ params / 2 + cost * float(slack @ slack), params - 2 * cost * (
            slack @ signed_features
        )

    params = minimize(loss, np.zeros(signed_features.shape[1]), tolerance=1e-4)
    return params[:-1], float(params[-1])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        value = (
            np.logaddexp(0, log_odds) - log_odds * labels
        ).sum() + l2_penalty / 2 * weights @ weights
        return value, (sigmoid(log_odds) - labels) @ features + l2_penalty * weights

    return minimize(loss, np.zeros(features.shape[1]))
