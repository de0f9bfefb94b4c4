"""Logistic regression document classifiers using text shape features and discriminative words."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    count,
    lit,
    struct,
    xxhash64,
)

from cartlake.llm.arrays import (
    sizes_to_offsets,
    flatten_to_bytes,
    chunk_batch,
    split_bytes,
    is_run_start,
    to_numpy,
    unpack,
)
from cartlake.llm.frames import store
from cartlake.llm.jaccard_join import cluster_near_duplicates
from cartlake.llm.words import hash_words

MAX_TRAINING_ROWS = 10_000

_WORD_BITS = 24
_L2_PENALTY = 0.05
_MAX_BROADCAST_IDS = 2**21
_CHUNK_BYTES = 2 * 2**20

# Byte classes whose frequencies are used as features. All other bytes, including non-ASCII ones, count as letters.
_PROSE_MARKS = ".,'\"-():;?"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    _PROSE_MARKS,
    "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
)
_CLASS_OF_BYTE = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_SHAPE_FEATURES = len(_BYTE_CLASSES) + 4


def _distinct_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.repeat(np.arange(len(counts)) << _WORD_BITS, counts) | (
        hashes >> (64 - _WORD_BITS)
    ).view(np.int64)
    keys.sort()
    keys = keys[is_run_start(keys)]
    return (keys % 2**_WORD_BITS).astype(np.int32), np.bincount(
        keys >> _WORD_BITS, minlength=len(counts)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shape features, distinct word hashes and distinct word count of each text."""
    content, bounds = flatten_to_bytes(texts)
    classes = _CLASS_OF_BYTE.take(content)
    sizes = np.diff(bounds)
    class_positions = [
        np.flatnonzero(classes == class_id)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]
    # Adding 20 to the denominator smooths the ratios, which would be extreme for very short texts.
    class_ratios = [
        np.diff(np.searchsorted(positions, bounds)) / (sizes + 20)
        for positions in class_positions
    ]
    hashes, word_counts = hash_words(content | 0x20, bounds, classes <= 2)
    words, distinct_counts = _distinct_per_text(hashes, word_counts)
    hashes, line_counts = hash_words(content, bounds, content != 0x0A)
    dup_line_ratio = (line_counts - _distinct_per_text(hashes, line_counts)[1]) / (
        line_counts + 1
    )
    dup_word_ratio = (word_counts - distinct_counts) / (word_counts + 1)
    text_stats = [
        dup_line_ratio,
        dup_word_ratio,
        np.log1p(sizes / (word_counts + 1)),
        np.log1p(word_counts) / 10,
    ]
    return (
        np.column_stack([*np.sqrt(class_ratios), *text_stats]),
        words,
        distinct_counts,
    )


def _iter_feature_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    return (
        _extract_features(chunk["text"])
        for chunk in chunk_batch(pa.record_batch({"text": texts}), "text", _CHUNK_BYTES)
    )


@dataclass(frozen=True)
class _FeatureMatrix:
    """Feature matrix with one row per text: a few dense columns, then one sparse binary column per word."""

    dense: np.ndarray
    texts: np.ndarray
    words: np.ndarray
    word_columns: int

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, word_weights = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense_weights + np.bincount(
            self.texts, word_weights[self.words], len(self.dense)
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        return np.append(
            row_weights @ self.dense,
            np.bincount(self.words, row_weights[self.texts], self.word_columns),
        )


@dataclass(frozen=True)
class Classifier:
    """Linear model whose score for a text is the log odds of the label minus the prior log odds."""

    words: np.ndarray
    speaks_for: np.ndarray
    """Whether each word is more common in the positive class than in the negative class."""
    weights: np.ndarray
    prior: float
    """The fraction of training rows in the positive class."""

    def inputs(
        self, shapes: np.ndarray, words: np.ndarray, word_counts: np.ndarray
    ) -> _FeatureMatrix:
        """Build one row per text: an intercept, the shape features, and an indicator for each vocabulary word.

        Two more features pool the positive and the negative words, so that rare words share a weight with the rest.
        """
        in_vocab = np.flatnonzero(np.isin(words, self.words, kind="table"))
        rows = np.searchsorted(np.cumsum(word_counts), in_vocab, "right")
        cols = np.searchsorted(self.words, words[in_vocab])
        pooled = [
            np.bincount(rows, mask[cols], len(shapes)) > 0
            for mask in (self.speaks_for, ~self.speaks_for)
        ]
        return _FeatureMatrix(
            np.column_stack([np.ones(len(shapes)), shapes, *pooled]),
            rows,
            cols,
            len(self.words),
        )


def _select_significant_words(
    words: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words whose chi-square exceeds the maximum expected by chance, and a mask of the positive ones."""
    is_labelled = np.repeat(~np.isnan(labels), word_counts)
    vocabulary, word_idx, doc_freq = np.unique(
        words[is_labelled], return_inverse=True, return_counts=True
    )
    base_rate = np.nanmean(labels)
    num_rows = np.count_nonzero(~np.isnan(labels))
    residual = (
        np.bincount(
            word_idx, np.repeat(labels, word_counts)[is_labelled], len(vocabulary)
        )
        - doc_freq * base_rate
    )
    chi_square = np.maximum(np.abs(residual) - 0.5, 0) ** 2 / (
        doc_freq * (1 - doc_freq / (num_rows + 1)) * base_rate * (1 - base_rate)
    )
    significant = np.flatnonzero(chi_square >= 2 * np.log1p(len(vocabulary)))
    return vocabulary[significant], residual[significant] > 0


def _solve_newton_step(
    inputs: _FeatureMatrix,
    variances: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step with preconditioned conjugate gradients, to avoid materializing the full Hessian."""
    dense = inputs.dense
    num_dense = inputs.dense.shape[1]
    dense_inverse = np.linalg.inv(
        dense.T @ (dense * variances[:, None]) + np.diag(penalties[:num_dense])
    )
    word_diagonal = (inputs.column_sums(variances) + penalties)[num_dense:]

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.append(
            dense_inverse @ vector[:num_dense], vector[num_dense:] / word_diagonal
        )

    step = np.zeros(len(gradient))
    residual = gradient.copy()
    direction = precondition(gradient)
    error = initial_error = residual @ direction
    while error > 1e-4 * initial_error:
        hessian_product = (
            inputs.column_sums(variances * (inputs @ direction)) + penalties * direction
        )
        step_size = error / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        preconditioned = precondition(residual)
        error, prev_error = residual @ preconditioned, error
        direction = preconditioned + error / prev_error * direction
    return step


def _fit_logistic_regression(
    shapes: np.ndarray, words: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
) -> Classifier:
    """Fit an L2-regularized logistic regression with Newton's method, ignoring rows whose label is NaN."""
    is_labelled = ~np.isnan(labels)
    train_labels = labels[is_labelled]
    prior = (train_labels.sum() + 1) / (len(train_labels) + 2)
    if len(np.unique(train_labels)) < 2:
        return Classifier(
            np.zeros(0, np.int32),
            np.zeros(0, bool),
            np.zeros(3 + _NUM_SHAPE_FEATURES),
            prior,
        )
    vocabulary, is_positive = _select_significant_words(words, word_counts, labels)
    weights = np.zeros(3 + _NUM_SHAPE_FEATURES + len(vocabulary))
    features = (
        shapes[is_labelled],
        words[np.repeat(is_labelled, word_counts)],
        word_counts[is_labelled],
    )
    inputs = Classifier(vocabulary, is_positive, weights, prior).inputs(*features)
    penalties = np.append(1e-6, np.full(len(weights) - 1, _L2_PENALTY))

    def loss(trial_weights: np.ndarray) -> float:
        log_odds = inputs @ trial_weights
        return (
            np.sum(np.logaddexp(0, log_odds) - train_labels * log_odds)
            + penalties @ trial_weights**2 / 2
        )

    for _ in range(50):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = (
            inputs.column_sums(train_labels - probabilities) - penalties * weights
        )
        step = _solve_newton_step(
            inputs, probabilities * (1 - probabilities), penalties, gradient
        )
        step /= max(1, np.abs(step).max() / 10)
        # Backtracking line search: small updates to thousands of words in one text can add up and overshoot.
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights[0] -= np.log(prior / (1 - prior))
    return Classifier(vocabulary, is_positive, weights, prior)


def _pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_batch(batch, "text", _CHUNK_BYTES):
            shapes, words, word_counts = _extract_features(chunk["text"])
            shapes = split_bytes(
                shapes.ravel(), np.arange(len(chunk) + 1) * _NUM_SHAPE_FEATURES
            )
            packed = {
                "shapes": shapes,
                "words": split_bytes(words, sizes_to_offsets(word_counts)),
            }
            yield pa.record_batch(
                {"draw": chunk["draw"], "labels": chunk["labels"], **packed}
            )


def _deduplicate_labelled_docs(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Return the most common ``labels`` and their smallest ``doc_id`` for each cluster of exact or near duplicates.

    Labels aren't averaged over a cluster, as near duplicates may differ in the word that determines the label.
    """
    return (
        cluster_near_duplicates(texts)
        .join(doc_labels, "doc_id")
        .groupBy("component_id", "labels")
        .agg((-count("*")).alias("rarity"), F.min("doc_id").alias("doc_id"))
        .groupBy("component_id")
        .agg(F.min(struct("rarity", "doc_id", "labels")).alias("typical"))
        .select("typical.doc_id", "typical.labels")
    )


def fit_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, Column],
    max_rows: int = MAX_TRAINING_ROWS,
) -> dict[str, Classifier]:
    """Fit one classifier per target. Each target is a condition on ``labels``, which must have a ``doc_id`` column.

    A cluster of exact or near duplicates counts as one document, so that a heavily duplicated text neither dominates
    the sample nor makes its ordinary words look significant. At most ``max_rows`` labelled documents are sampled by a
    hash of their id, and only their features are collected. A null target excludes the row from that classifier. For
    duplicate ids, labels are averaged and the lexicographically smallest text is used. A classifier trained without
    both classes scores every text as zero.
    """
    means = array(
        *[
            coalesce(avg(target.cast("double")), lit(float("nan")))
            for target in targets.values()
        ]
    )
    doc_labels = labels.groupBy("doc_id").agg(means.alias("labels"))
    # Broadcast the ids when they fit, to avoid shuffling the unlabelled texts.
    ids = labels.select("doc_id")
    texts = store(
        docs.select("doc_id", "text")
        .join(
            broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    sampled_labels = store(
        _deduplicate_labelled_docs(texts, doc_labels)
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(
            _pack_features,
            "draw bigint, labels array<double>, shapes binary, words binary",
        )
        .toArrow()
    )
    sample = sample.take(np.argsort(to_numpy(sample, "draw")))
    shapes = unpack(sample["shapes"], np.float64)[0].reshape(-1, _NUM_SHAPE_FEATURES)
    label_matrix = np.array(sample["labels"].to_pylist()).reshape(-1, len(targets))
    words, word_counts = unpack(sample["words"], np.int32)
    return {
        name: _fit_logistic_regression(shapes, words, word_counts, label_matrix[:, i])
        for i, name in enumerate(targets)
    }


def score_text(text: Column, classifiers: Sequence[Classifier]) -> Column:
    """Return an array with each classifier's score for the text. A null text is treated as empty."""

    @arrow_udf("array<double>")
    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            np.column_stack(
                [
                    classifier.inputs(*features) @ classifier.weights
                    for classifier in classifiers
                ]
            )
            for features in _iter_feature_batches(texts)
        ]
        return pa.array(
            [row for scores in chunk_scores for row in scores.tolist()],
            pa.list_(pa.float64()),
        )

    return score_batch(text)
