"""Predict domain probabilities for a text using softmax regression over hashed word features."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.frames import apply_arrow_udf, to_valid_utf8
from tablewash.llm.text import (
    to_code_points,
    split_normalized_words,
    concat_ranges,
    prefix_sum,
    mix64,
    iter_slices,
)

_HASH_BITS = 18
_N_BUCKETS = 1 << _HASH_BITS
_IS_PUNCTUATION = np.array([chr(code) in punctuation for code in range(128)])
_EPOCHS = 4
_LEARNING_RATE = 0.5

# Select a feature if its G statistic exceeds the value expected by chance by this many standard deviations.
_MIN_FEATURE_SCORE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Linear classifier whose `weights` have one column per domain, one row per hash bucket and a final bias row."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def memberships(self, spark: SparkSession, text: Column) -> Column:
        """Score the full text and return a struct of `n_tokens` (alphanumeric runs) and per-domain `posteriors`."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def predict(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            logits = np.tile(weights[-1], (len(texts), 1))
            n_tokens = np.zeros(len(texts), np.int64)
            for chunk in iter_slices(texts):
                rows, buckets, n_tokens[chunk] = _extract_features(texts[chunk])
                for domain, domain_weights in enumerate(
                    weights.take(buckets, axis=0).T
                ):
                    logits[chunk, domain] += np.bincount(
                        rows, domain_weights, chunk.stop - chunk.start
                    )
            offsets = np.arange(len(texts) + 1) * weights.shape[1]
            posteriors = pa.ListArray.from_arrays(offsets, _softmax(logits).ravel())
            return pa.StructArray.from_arrays(
                [n_tokens, posteriors], ["n_tokens", "posteriors"]
            )

        return apply_arrow_udf(predict, "n_tokens long, posteriors array<double>", text)


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DomainClassifier:
    """Train a classifier on the full text of a sample of the labelled documents.

    Labels with a null or unknown `doc_id`, a null `domain` or a null text are ignored, and duplicate
    labels count once. If no training examples remain, the classifier has no domains.

    Args:
        labels: DataFrame with `doc_id` and `domain` columns.
        max_examples: Maximum number of labels to use. Sampling is hash-based, so it is deterministic.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        bucket_arrays = [pa.array([], pa.list_(pa.int32()))]
        for chunk in iter_slices(texts):
            rows, buckets, _ = _extract_features(texts[chunk])
            offsets = prefix_sum(np.bincount(rows, minlength=chunk.stop - chunk.start))
            bucket_arrays.append(
                pa.ListArray.from_arrays(offsets, buckets.astype(np.int32))
            )
        return pa.concat_arrays(bucket_arrays)

    valid_labels = (
        labels.select("doc_id", to_valid_utf8("domain").alias("domain"))
        .dropna()
        .distinct()
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("*"))
    sample = valid_labels.orderBy("draw").limit(max_examples)
    texts = (
        docs.select("doc_id", to_valid_utf8().alias("text"))
        .dropna()
        .join(F.broadcast(sample), "doc_id")
    )
    deduplicated = texts.groupBy("draw", "domain").agg(F.min("text").alias("text"))
    examples = deduplicated.select(
        "draw",
        "domain",
        apply_arrow_udf(featurize, "array<int>", F.col("text")).alias("buckets"),
    )
    table = examples.toArrow().sort_by("draw")

    domains, label_ids = np.unique(table["domain"].to_numpy(), return_inverse=True)
    weights = _fit(
        [buckets.values.to_numpy() for buckets in table["buckets"]],
        label_ids,
        len(domains),
    )
    return DomainClassifier(tuple(domains), weights)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each feature, and the word count of each text.

    Features are a text's distinct words and punctuation marks, plus a unary encoding of repetition:
    one of the lowest buckets is added for each factor of 1.5 in the ratio of total to distinct words.
    """
    words, (code_points, bounds) = split_normalized_words(texts), to_code_points(texts)
    punct_idx = np.flatnonzero(_IS_PUNCTUATION.take(code_points, mode="clip"))
    word_keys = _distinct_keys(words.rows, words.hashes)
    punct_keys = _distinct_keys(
        np.searchsorted(bounds, punct_idx) - 1,
        mix64(code_points[punct_idx].astype(np.uint64)),
    )
    n_words = np.diff(words.offsets)
    repetition = n_words.clip(1) / np.bincount(
        word_keys >> _HASH_BITS, minlength=len(texts)
    ).clip(1)
    repetition_keys = concat_ranges(
        np.arange(len(texts)) << _HASH_BITS,
        (np.log(repetition) / np.log(1.5)).astype(np.int64),
    )
    features = np.sort(np.concatenate([word_keys, punct_keys, repetition_keys]))
    return features >> _HASH_BITS, features & (_N_BUCKETS - 1), n_words


def _distinct_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    keys = np.sort(
        rows << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    )
    return keys[np.diff(keys, prepend=-1) > 0]


def _select_features(
    examples: Sequence[np.ndarray], label_ids: np.ndarray, n_domains: int
) -> np.ndarray:
    """Return a mask of the buckets that a G-test finds domain-dependent. The rest would only cause overfitting."""
    counts = np.zeros((_N_BUCKETS, n_domains))
    for buckets, label_id in zip(examples, label_ids):
        counts[buckets, label_id] += 1
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0) / max(1, counts.sum()))
    g_stat = 2 * (
        counts
        * np.log(
            np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
        )
    ).sum(axis=1)
    degrees_of_freedom = max(1, n_domains - 1)
    return g_stat > degrees_of_freedom + _MIN_FEATURE_SCORE * np.sqrt(
        2 * degrees_of_freedom
    )


def _fit(
    examples: Sequence[np.ndarray], label_ids: np.ndarray, n_domains: int
) -> np.ndarray:
    """Minimise cross-entropy loss with AdaGrad, one example at a time."""
    feature_mask = _select_features(examples, label_ids, n_domains)
    features = [
        np.append(buckets[feature_mask[buckets]], _N_BUCKETS) for buckets in examples
    ]
    weights = np.zeros((_N_BUCKETS + 1, n_domains))
    squared_grad_sum = np.ones((_N_BUCKETS + 1, n_domains))
    for _ in range(_EPOCHS):
        for feature_idx, label_id in zip(features, label_ids):
            gradient = _softmax(weights[feature_idx].sum(axis=0))
            gradient[label_id] -= 1
            squared_grad_sum[feature_idx] += gradient**2
            weights[feature_idx] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[feature_idx])
            )
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
