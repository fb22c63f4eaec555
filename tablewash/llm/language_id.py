"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. Counts are pre-aggregated per task, so shuffle size
depends on the number of buckets rather than the amount of text. Prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.frames import (
    apply_arrow_udf,
    stash_columns,
    restore_columns,
    to_valid_utf8,
)
from tablewash.llm.text import SPACE, to_code_points, prefix_sum, iter_slices

UNDETERMINED = "und"

# Upper bound on languages * buckets. Keeps the broadcast matrix within 256 MiB.
MAX_MODEL_CELLS = 1 << 26


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to `longest` into `2**bits` buckets.

    Text is lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 18

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-by-bucket count matrix in CSR form: one bucket index per n-gram, and row offsets.

        N-grams that would extend past the end of their text map to the sentinel bucket `n_buckets`.
        """
        code_points, offsets = to_code_points(pc.utf8_lower(texts))
        is_letter = (code_points > 127) | (
            (code_points >= ord("a")) & (code_points <= ord("z"))
        )
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        code_points = np.where(is_letter, code_points, np.uint32(SPACE))[keep_mask]
        offsets = prefix_sum(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))

        buckets = np.empty((len(code_points), self.longest), np.intp)
        hashes = np.zeros_like(code_points)
        for shift in range(self.longest):
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(code_points, -shift)
            ) * np.uint32(0x9E3779B1)
            buckets[:, shift] = hashes >> (32 - self.bits)
        for n_remaining in range(1, self.longest):
            buckets[
                np.maximum(offsets[1:] - n_remaining, offsets[:-1]), n_remaining:
            ] = self.n_buckets
        return buckets.reshape(-1), offsets * self.longest


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters fitted by `train`.

    Attributes:
        languages: Sorted language labels.
        log_priors: Log of each language's fraction of the training texts.
        log_probabilities: Language-by-bucket matrix. Buckets unseen in training are zero, so they
            do not favour any language.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher


def train(
    labelled: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full `text` and the `lang` label of each row.

    Rows with a null `lang` or no letters are skipped, and duplicate rows are each counted. If there
    are no usable rows, the model has no languages.

    Args:
        smoothing: Pseudocount added to every bucket of every language.

    Raises:
        ValueError: If the model would have more than MAX_MODEL_CELLS cells.
    """
    examples = labelled.select(
        to_valid_utf8("lang").alias("lang"), to_valid_utf8().alias("text")
    )
    examples = examples.where(F.col("lang").isNotNull())
    max_languages = MAX_MODEL_CELLS // hasher.n_buckets
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit the model; hash to fewer bits"
        )

    partial_counts = examples.mapInArrow(
        lambda batches: _count_ngrams(batches, hasher),
        "lang string, bucket long, n long",
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), hasher.n_buckets + 1), np.float32)
    row_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    count_matrix[row_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    n_texts = count_matrix[:, -1]
    ngram_counts = count_matrix[:, :-1]
    seen_buckets = np.flatnonzero(ngram_counts.any(axis=0))
    smoothed = ngram_counts[:, seen_buckets] + smoothing
    log_probabilities = np.zeros_like(count_matrix)
    log_probabilities[:, seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    return LanguageModel(
        tuple(languages), np.log(n_texts / n_texts.sum()), log_probabilities, hasher
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its `score` to each row of `docs`.

    The score is that language's posterior multiplied by the fraction of the text's characters seen in
    training, so unseen scripts score low. Ties resolve to the first language by name.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no
    languages. Existing `lang_pred` and `score` columns are overwritten, and other columns pass through.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    languages = model.languages
    log_priors = model.log_priors
    hasher = model.hasher
    if not languages:
        return restore_columns(
            stash_columns(docs), docs, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0)
        )
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(texts: pa.Array) -> pa.Array:
        log_scores = np.zeros((len(texts), len(languages)))
        char_coverage = np.zeros(len(texts))
        for chunk in iter_slices(texts):
            buckets, offsets = hasher.sparse_rows(texts[chunk])
            for language_index, log_probabilities in enumerate(broadcast_matrix.value):
                log_scores[chunk, language_index] = np.add.reduceat(
                    log_probabilities.take(buckets), offsets[:-1]
                )
            unigrams, unigram_offsets = (
                buckets[:: hasher.longest],
                offsets[:-1] // hasher.longest,
            )
            # Every text starts with a space. Exclude spaces from coverage, since they occur in all languages.
            is_non_space = unigrams != unigrams[0]
            is_known = is_non_space & (broadcast_matrix.value[0].take(unigrams) != 0)
            n_known, n_non_space = (
                np.add.reduceat(mask, unigram_offsets, dtype=int)
                for mask in (is_known, is_non_space)
            )
            char_coverage[chunk] = n_known / n_non_space.clip(1)
        log_scores += log_priors
        score = char_coverage / np.exp(
            log_scores - log_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        has_letter = _has_letter(texts)
        best_language = pc.if_else(
            has_letter,
            pa.array(languages).take(log_scores.argmax(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [best_language, pc.if_else(has_letter, score, 0.0)], ["lang", "score"]
        )

    predictions = stash_columns(
        docs,
        best=apply_arrow_udf(predict, "lang string, score double", to_valid_utf8()),
    )
    return restore_columns(
        predictions, docs, lang_pred=F.col("best.lang"), score=F.col("best.score")
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams by language and bucket. The sentinel bucket stores the text count."""
    counts = defaultdict(lambda: np.zeros(hasher.n_buckets + 1, np.int64))
    for batch in batches:
        has_letter = _has_letter(batch["text"])
        for language in batch["lang"].filter(has_letter).unique().to_pylist():
            texts = batch["text"].filter(
                pc.and_(has_letter, pc.equal(batch["lang"], language))
            )
            counts[language][-1] += len(texts)
            for chunk in iter_slices(texts):
                buckets, _ = hasher.sparse_rows(texts[chunk])
                counts[language][:-1] += np.bincount(
                    buckets, minlength=hasher.n_buckets + 1
                )[:-1]
    for language, bucket_counts in counts.items():
        seen_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen_buckets)),
                "bucket": seen_buckets,
                "n": bucket_counts[seen_buckets],
            }
        )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)
