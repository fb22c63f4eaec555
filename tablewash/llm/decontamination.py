"""Detect benchmark contamination using SimHash over sliding windows sized to each benchmark item.

A window matches an item if their fingerprints are within a Hamming radius and the exact weighted
Jaccard similarity of their shingles meets a threshold. The radius search uses multi-index hashing,
which has no false negatives. Shingles are IDF-weighted, so benchmark boilerplate contributes little.

To meet the threshold, at least that fraction of a window's shingles must occur in the benchmark.
Other windows are pruned before fingerprinting, which does not affect the result.
The benchmark is broadcast in partitions of bounded size, so matching never shuffles the documents.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.frames import (
    DOCUMENT_KEY,
    apply_arrow_udf,
    with_document_key,
    restore_columns,
    to_valid_utf8,
)
from tablewash.llm.hamming_index import HammingIndex, KeyTable
from tablewash.llm.text import (
    from_bits,
    split_normalized_words,
    prefix_sum,
    iter_slices,
    to_bits,
)
from tablewash.workspace import stage

_LEAKS_SCHEMA = "array<struct<item_id long, similarity double, start long, end long>>"

# Integer weights keep fingerprints and similarities independent of summation order.
_FULL_WEIGHT = 100

_WINDOW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LeakSettings:
    """Settings for matching benchmark items. Words are case-insensitive runs of letters and digits.

    Attributes:
        shingle_words: Words per shingle. Shorter items have no shingles and never match.
        min_similarity: Minimum weighted Jaccard similarity between a window and an item.
        radius: Maximum Hamming distance between fingerprints. About 10 bits differ at a similarity of 0.8.
        min_line_words: Minimum word count for a line of an item to also be matched on its own, since
            a question may leak without its answer. Lines shared by different items, such as
            instructions, are excluded.
        part_shingles: Approximate maximum number of benchmark shingles per broadcast, at 8 to 24 bytes
            each. Larger benchmarks need one document scan per partition, but the result is the same.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    min_line_words: int = 13
    part_shingles: int = 1 << 21


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `docs` with a `leaks` column listing the `benchmark` items found anywhere in `text`.

    Each leak has the `item_id` and the best window's `similarity`, `start` and `end` (code point
    offsets). Ties go to the longest window, then the earliest. Leaks are sorted by `item_id`.

    Null and empty texts never match, on either side. Duplicate documents are preserved, duplicate
    items count once, and a null id is treated like any other id. An existing `leaks` column is
    replaced. An empty benchmark produces no leaks, and an empty `docs` produces no rows.
    """
    keyed_docs = with_document_key(docs)
    matches = _find_matching_windows(keyed_docs, benchmark, settings)
    best_window = F.max(
        F.struct(
            "similarity", F.col("end") - F.col("start"), -F.col("start"), "start", "end"
        )
    )
    best_matches = matches.groupBy(*DOCUMENT_KEY, "item_id").agg(
        best_window.alias("best")
    )
    leaks = F.sort_array(
        F.collect_list(F.struct("item_id", "best.similarity", "best.start", "best.end"))
    )
    joined = keyed_docs.join(
        stage(best_matches.groupBy(*DOCUMENT_KEY).agg(leaks.alias("leaks"))),
        list(DOCUMENT_KEY),
        "left",
    )
    return restore_columns(
        joined, docs, leaks=F.coalesce("leaks", F.array().cast(_LEAKS_SCHEMA))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, leaving the rest unchanged."""
    keyed_docs = with_document_key(docs)
    contaminated_keys = stage(
        _find_matching_windows(keyed_docs, benchmark, settings)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return restore_columns(
        keyed_docs.join(contaminated_keys, list(DOCUMENT_KEY), "left_anti"), docs
    )


def _find_matching_windows(
    keyed_docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    passages = stage(_shingle_passages(benchmark, settings))
    n_items, n_shingles = passages.select(
        F.count_distinct(F.struct("item_id")), F.sum(F.size("shingles"))
    ).first()
    n_parts = max(1, math.ceil((n_shingles or 0) / settings.part_shingles))
    passages = passages.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "shingles"), F.lit(n_parts))
    )

    item_shingles = passages.select(
        "item_id", "part", F.explode("shingles").alias("shingle")
    )
    idf = F.log1p(n_items / F.count_distinct(F.struct("item_id"))) / math.log1p(
        max(1, n_items)
    )
    weight = F.greatest(F.round(_FULL_WEIGHT * idf).cast("long"), F.lit(1))
    weights = item_shingles.groupBy("shingle").agg(
        weight.alias("weight"), F.collect_set("part").alias("parts")
    )
    downweighted = stage(weights.where(F.col("weight") < _FULL_WEIGHT))

    match_dfs = []
    for part in range(n_parts):
        tables = (
            passages.where(F.col("part") == part)
            .select("item_id", "shingles")
            .toArrow(),
            downweighted.where(F.array_contains("parts", part))
            .select("shingle", "weight")
            .toArrow(),
        )
        scan = partial(
            _scan_batches,
            part=benchmark.sparkSession.sparkContext.broadcast(tables),
            settings=settings,
        )
        schema = "doc_key long, version long, item_id long, similarity double, start long, end long"
        match_dfs.append(
            keyed_docs.select(*DOCUMENT_KEY, "text").mapInArrow(scan, schema)
        )
    return reduce(DataFrame.union, match_dfs)


def _shingle_passages(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return `item_id` and hashed `shingles` for each item and each long line unique to it."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        shingle_starts, hashes = words.windows(settings.shingle_words)
        return pa.ListArray.from_arrays(
            np.searchsorted(shingle_starts, words.offsets), hashes.view(np.int64)
        )

    full_text_and_lines = F.posexplode(
        F.array_prepend(F.split(to_valid_utf8(), "\n"), to_valid_utf8())
    )
    item_cols = F.col("item_id").cast("long"), F.xxhash64(to_valid_utf8()).alias(
        "whole"
    )
    texts = benchmark.select(*item_cols, full_text_and_lines.alias("line", "text"))
    shingled = texts.withColumn(
        "shingles", apply_arrow_udf(hash_shingles, "array<long>", F.col("text"))
    )
    min_shingles = F.when(F.col("line") == 0, 1).otherwise(
        max(1, settings.min_line_words - settings.shingle_words + 1)
    )
    passages = stage(shingled.where(F.size("shingles") >= min_shingles).drop("text"))
    line_aggs = F.min("item_id").alias("item_id"), (
        F.min("whole") == F.max("whole")
    ).alias("has_one_owner")
    unique_lines = (
        passages.where(F.col("line") > 0)
        .groupBy("shingles")
        .agg(*line_aggs)
        .where("has_one_owner")
    )
    full_items = passages.where(F.col("line") == 0)
    return (
        full_items.select("item_id", "shingles")
        .union(unique_lines.select("item_id", "shingles"))
        .distinct()
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], part: Broadcast, settings: LeakSettings
) -> Iterator[pa.RecordBatch]:
    passages, downweighted = part.value
    if not len(passages):
        return
    index = _PassageIndex(passages["shingles"].combine_chunks(), downweighted, settings)
    for batch in batches:
        hits = []
        for chunk in iter_slices(batch["text"]):
            hits += [
                (chunk.start + row, *hit)
                for row, *hit in index.search(batch["text"][chunk])
            ]
        if hits:
            rows, passage_idx, similarity, start, end = map(list, zip(*hits))
            keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            item_id = passages["item_id"].take(passage_idx).combine_chunks()
            yield pa.record_batch(
                {
                    **keys,
                    "item_id": item_id,
                    "similarity": similarity,
                    "start": start,
                    "end": end,
                }
            )


class _PassageIndex:
    """Task-local search index over one benchmark partition. Sizes are measured in shingles."""

    def __init__(
        self, shingles: pa.ListArray, downweighted: pa.Table, settings: LeakSettings
    ) -> None:
        self.settings = settings
        self.hashes = shingles.flatten().to_numpy().view(np.uint64)
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self.offsets = prefix_sum(sizes)
        self.sizes = np.unique(sizes)
        self.vocabulary = KeyTable.of(np.unique(self.hashes))
        self.lighter = KeyTable.of(downweighted["shingle"].to_numpy().view(np.uint64))
        self.lighter_weights = downweighted["weight"].to_numpy()
        simhash_bits = [
            self._votes(hashes).sum(axis=0) > 0
            for hashes in np.split(self.hashes, self.offsets[1:-1])
        ]
        self.fingerprints = HammingIndex(
            from_bits(np.array(simhash_bits)), sizes, settings.radius
        )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield (row, passage, similarity, start, end) for the best window per text and matching passage."""
        words = split_normalized_words(texts)
        shingle_words = self.settings.shingle_words
        shingle_starts, hashes = words.windows(shingle_words)
        offsets = np.searchsorted(shingle_starts, words.offsets)
        in_vocab = np.zeros(len(hashes), bool)
        in_vocab[self.vocabulary.find(hashes)[0]] = True
        for row in np.unique(words.rows[shingle_starts[in_vocab]]):
            row_slice, best_windows = slice(offsets[row], offsets[row + 1]), {}
            for passage, similarity, start, size in self._matches(
                hashes[row_slice], in_vocab[row_slice]
            ):
                if similarity > best_windows.get(passage, (0,))[0]:
                    word = words.offsets[row] + start
                    best_windows[passage] = (
                        similarity,
                        int(words.starts[word]),
                        int(words.ends[word + size + shingle_words - 2]),
                    )
            yield from (
                (int(row), int(passage), *window)
                for passage, window in best_windows.items()
            )

    def _matches(
        self, hashes: np.ndarray, in_vocab: np.ndarray
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield (passage, similarity, first shingle index, size) for each matching window in one text."""
        prefix_counts = prefix_sum(in_vocab)
        # A text shorter than an item is a single window. The epsilon allows for floating-point error.
        spans = np.minimum(self.sizes, len(hashes))
        min_counts = self.settings.min_similarity * spans - 1e-9
        sizes, spans, min_counts = (
            values[min_counts <= prefix_counts[-1]]
            for values in (self.sizes, spans, min_counts)
        )
        for batch_start in range(
            0, len(hashes) if len(sizes) else 0, _WINDOW_BATCH_SIZE
        ):
            counts = (
                prefix_counts[batch_start : batch_start + _WINDOW_BATCH_SIZE + span]
                for span in spans
            )
            candidates = [
                np.flatnonzero(n[span:] - n[:-span] >= min_count)
                for n, span, min_count in zip(counts, spans, min_counts)
            ]
            starts = batch_start + np.concatenate(candidates)
            if not len(starts):
                continue
            size, span = (
                np.repeat(values, list(map(len, candidates)))
                for values in (sizes, spans)
            )
            min_start = starts.min()
            prefix_votes = prefix_sum(
                self._votes(hashes[min_start : (starts + span).max()])
            )
            for chunk in np.array_split(
                np.arange(len(starts)), math.ceil(len(starts) / _WINDOW_BATCH_SIZE)
            ):
                offsets = starts[chunk] - min_start
                fingerprints = from_bits(
                    prefix_votes[offsets + span[chunk]] > prefix_votes[offsets]
                )
                query_idx, passages = self.fingerprints.search(
                    fingerprints, size[chunk]
                )
                for window, passage in zip(chunk[query_idx], passages):
                    similarity = self._similarity(
                        hashes[starts[window] : starts[window] + span[window]], passage
                    )
                    if similarity >= self.settings.min_similarity:
                        yield passage, similarity, starts[window], span[window]

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        weights = np.full(len(hashes), _FULL_WEIGHT)
        shingle_idx, entry_idx = self.lighter.find(hashes)
        weights[shingle_idx] = self.lighter_weights[entry_idx]
        return weights

    def _votes(self, hashes: np.ndarray) -> np.ndarray:
        """Return each shingle's SimHash votes: +weight for set bits of its hash, -weight for unset bits."""
        return (2 * to_bits(hashes).view(np.int8) - 1) * self._weights(hashes).astype(
            np.int8
        )[:, None]

    def _similarity(self, window_hashes: np.ndarray, passage: int) -> float:
        passage_hashes = self.hashes[self.offsets[passage] : self.offsets[passage + 1]]
        intersection = np.fromiter(
            (
                Counter(window_hashes.tolist()) & Counter(passage_hashes.tolist())
            ).elements(),
            np.uint64,
        )
        weights = self._weights(
            np.concatenate([intersection, window_hashes, passage_hashes])
        )
        intersection_weight = int(weights[: len(intersection)].sum())
        return intersection_weight / (int(weights.sum()) - 2 * intersection_weight)
