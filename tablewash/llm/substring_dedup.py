"""Substring deduplication by counting the Rabin-Karp hashes of all sliding word windows.

A corpus has about as many windows as words, and one Spark row per window would be several times the
size of the text. Windows are therefore shuffled in compressed packs, at about ten bytes per window:

1. Each task hashes its windows and partitions them into buckets of bounded size.
2. Spark groups the packs by bucket. Within a bucket, all but the first window per hash are duplicates.
3. The duplicates are repartitioned by document and merged into maximal intervals, which are removed.

Duplicates are also detected locally before each shuffle. Known duplicates no longer need to be
co-located by hash and are spread evenly, so a passage that occurs in every document causes no skew.

A second, independent hash selects the bucket. The collision probability per window is thus the number
of windows in one bucket divided by 2**64, about 1 in 10**13, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablewash.llm.frames import (
    DOCUMENT_KEY,
    apply_arrow_udf,
    with_document_key,
    restore_columns,
)
from tablewash.llm.text import prefix_sum, mix64, iter_slices, split_words

# Row indices of the window matrix, which has one column per window.
_HASH, _DOC_KEY, _VERSION, _START, _BUCKET = range(5)
_N_FIELDS = 5

_KNOWN_DUPLICATE = 0
_BUCKET_BASE = 0xD1342543DE82EF95
_PACKS_SCHEMA = "bucket int, n_windows long, pack binary"
_INTERVALS_SCHEMA = "doc_key long, version long, start long, end long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def dedup_substrings(
    docs: DataFrame,
    window_words: int = 20,
    bucket_bytes: int = 4 << 20,
    max_fan_out: int = 16384,
) -> DataFrame:
    """Remove from `text` all words covered by a window that occurred earlier, keeping every row of `docs`.

    Words are compared without normalization. Earlier means in a document with a smaller `doc_id`, or
    at a lower position in the same document, and duplicates are detected on the original input.
    `n_words` and `n_removed` are word counts. `removed` lists the removed ranges as code point offsets
    into the input, including trailing whitespace. Existing columns with these names are overwritten.

    Null, empty and too-short texts are unchanged, and empty input gives empty output. Rows with the
    same `doc_id` and text are treated as one document and get the same result. Null ids sort last, and
    different texts with the same id are ordered by their hash.

    Args:
        window_words: Minimum length, in words, of a passage that counts as a duplicate.
        bucket_bytes: Bytes of text whose windows a task holds in memory at a time.
        max_fan_out: Maximum number of packs produced from that much text. With more buckets than this,
            packs would be too small to compress, so windows reach their bucket over several shuffles.
    """
    documents = with_document_key(docs)
    texts = documents.select(*DOCUMENT_KEY, "text")
    spans = _plan_shuffle_spans(texts, bucket_bytes, max_fan_out)

    # Sort the input so that a retried task sends every window to the same partition as before.
    hash_windows = partial(
        _hash_windows, width=window_words, chunk_bytes=bucket_bytes, spans=spans[:2]
    )
    packs = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        hash_windows, _PACKS_SCHEMA
    )
    duplicates = _shuffle_to_buckets(packs, spans).applyInArrow(
        lambda bucket: _partition_duplicates(_unpack(bucket), spans), _PACKS_SCHEMA
    )
    intervals = _shuffle_to_buckets(duplicates, spans).applyInArrow(
        lambda bucket: _merge_duplicate_intervals(bucket, window_words),
        _INTERVALS_SCHEMA,
    )
    removals = intervals.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.array("start", "end"))).alias("words")
    )

    deduped_col = apply_arrow_udf(
        _remove_intervals_batch, _RESULT_SCHEMA, F.col("text"), F.col("words")
    )
    result = documents.join(removals, list(DOCUMENT_KEY), "left").withColumn(
        "cut", deduped_col
    )
    return restore_columns(
        result,
        docs,
        **{
            name: F.col("cut")[name]
            for name in ("text", "n_words", "n_removed", "removed")
        }
    )


def _plan_shuffle_spans(
    texts: DataFrame, bucket_bytes: int, max_fan_out: int
) -> list[int]:
    """Return the total bucket count, followed by the number of buckets a pack spans in each shuffle, down to 1."""
    (n_bytes,) = texts.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    n_buckets = max(
        2,
        math.ceil(n_bytes / bucket_bytes),
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_shuffles = math.ceil(math.log(n_buckets, max_fan_out))
    fan_out = math.ceil(n_buckets ** (1 / n_shuffles))
    return [fan_out**power for power in range(n_shuffles, -1, -1)]


def _shuffle_to_buckets(packs: DataFrame, spans: list[int]) -> GroupedData:
    """Shuffle packs from the first partitioning round to their final buckets and group them by bucket."""
    for outer_span, span in pairwise(spans[1:]):
        packs = _repartition_packs(packs, outer_span, span)
    return _group_evenly(packs)


def _group_evenly(packs: DataFrame) -> GroupedData:
    """Partition and group by bucket id. With only a few buckets per task, hash partitioning would cause skew."""
    n_partitions = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packs.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _repartition_packs(packs: DataFrame, outer_span: int, span: int) -> DataFrame:
    return _group_evenly(packs).applyInArrow(
        lambda group: _partition_windows(_unpack(group), outer_span, span),
        _PACKS_SCHEMA,
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int, chunk_bytes: int, spans: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_docs = batch.filter(
            _is_run_start(np.stack([batch[name].to_numpy() for name in DOCUMENT_KEY]))
        )
        for chunk in (
            distinct_docs[row_slice]
            for row_slice in iter_slices(distinct_docs["text"], chunk_bytes)
        ):
            windows = np.hstack(
                [
                    _build_windows(chunk[row_slice], width, spans[0])
                    for row_slice in iter_slices(chunk["text"])
                ]
            )
            yield from _partition_windows(windows, *spans).to_batches()


def _build_windows(documents: pa.RecordBatch, width: int, n_buckets: int) -> np.ndarray:
    words = split_words(documents["text"])
    window_starts, hashes = words.windows(width)
    row_indices = words.rows[window_starts]
    windows = np.empty((_N_FIELDS, len(window_starts)), np.int64)
    windows[_HASH] = np.maximum(hashes, _KNOWN_DUPLICATE + 1).view(np.int64)
    windows[_DOC_KEY], windows[_VERSION] = (
        documents[name].to_numpy()[row_indices] for name in DOCUMENT_KEY
    )
    windows[_START] = window_starts - words.offsets[row_indices]
    windows[_BUCKET] = words.windows(width, _BUCKET_BASE)[1] % np.uint64(n_buckets)
    return windows


def _is_duplicate(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that are known duplicates or whose hash occurs at an earlier position."""
    order = np.argsort(windows[_HASH])
    equals_previous = ~_is_run_start(windows[:_DOC_KEY, order])
    candidates = order[equals_previous | np.roll(equals_previous, -1)]
    candidates = candidates[np.lexsort(windows[_START::-1, candidates])]

    # Duplicate input rows emit the same window at the same position, so those copies share a rank.
    position_rank = np.cumsum(_is_run_start(windows[:_BUCKET, candidates]))
    first_rank = np.maximum.accumulate(
        position_rank * _is_run_start(windows[:_DOC_KEY, candidates])
    )
    duplicate_mask = windows[_HASH] == _KNOWN_DUPLICATE
    duplicate_mask[candidates[position_rank > first_rank]] = True
    return duplicate_mask


def _is_run_start(fields: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that differ from the previous column. The first is always true."""
    run_start_mask = np.ones(fields.shape[1], bool)
    run_start_mask[1:] = (fields[:, 1:] != fields[:, :-1]).any(axis=0)
    return run_start_mask


def _partition_windows(windows: np.ndarray, outer_span: int, span: int) -> pa.Table:
    """Partition the windows of `outer_span` adjacent buckets into one pack per `span` buckets.

    Duplicates are reassigned within that range, so that those from one document segment share a bucket.
    """
    duplicate_indices = np.flatnonzero(_is_duplicate(windows))
    _, doc_key, version, start, bucket = windows[:, duplicate_indices]
    segment_hash = mix64(mix64(doc_key ^ version).view(np.int64) + start // 4096).view(
        np.int64
    )
    windows[_BUCKET, duplicate_indices] = (
        bucket - bucket % outer_span + segment_hash % outer_span
    )
    windows[_HASH, duplicate_indices] = _KNOWN_DUPLICATE

    pack_ids = (windows[_BUCKET] % outer_span // span).astype(
        np.min_scalar_type(outer_span // span)
    )
    order = np.argsort(pack_ids, kind="stable")
    sorted_windows = windows.take(order, axis=1)
    pack_start_mask = _is_run_start(pack_ids[None, order])
    pack_starts = np.flatnonzero(pack_start_mask)

    # Route each pack to one bucket in its span, chosen by a checksum that is independent of window order.
    target_buckets = (
        sorted_windows[_BUCKET, pack_starts] // span * span
        + np.add.reduceat(sorted_windows.sum(axis=0), pack_starts) % span
    )
    packs = pa.array(_pack(sorted_windows, pack_start_mask), pa.binary())
    return pa.table(
        {
            "bucket": target_buckets.astype(np.int32),
            "n_windows": np.diff(pack_starts, append=len(order)),
            "pack": packs,
        }
    )


def _pack(windows: np.ndarray, pack_start_mask: np.ndarray) -> list[bytes]:
    """Delta-encode positions, split fields into byte planes and compress each pack. Mutates `windows`."""
    windows[_START] = _delta_encode(
        windows[_START], pack_start_mask | _is_run_start(windows[_DOC_KEY:_START])
    )
    windows[_DOC_KEY] = _delta_encode(windows[_DOC_KEY], pack_start_mask)
    byte_planes = windows.view(np.uint8).reshape(_N_FIELDS, -1, 8).transpose(0, 2, 1)
    codec = pa.Codec("zstd")
    parts = np.split(byte_planes, np.flatnonzero(pack_start_mask), axis=2)[1:]
    return [codec.compress(part.tobytes(), asbytes=True) for part in parts]


def _unpack(packs: pa.Table) -> np.ndarray:
    codec = pa.Codec("zstd")
    sizes = packs["n_windows"].to_numpy()
    byte_planes = [
        np.frombuffer(
            codec.decompress(pack, n_windows * _N_FIELDS * 8), np.uint8
        ).reshape(_N_FIELDS, 8, -1)
        for pack, n_windows in zip(packs["pack"].to_pylist(), sizes.tolist())
    ]
    windows = (
        np.concatenate(byte_planes, axis=2)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)
        .reshape(_N_FIELDS, -1)
    )
    pack_start_mask = np.zeros(windows.shape[1], bool)
    pack_start_mask[prefix_sum(sizes)[:-1]] = True
    windows[_DOC_KEY] = _delta_decode(windows[_DOC_KEY], pack_start_mask)
    windows[_START] = _delta_decode(
        windows[_START], pack_start_mask | _is_run_start(windows[_DOC_KEY:_START])
    )
    return windows


def _delta_encode(values: np.ndarray, run_start_mask: np.ndarray) -> np.ndarray:
    """Delta-encode `values`, leaving the first value of each run unchanged."""
    return np.where(run_start_mask, values, np.diff(values, prepend=0))


def _delta_decode(deltas: np.ndarray, run_start_mask: np.ndarray) -> np.ndarray:
    """Invert `_delta_encode`. The result is correct even if a delta overflowed."""
    totals = np.cumsum(deltas)
    return totals - (totals - deltas)[run_start_mask][np.cumsum(run_start_mask) - 1]


def _partition_duplicates(windows: np.ndarray, spans: list[int]) -> pa.Table:
    duplicates = windows[:, _is_duplicate(windows)]
    duplicates[_HASH] = _KNOWN_DUPLICATE
    return _partition_windows(duplicates, *spans[:2])


def _merge_duplicate_intervals(packs: pa.Table, width: int) -> pa.Table:
    """Merge a bucket's overlapping or adjacent duplicate windows into word intervals `[start, end)`."""
    positions = _unpack(packs)[_DOC_KEY:_BUCKET]
    doc_key, version, start = positions = positions[:, np.lexsort(positions[::-1])]
    start_mask = _is_run_start(positions[:2]) | (np.diff(start, prepend=0) > width)
    ends = start[np.roll(start_mask, -1)] + width
    return pa.table(
        {
            "doc_key": doc_key[start_mask],
            "version": version[start_mask],
            "start": start[start_mask],
            "end": ends,
        }
    )


def _remove_intervals_batch(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    """Remove each text's word `intervals`, which must be sorted."""
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed": ranges_type,
        }
    )
    results = [pa.array([], result_type)]
    for row_slice in iter_slices(texts):
        words = split_words(texts[row_slice])
        documents = (
            texts[row_slice].to_pylist(),
            np.split(words.starts, words.offsets[1:-1]),
            intervals[row_slice].to_pylist(),
        )
        results.append(pa.array(list(map(_remove_intervals, *documents)), result_type))
    return pa.concat_arrays(results)


def _remove_intervals(
    text: str | None, word_starts: np.ndarray, intervals: list[list[int]] | None
) -> tuple:
    if not intervals:
        return text, len(word_starts), 0, []
    # Intervals from different segments of a long document may still overlap or be adjacent.
    starts, ends = np.array(intervals).T
    is_gap = starts[1:] > np.maximum.accumulate(ends)[:-1]
    merged_intervals = np.column_stack(
        [starts[np.r_[True, is_gap]], np.maximum.accumulate(ends)[np.r_[is_gap, True]]]
    )
    removed_ranges = np.append(word_starts, len(text))[merged_intervals]
    boundaries = [0, *removed_ranges.reshape(-1).tolist(), len(text)]
    deduped_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        deduped_text,
        len(word_starts),
        int(np.diff(merged_intervals).sum()),
        list(map(tuple, removed_ranges.tolist())),
    )
