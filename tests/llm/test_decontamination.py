import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablewash.llm import queries
from tablewash.llm.decontamination import LeakSettings, decontaminate, find_leaks
from tablewash.llm.hamming_index import HammingIndex
from tablewash.llm.text import split_normalized_words
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def brute_force_decontaminate(rows, items, settings):
    """Yield the expected leaks by fingerprinting every item-sized document window and comparing it with the item."""

    def hash_shingles(text):
        return (
            split_normalized_words(pa.array([text]))
            .windows(settings.shingle_words)[1]
            .tolist()
        )

    item_frequencies = Counter(
        shingle for _, text in items for shingle in set(hash_shingles(text))
    )

    def idf_weight(shingle):
        return round(
            100
            * math.log1p(len(items) / max(1, item_frequencies[shingle]))
            / math.log1p(len(items))
        )

    def compute_simhash(hashes):
        signs = (
            np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
        ).astype(int) * 2 - 1
        return np.array(list(map(idf_weight, hashes))) @ signs > 0

    for doc_id, text in rows:
        doc_shingles = hash_shingles(text)
        for item_id, item in (
            (item_id, hash_shingles(item_text)) for item_id, item_text in items
        ):
            similarities = [
                sum(map(idf_weight, (Counter(window) & Counter(item)).elements()))
                / sum(map(idf_weight, (Counter(window) | Counter(item)).elements()))
                for window in (
                    doc_shingles[start : start + len(item)]
                    for start in range(max(1, len(doc_shingles) - len(item) + 1))
                )
                if (compute_simhash(window) != compute_simhash(item)).sum()
                <= settings.radius
            ]
            if max(similarities, default=0) >= settings.min_similarity:
                yield doc_id, item_id, max(similarities)


@pytest.mark.parametrize("radius", [0, 1, 4, 15])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(300)
    ]
    query_hashes = [value ^ mask for value, mask in zip(indexed_hashes, flip_masks)]
    groups = np.arange(300) % 3
    query_groups = np.arange(300) % 5
    matches = HammingIndex(np.array(indexed_hashes, np.uint64), groups, radius).search(
        np.array(query_hashes, np.uint64), query_groups
    )
    pairs_in_radius = [
        (i, j)
        for i in range(300)
        for j in range(300)
        if (query_hashes[i] ^ indexed_hashes[j]).bit_count() <= radius
    ]
    assert (
        list(zip(*matches))
        == [(i, j) for i, j in pairs_in_radius if query_groups[i] == groups[j]]
        != []
    )


@pytest.mark.parametrize(
    "settings",
    [
        LeakSettings(),
        LeakSettings(shingle_words=2, min_similarity=0.6, radius=9, part_shingles=100),
    ],
)
def test_find_leaks_matches_brute_force(spark, settings):
    rng, rows = random.Random(4), []
    items = [
        (n, f"which of the following is true {generate_text(n, n)}")
        for n in (2, 9, 20, 21, 45, 70)
    ]
    for doc_id in range(60):
        leaked_words = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(leaked_words))
            leaked_words[position : position + rng.randint(0, 1)] = [
                "edit"
            ] * rng.randint(0, 1)
        rows.append(
            (
                doc_id,
                f"{generate_text(-doc_id, doc_id % 3 * 9)} {' '.join(leaked_words)} {generate_text(~doc_id, doc_id % 2 * 9)}",
            )
        )
    expected = list(brute_force_decontaminate(rows, items, settings))
    assert any(similarity < 1 for *_, similarity in expected) and len(
        {row[0] for row in expected}
    ) < len(rows)
    actual = find_leaks(
        make_documents_df(spark, rows), benchmark(spark, items), settings
    ).collect()
    assert_same_rows(
        [(row.doc_id, *leak[:2]) for row in actual for leak in row.leaks], expected
    )


def test_matches_long_item_line_ignoring_case_and_punctuation(spark):
    question = generate_text("question", 15)
    answer = generate_text("answer", 8)
    reformatted_question = question.upper().replace(" ", "!! ")
    docs_df = make_documents_df(
        spark, [(1, f"😀 Look: “{reformatted_question}”, they said."), (2, answer)]
    )
    actual = find_leaks(
        docs_df, benchmark(spark, [(7, f"{question}?\n{answer}")])
    ).collect()
    leaked_spans = {
        row.doc_id: [row.text[leak.start : leak.end] for leak in row.leaks]
        for row in actual
    }
    assert leaked_spans == {1: [reformatted_question], 2: []}


def test_instruction_shared_across_items_is_not_flagged(spark):
    instruction = generate_text("instruction", 15)
    benchmark_df = benchmark(
        spark,
        [
            (item_id, f"{instruction}\n{generate_text(item_id, 15)}")
            for item_id in range(3)
        ],
    )
    clean_df = decontaminate(
        make_documents_df(
            spark,
            [(1, f"{instruction} {generate_text(9, 30)}"), (2, generate_text(2, 15))],
        ),
        benchmark_df,
    )
    assert_same_rows(clean_df.select("doc_id"), [(1,)])


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 20)
    null_id_item = generate_text("other", 20)
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, null_id_item),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (None, "clean"),
    ]
    contaminated_rows = [
        (3, item),
        (None, f"{generate_text('long', 200_000)} {null_id_item}"),
        (4, f"{item} " * 300),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows), "leaks", "item_id"
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert_conflicting_columns_preserved(leaks_df)
    assert_conflicting_columns_preserved(clean_df)
    expected = [
        *((doc_id, []) for doc_id, _ in clean_rows),
        (3, [1, 2]),
        (None, [None]),
        (4, [1, 2]),
    ]
    assert_same_rows(leaks_df.select("doc_id", "leaks.item_id"), expected)
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [(1, generate_text(1, 20))]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        find_leaks(
            make_documents_df(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_root):
    def read_normalized_texts(table_name):
        rows = spark.read.parquet(f"{data_root}/sf0.01/{table_name}.parquet").collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    actual = (
        queries.benchmark_leaks(spark, f"{data_root}/sf0.01")
        .where("contaminated")
        .collect()
    )
    assert {row.doc_id for row in actual} == expected_ids != set()
