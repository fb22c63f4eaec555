import random

import pytest

from tablewash.llm import queries, queries_sql
from tablewash.llm.substring_dedup import dedup_substrings
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield doc_id, len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


@pytest.mark.parametrize(
    "layout",
    [{}, {"bucket_bytes": 300, "max_fan_out": 5}],
    ids=["one shuffle", "several"],
)
def test_dedup_matches_brute_force(spark, layout):
    rng = random.Random(1)
    passage = generate_text("everywhere", 12)
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(["a", "A", "é😀", "a\xa0b"]) + rng.choice(" \t\n\v\f\r")
                for _ in range(n)
            ),
        )
        for doc_id, n in zip(rng.sample(range(-50, 50), 60), range(60))
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 8)} {passage} {generate_text(-doc_id, 8)}")
        for doc_id in range(100, 160)
    ]
    actual = dedup_substrings(
        make_documents_df(spark, rows), window_words=5, **layout
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
            for row in actual
        ],
        brute_force_substring_dedup(rows, 5),
    )


def test_extreme_int64_ids_preserve_order(spark):
    ids = [-(2**63), 2**63 - 2, 2**62]
    rows = [
        (doc_id, f"{generate_text(doc_id, 300)} {generate_text('shared', 300)}")
        for doc_id in ids
    ]
    actual = dedup_substrings(
        make_documents_df(spark, rows, n_partitions=1), window_words=5
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
            for row in actual
        ],
        brute_force_substring_dedup(rows, 5),
    )


def test_merges_overlapping_and_adjacent_duplicate_spans(spark):
    rows = [(1, "a b c d"), (2, "x y z"), (3, "é\ta b c d x y z\nkept  a b c")]
    last_doc = (
        dedup_substrings(make_documents_df(spark, rows), window_words=3)
        .where("doc_id = 3")
        .first()
    )
    assert (last_doc.text, last_doc.n_removed, list(map(tuple, last_doc.removed))) == (
        "é\tkept  ",
        10,
        [(2, 16), (22, 27)],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c"),
        (3, "a b c"),
        (3, "d e f"),
        (None, "a b c g"),
        (4, "z " * 300_000),
    ]
    deduped_df = dedup_substrings(
        with_conflicting_columns(make_documents_df(spark, rows), "N_Words"),
        window_words=3,
    )
    assert_conflicting_columns_preserved(deduped_df)
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "a b c", 3),
        (3, "a b c", 3),
        (3, "d e f", 3),
        (None, "g", 4),
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_words"), [*expected, (4, "z ", 300_000)]
    )


def test_empty_input(spark):
    assert dedup_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    columns, rows = run_sql(queries_sql.REPEATED_PASSAGES_SQL, data_root / "sf0.01")
    result_df = queries.repeated_passages(spark, str(data_root / "sf0.01"))
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)
