import random

import pytest

from tablewash.llm import queries
from tablewash.llm.line_dedup import dedup_lines
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(rows, max_edits, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        output_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            edit_limits = (
                max_edits * (min(len(line), len(seen_line)) >= min_chars)
                for seen_line in seen
            )
            if not line or not any(
                map(is_within_edit_distance, [line] * len(seen), seen, edit_limits)
            ):
                output_lines.append(raw_line)
            seen.update([line] if line else [])
        yield doc_id, "\n".join(output_lines)


def apply_random_edit(line, rng):
    position = rng.choice([0, len(line), len(line) // 2, rng.randrange(len(line) + 1)])
    return (
        line[:position]
        + rng.choice(["", "x", "😀"])
        + line[position + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (1, 1), (1, 6), (2, 5)])
def test_short_lines_match_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abcé ", k=rng.randint(0, 10))) for _ in range(400)]
    rows = [(doc_id, "\n".join(lines[doc_id::80])) for doc_id in range(80)]
    result_df = dedup_lines(
        make_documents_df(spark, rows), max_edits, min_chars
    ).select("doc_id", "text")
    assert_same_rows(result_df, brute_force_line_dedup(rows, max_edits, min_chars))


def test_long_lines_match_brute_force_without_broadcasts(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(2)
    lines = [generate_text(n_words, n_words) for n_words in (3, 10, 60, 700, 1500)] + [
        "a" * 5000
    ]
    for _ in range(300):
        lines.append(apply_random_edit(rng.choice(lines), rng))
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]
    assert_same_rows(
        dedup_lines(make_documents_df(spark, rows)).select("doc_id", "text"),
        brute_force_line_dedup(rows, 1, 10),
    )


def test_transposition_counts_as_two_edits_despite_shared_deletion_variant(spark):
    rows = [
        (1, "the quick brown fox"),
        (2, "the qiuck brown fox"),
        (3, "the qiuck brown box\n\nthe end"),
    ]
    result_df = dedup_lines(make_documents_df(spark, rows))
    assert_same_rows(
        result_df, [(*rows[0], 1, 0), (*rows[1], 1, 0), (3, "\nthe end", 2, 1)]
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\na"),
        (3, "a\na"),
        (3, "b"),
        (None, "a\r\nc"),
        (4, long_text),
        (5, f"{long_text}!"),
    ]
    result_df = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, rows), "n_removed")
    )
    assert_conflicting_columns_preserved(result_df)
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "a", 1),
        (3, "a", 1),
        (3, "b", 0),
        (None, "c", 1),
        (4, long_text, 0),
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed"), [*expected, (5, "", 1)]
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.deduplicated_lines(spark, f"{data_root}/sf0.001")
    assert_same_rows(
        result_df.select("doc_id", "text"), brute_force_line_dedup(rows, 1, 10)
    )
