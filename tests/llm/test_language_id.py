import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash.llm import queries
from tablewash.llm.language_id import NgramHasher, identify_languages, train
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

EXAMPLES = [
    ("the cat, THE hat", "en"),
    ("then that", "en"),
    ("die Tür ist zu", "de"),
    ("да и нет", "ru"),
]


def make_labelled_df(spark, rows):
    return table(spark, "text string, lang string", rows).repartition(2)


def extract_ngrams(text):
    padded = re.sub(r"[\x00-`{-\x7f]+", " ", f" {text.lower()} ")
    return [
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    ]


def predict_naive_bayes(text):
    vocabulary = {ngram for example, _ in EXAMPLES for ngram in extract_ngrams(example)}
    scores = {}
    for language, n_texts in Counter(language for _, language in EXAMPLES).items():
        counts = Counter(
            ngram
            for example, label in EXAMPLES
            if label == language
            for ngram in extract_ngrams(example)
        )
        smoothed_total = counts.total() + 0.1 * len(vocabulary)
        scores[language] = n_texts * math.prod(
            (counts[g] + 0.1) / smoothed_total
            for g in extract_ngrams(text)
            if g in vocabulary
        )
    best_language = max(scores, key=scores.get)
    letters = list(filter(str.isalpha, text.lower()))
    return best_language, scores[best_language] / sum(scores.values()) * sum(
        map(vocabulary.__contains__, letters)
    ) / len(letters)


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    model = train(
        make_labelled_df(
            spark, [*EXAMPLES, (None, "xx"), ("123", "xx"), ("zu zu", None)]
        ),
        NgramHasher(bits=22),
    )
    texts = ["t", "e", "i", "HAT!", "Tü", "нет", "st he", "q", "the 猫猫猫"]
    for row in identify_languages(
        make_documents_df(spark, enumerate(texts), n_partitions=1), model
    ).collect():
        language, score = predict_naive_bayes(row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, rel=1e-4))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 ²"),
        (4, "the"),
        (4, "the"),
        (None, "the " * 1000 + "die Tür " * 200_000),
    ]
    result_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "SCORE"),
        train(make_labelled_df(spark, EXAMPLES)),
    )
    assert_conflicting_columns_preserved(result_df)
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "en", 1),
        (4, "en", 1),
        (None, "de", 1),
    ]
    assert_same_rows(
        result_df.select("doc_id", "lang_pred", F.round("score", 2)), expected
    )


def test_breaks_language_ties_alphabetically(spark):
    model = train(make_labelled_df(spark, [("same", "b"), ("same", "a")]))
    assert_same_rows(
        identify_languages(make_documents_df(spark, [(1, "same")]), model),
        [(1, "same", "a", 0.5)],
    )


def test_handles_empty_training_or_prediction_input(spark):
    assert_same_rows(
        identify_languages(
            make_documents_df(spark, [(1, "a")]), train(make_labelled_df(spark, []))
        ),
        [(1, "a", "und", 0)],
    )
    assert (
        identify_languages(
            make_documents_df(spark, []), train(make_labelled_df(spark, EXAMPLES))
        ).collect()
        == []
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="More than 2 languages"):
        train(make_labelled_df(spark, EXAMPLES), NgramHasher(bits=25))


def test_query_is_accurate_on_held_out_documents_with_corrupted_labels(
    spark, data_root, tmp_path
):
    docs = (
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text", "lang")
        .collect()
    )
    true_labels = {
        doc_id: lang
        for doc_id, _, lang in docs
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_rows = [
        (doc_id, text, "xx" if doc_id in true_labels else lang)
        for doc_id, text, lang in docs
    ]
    table(spark, "doc_id long, text string, lang string", corrupted_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path)).where("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == true_labels.keys()
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(true_labels)
