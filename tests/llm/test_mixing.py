import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm import queries
from tablewash.llm.domain_classifier import train_domain_classifier
from tablewash.llm.mixing import fit_mixture, mix_to_targets, resample
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"web": "th he in", "code": "fn if do", "books": "ye ol de"}


def make_posteriors_df(spark, n_tokens, posteriors):
    rows = zip(np.asarray(n_tokens).tolist(), np.asarray(posteriors, float).tolist())
    return table(spark, "n_tokens long, posteriors array<double>", rows).repartition(3)


def labels(spark, rows):
    return table(spark, "doc_id long, domain string", rows)


@pytest.fixture(scope="module")
def corpus(spark):
    domains = ["web"] * 400 + ["code"] * 150 + ["books"] * 50
    rows = [
        (doc_id, generate_text(doc_id, 20 + doc_id % 40, SYLLABLES[domain]), domain)
        for doc_id, domain in enumerate(domains)
    ]
    return table(spark, "doc_id long, text string, domain string", rows)


@pytest.fixture(scope="module")
def classifier(corpus):
    return train_domain_classifier(corpus, corpus, max_examples=200)


def test_meets_feasible_targets_with_soft_domain_assignments(spark):
    rng = np.random.default_rng(6)
    n_tokens = rng.integers(1, 1000, 2000)
    posteriors = rng.dirichlet([0.6, 0.3, 0.1], 2000)
    mixture = fit_mixture(
        make_posteriors_df(spark, n_tokens, posteriors),
        np.array([3.0, 4.0, 3.0]),
        total_tokens=500_000,
    )
    rates = mixture.rates(posteriors)
    assert rates.min() == 0 and rates.max() <= 4
    assert rates * n_tokens @ posteriors == pytest.approx(
        [150_000, 200_000, 150_000], abs=50
    )


def test_infeasible_targets_yield_closest_feasible_mixture(spark):
    mixture = fit_mixture(
        make_posteriors_df(spark, [900, 100], np.eye(2)),
        np.array([1.0, 1.0]),
        max_rate=2,
    )
    assert mixture.rates(np.eye(2)) == pytest.approx([5 / 9, 2], rel=1e-3)
    assert (*mixture.target_tokens, *mixture.expected_tokens) == pytest.approx(
        [500, 500, 500, 200], rel=1e-3
    )


def test_resampled_token_shares_match_targets_by_true_domain(corpus, classifier):
    mixed_df = mix_to_targets(
        corpus, classifier, {"web": 3, "code": 5, "books": 2, "unheard of": 7}
    )
    token_counts = dict(resample(mixed_df).groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: n_tokens / sum(token_counts.values())
        for domain, n_tokens in token_counts.items()
    }
    assert shares == pytest.approx({"web": 0.3, "code": 0.5, "books": 0.2}, abs=0.04)


def test_handles_edge_case_rows(spark, classifier):
    web_text = generate_text(1, 50_000, SYLLABLES["web"])
    code_text = generate_text(2, 100_000, SYLLABLES["code"])
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(1, None), (2, " "), (3, web_text), (3, web_text), (None, code_text)],
        ),
        "rate",
        "copy",
    )
    mixed_df = mix_to_targets(docs_df, classifier, {"web": 1})
    assert_conflicting_columns_preserved(resample(mixed_df))
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 50_000, 2),
        (3, 50_000, 2),
        (None, 100_000, 0),
    ]
    assert_same_rows(
        mixed_df.select("doc_id", "n_tokens", F.round("rate", 1)), expected
    )


def test_mixture_is_unchanged_without_usable_labels(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "c"), (3, None), (None, "d")])
    empty_classifier = train_domain_classifier(
        docs_df, labels(spark, [(1, None), (3, "web"), (None, "web"), (9, "web")])
    )
    result_df = mix_to_targets(docs_df, empty_classifier, {"web": 1}).select(
        "doc_id", "n_copies"
    )
    assert_same_rows(result_df, [(1, 1), (2, 1), (3, 0), (None, 1)])


def test_handles_empty_input(spark, classifier):
    assert (
        train_domain_classifier(make_documents_df(spark, []), labels(spark, [])).domains
        == ()
    )
    assert (
        resample(
            mix_to_targets(make_documents_df(spark, []), classifier, {"web": 1})
        ).collect()
        == []
    )


def test_query_meets_targets_and_is_accurate_on_held_out_labels(
    spark, data_root, tmp_path
):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    labels_df.where("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    rates_pdf = (
        queries.mixing_rates(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    posteriors = rates_pdf[[f"p_{domain}" for domain in queries.DOMAIN_TARGETS]]
    shares = (
        (rates_pdf.rate * rates_pdf.n_tokens) @ posteriors / rates_pdf.n_tokens.sum()
    )
    assert list(shares) == pytest.approx(
        list(queries.DOMAIN_TARGETS.values()), abs=1e-3
    )

    held_out = queries.derive_domain_labels(labels_df.where("doc_id % 4 = 0")).collect()
    predictions = posteriors.idxmax(axis=1)
    for domain in queries.DOMAIN_TARGETS:
        assert (
            np.mean(
                [
                    predictions[doc_id] == f"p_{domain}"
                    for doc_id, true_domain in held_out
                    if true_domain == domain
                ]
            )
            >= 0.8
        )
