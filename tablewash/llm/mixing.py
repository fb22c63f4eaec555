"""Resample a corpus to target token proportions per domain, using soft domain assignments.

A document with t tokens, domain posterior p and sampling rate r contributes an expected t * p * r
tokens to that domain. The rates minimise the sum over all domains of

    (expected tokens - target tokens) ** 2 / corpus tokens in the domain

subject to 0 <= r <= max_rate, using projected gradient descent. Each step is one Spark job that
evaluates several step sizes and returns a total per step size and domain. A document's gradient is the
dot product of its posteriors and a per-domain vector, so tasks recompute rates from the step history
instead of storing them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.domain_classifier import DomainClassifier
from tablewash.llm.frames import (
    stash_columns,
    restore_columns,
    deterministic_uniform,
    to_valid_utf8,
)
from tablewash.workspace import stage

# With documents weighted by token count, a step size of 1 never increases the error.
_STEP_SIZES = 2.0 ** np.arange(0, 12, 0.5)


@dataclass(frozen=True)
class Mixture:
    """Fitted model that maps a document's domain posteriors to its sampling rate.

    Attributes:
        target_tokens, expected_tokens: Token counts per domain. They differ where targets are infeasible.
        first_rate: Initial sampling rate for all documents.
        steps: For each step, the rate decrement per domain for a document entirely in that domain.
    """

    target_tokens: np.ndarray
    expected_tokens: np.ndarray
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = (rates - posteriors @ step).clip(0, self.max_rate)
        return rates

    def rate(self, posteriors: Column) -> Column:
        """Compute `rates` as a Column expression, avoiding a second Python worker in tasks that also classify."""

        def apply_step(rate: Column, step: Column) -> Column:
            decrement = sum(
                (
                    posteriors[domain] * step[domain]
                    for domain in range(len(self.target_tokens))
                ),
                F.lit(0.0),
            )
            return F.least(
                F.greatest(rate - decrement, F.lit(0.0)), F.lit(float(self.max_rate))
            )

        steps = F.lit([step.tolist() for step in self.steps]).cast(
            "array<array<double>>"
        )
        return F.aggregate(steps, F.lit(float(self.first_rate)), apply_step)


def mix_to_targets(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens`, per-domain `posteriors`, the sampling `rate` and `n_copies` to each row of `docs`.

    `n_copies` is the rate stochastically rounded using a hash of `doc_id`, text and `seed`, so its
    expected value equals the rate. Null or empty texts have no tokens and a rate of 0. Duplicate rows
    are each counted and get the same result. Existing columns with the output names are overwritten,
    and empty input produces empty output.

    Args:
        targets: Relative weight per domain. Omitted domains have a target of zero. Weights of domains
            unknown to the classifier are redistributed among the rest; if none remain, the mix is unchanged.
        total_tokens: Target token count of the mix. Defaults to the token count of `docs`.
        max_rate: Maximum expected number of copies of a document in the mix.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("Target weights cannot be negative")
    membership = classifier.memberships(docs.sparkSession, to_valid_utf8())
    weights = np.array([targets.get(domain, 0) for domain in classifier.domains], float)
    mixture = fit_mixture(
        docs.select(membership.alias("member")).select("member.*"),
        weights,
        total_tokens,
        max_rate,
    )

    rate = F.when(
        F.col("member.n_tokens") > 0, mixture.rate(F.col("member.posteriors"))
    ).otherwise(0.0)
    docs_with_rate = stash_columns(
        docs,
        member=membership,
        draw=deterministic_uniform(F.lit(seed), "doc_id", to_valid_utf8()),
    ).withColumn("rate", rate)
    domains = F.lit(list(classifier.domains)).cast("array<string>")
    return restore_columns(
        docs_with_rate,
        docs,
        n_tokens=F.col("member.n_tokens"),
        posteriors=F.map_from_arrays(domains, F.col("member.posteriors")),
        rate=F.col("rate"),
        n_copies=F.floor(F.col("rate") + F.col("draw")),
    )


def resample(docs: DataFrame) -> DataFrame:
    """Repeat each row `n_copies` times, adding a 1-based `copy` index."""
    sampled = stash_columns(docs, n_copies=F.col("n_copies")).where(
        F.col("n_copies") > 0
    )
    return restore_columns(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies"))),
        docs,
        copy=F.col("copy"),
    )


def fit_mixture(
    memberships: DataFrame,
    weights: np.ndarray,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    min_improvement: float = 0.01,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates to `memberships`, which has `n_tokens` and `posteriors` ordered like `weights`.

    Gradient descent converges when every domain is within `tolerance` * total tokens of its target. If
    `max_rate` or multi-domain documents make that infeasible, it stops once the relative error reduction
    falls below `min_improvement`. Continuing would make rates diverge over tiny differences in posteriors.
    """
    memberships = stage(memberships.where(F.col("n_tokens") > 0).hint("rebalance"))
    zeros = np.zeros_like(weights)
    (corpus_tokens,) = _compute_expected_tokens(
        memberships, Mixture(zeros, zeros, 1.0, 1.0), zeros[None]
    )
    if not corpus_tokens.sum():
        return Mixture(zeros, zeros, min(1.0, max_rate), max_rate)

    target_total = corpus_tokens.sum() if total_tokens is None else total_tokens
    target_weights = weights if weights.sum() else corpus_tokens
    initial_rate = min(target_total / corpus_tokens.sum(), max_rate)
    mixture = Mixture(
        target_total * target_weights / target_weights.sum(),
        corpus_tokens * initial_rate,
        initial_rate,
        max_rate,
    )
    scale = np.divide(
        1, corpus_tokens, out=np.zeros_like(corpus_tokens), where=corpus_tokens > 0
    )
    for _ in range(max_steps):
        residuals = mixture.expected_tokens - mixture.target_tokens
        if np.abs(residuals).max() <= tolerance * target_total:
            break
        candidate_steps = np.outer(_STEP_SIZES, residuals * scale)
        candidate_tokens = _compute_expected_tokens(
            memberships, mixture, candidate_steps
        )
        errors = (candidate_tokens - mixture.target_tokens) ** 2 @ scale
        if errors.min() >= (1 - min_improvement) * (residuals**2 @ scale):
            break
        best_index = errors.argmin()
        mixture = replace(
            mixture,
            expected_tokens=candidate_tokens[best_index],
            steps=(*mixture.steps, candidate_steps[best_index]),
        )
    return mixture


def _compute_expected_tokens(
    memberships: DataFrame, mixture: Mixture, candidate_steps: np.ndarray
) -> np.ndarray:
    """Return the expected tokens per domain for each candidate next step of `mixture`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros_like(candidate_steps)
        for batch in batches:
            n_tokens = batch["n_tokens"].to_numpy()
            posteriors = (
                batch["posteriors"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), candidate_steps.shape[1])
            )
            rates = (mixture.rates(posteriors) - candidate_steps @ posteriors.T).clip(
                0, mixture.max_rate
            )
            partial_sums += rates * n_tokens @ posteriors
        yield pa.record_batch(
            {"cell": np.arange(partial_sums.size), "tokens": partial_sums.ravel()}
        )

    cell_totals = (
        memberships.mapInArrow(aggregate_partition, "cell long, tokens double")
        .groupBy("cell")
        .sum("tokens")
        .collect()
    )
    return np.array(
        [tokens for _, tokens in sorted(cell_totals)] or np.zeros(candidate_steps.size)
    ).reshape(candidate_steps.shape)
