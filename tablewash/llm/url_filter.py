"""Page classification by URL rules, falling back to the host's reputation in the link graph.

Trust propagates along links from trusted hosts (Gyöngyi et al., "Combating Web Spam with TrustRank",
2004), and distrust propagates backwards from blocked hosts (Krishnan and Raj, 2006), since good sites
rarely link to bad ones. Both scores are personalised PageRank, computed in the same joins.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.frames import (
    ascii_lower,
    stash_columns,
    salted_join,
    restore_columns,
    to_valid_utf8,
)
from tablewash.operators.group_lookup import GROUP_ROWS, count_rows_per_group
from tablewash.workspace import checkpoint_with_metrics, observe_metrics, stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Comments and scripts also match, with an empty capture group, so that links inside them are skipped.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+))"""
)

_TARGETS_PER_ROW = 10_000


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if `url` is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct host-to-host links as `source` and `target`, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(to_valid_utf8("html"), F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host(to_valid_utf8("url")).alias("source"),
        F.explode(targets).alias("target"),
    )
    links = links.withColumn("target", ascii_lower(F.col("target")))
    return links.where("source != '' AND target != '' AND source != target").distinct()


def compute_host_reputations(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from a seed. Each score sums to 1, or is all 0.

    A score is the fraction of time that a random walk spends on the host. At each step the walk follows
    a link with probability `damping`. Otherwise, or at a dangling node, it restarts from a seed.

    Args:
        links: Distinct pairs of `source` and `target` hosts.
        seeds: `host` and its `verdict`: allow for trusted hosts, block for blocked hosts.
        tolerance: Iteration stops once the residual mass is at most this fraction of the initial mass.
    """
    adjacency = _build_adjacency_lists(links)
    valid_seeds = seeds.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select("verdict", "host")
    state = valid_seeds.distinct().withColumns(
        {"visits": F.lit(1.0), "moving": F.lit(1.0)}
    )
    sum_exprs = {
        f"{verdict}_{name}": F.zeroifnull(
            F.sum(F.when(F.col("verdict") == verdict, F.col(name)))
        )
        for verdict in (ALLOW, BLOCK)
        for name in ("visits", "moving")
    }
    state, initial_totals = checkpoint_with_metrics(state, **sum_exprs)
    totals = initial_totals
    while any(
        totals[f"{verdict}_moving"] > tolerance * initial_totals[f"{verdict}_moving"]
        for verdict in (ALLOW, BLOCK)
    ):
        mass_per_edge = damping * F.col("moving") / F.col("degree")
        frontier = state.where(F.col("moving") > 0).join(adjacency, ["verdict", "host"])
        contributions = frontier.select(
            "verdict", F.explode("targets"), mass_per_edge, mass_per_edge
        )
        grouped = (
            state.withColumn("moving", F.lit(0.0))
            .union(contributions)
            .groupBy("verdict", "host")
        )
        next_state = grouped.agg(
            F.sum("visits").alias("visits"), F.sum("moving").alias("moving")
        )
        state, totals = checkpoint_with_metrics(next_state, **sum_exprs)
    trust, distrust = (
        sum_exprs[f"{verdict}_visits"] / (totals[f"{verdict}_visits"] or 1)
        for verdict in (ALLOW, BLOCK)
    )
    return state.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust` to every row of `pages`.

    The longest rule that matches `url` sets the verdict, with ties broken by list order. If none matches,
    `rule` is null and the page is blocked if its host's distrust exceeds its trust and is at least
    `min_distrust`. A host is a trusted or blocked seed if the rules give over half of its pages that verdict.

    A null or malformed URL has an empty host, which has no reputation and is allowed. A null `html`
    has no links. Duplicate rows are preserved and add no extra links, and empty input gives empty
    output. Existing columns with the same names as the added ones are overwritten.

    Args:
        seeds: Additional seeds with `host` and `verdict` columns, such as a blocklist of any size.
        min_distrust: Blocking threshold, as a multiple of the uniform score (1 / number of hosts in `pages`).
    """
    url = to_valid_utf8("url")
    parsed = stash_columns(
        pages, host=extract_host(url), path=extract_path(url)
    ).withColumn("rule", _longest_matching_rule(rules))
    verdict_counts = (
        F.count_if(F.col("rule.verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    host_counts = parsed.groupBy("host").agg(
        F.count("*").alias(GROUP_ROWS), *verdict_counts
    )
    has_host = F.col("host") != ""
    observed, metrics = observe_metrics(host_counts, n_hosts=F.count_if(has_host))
    hosts = stage(observed)

    majority_verdict = F.coalesce(
        *(
            F.when(2 * F.col(verdict) > F.col(GROUP_ROWS), verdict)
            for verdict in (ALLOW, BLOCK)
        )
    )
    all_seeds = hosts.where(has_host).select("host", majority_verdict.alias("verdict"))
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(ascii_lower(F.col("host")), "verdict"))
    reputations = compute_host_reputations(
        extract_host_links(pages), all_seeds, damping, tolerance
    )

    scored_pages = salted_join(
        parsed,
        hosts.select("host", GROUP_ROWS).join(reputations, "host", "left"),
        ["host"],
        "left",
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    is_distrusted = (distrust > trust) & (
        distrust * metrics.get["n_hosts"] >= min_distrust
    )
    return restore_columns(
        scored_pages,
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce(
            "rule.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
        ),
        trust=trust,
        distrust=distrust,
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule that matches `host` and `path`, or null."""
    match_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*match_exprs, F.lit(None)).cast(
        "struct<name string, verdict string>"
    )


def _build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Build `degree` and `targets` per `verdict` and `host`, following links for allow and reversing them for block.

    A high-degree host's targets are split across rows, to limit row size and join skew as the graph grows.
    """
    directions = F.stack(
        F.lit(2), F.lit(ALLOW), "source", "target", F.lit(BLOCK), "target", "source"
    )
    edges = stage(links).select(directions.alias("verdict", "host", "target"))
    join_keys = ["verdict", "host"]
    edges = salted_join(
        edges,
        count_rows_per_group(edges, join_keys).withColumn("degree", F.col(GROUP_ROWS)),
        join_keys,
    )
    shard_id = F.pmod(
        F.xxhash64("target"), F.ceil(F.col("degree") / _TARGETS_PER_ROW)
    ).alias("portion")
    return stage(
        edges.groupBy(*join_keys, "degree", shard_id).agg(
            F.collect_list("target").alias("targets")
        )
    )
