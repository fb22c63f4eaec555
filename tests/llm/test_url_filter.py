import random

import numpy as np
import pytest

from tablewash.llm import queries, url_filter
from tablewash.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    compute_host_reputations,
    classify_urls,
)
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return table(
        spark,
        "page_id long, url string, html string",
        [(i, *row) for i, row in enumerate(rows)],
    )


def make_links_html(*hosts):
    return "".join(f'<a class="out" href="https://{host}/">there</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    expected = {
        "https://A.Example.NET/en/1?x=/de/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "https://notexample.net/en/1": ("notexample.net", "/en/1", "net/", BLOCK),
        "https://bare.net?to=http://org/fr/": ("bare.net", "", None, ALLOW),
        "https://planet/": ("planet", "/", None, ALLOW),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    make_pages_df(spark, [(url, None) for url in expected]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row[1:5] for row in actual] == list(expected.values())


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = (
        "<A HREF=//B.test>1</a><a\nhref = 'http://c.test?x'>2</a><a href='/own'>3</a><a href='https://a.test/'>4</a>"
        f"<!-- {make_links_html('hidden.test')} --><script>{make_links_html('code.test')}</script><a data-href='//data.test'>5</a>"
    )
    links_df = extract_host_links(
        make_pages_df(spark, [("http://a.test/", html)] * 2 + [(None, html)])
    )
    assert_same_rows(links_df, [("a.test", "b.test"), ("a.test", "c.test")])


def test_reputations_match_exact_pagerank_solution(
    spark, nothing_fits_a_broadcast, monkeypatch
):
    monkeypatch.setattr(url_filter, "_TARGETS_PER_ROW", 4)
    rng, n_hosts, damping = random.Random(5), 30, 0.5
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(50)} | {
        (i, 0) for i in range(1, 20)
    }
    seeds = [(1, ALLOW), (2, ALLOW), (2, ALLOW), (0, BLOCK)]
    links_df = table(
        spark, "source string, target string", [tuple(map(str, edge)) for edge in edges]
    )
    seeds_df = table(
        spark,
        "host string, verdict string",
        [(str(host), verdict) for host, verdict in seeds],
    )
    actual = np.zeros((n_hosts, 2))
    for host, *scores in compute_host_reputations(
        links_df, seeds_df, damping
    ).collect():
        actual[int(host)] = scores

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[*zip(*edges)] = 1
    for scores, verdict, matrix in zip(
        actual.T, (ALLOW, BLOCK), (adjacency, adjacency.T)
    ):
        restart = np.array([(host, verdict) in seeds for host in range(n_hosts)], float)
        transitions = np.where(matrix.any(axis=1, keepdims=True), matrix, restart)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T / transitions.sum(axis=1), restart
        )
        assert scores == pytest.approx(expected / expected.sum(), abs=1e-3)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    links = {
        "good": ["news"],
        "news": ["farm"],
        "farm": ["spam"],
        "shill": ["spam"],
        "feeder": ["shill"],
        "spam": ["victim"],
        "victim": [],
        "listed": [],
        "island": [],
    }
    rows = [
        (f"http://{host}/", make_links_html(*targets))
        for host, targets in links.items()
    ] + [("http://shill/ok/", "")]
    rules = [
        UrlRule(ALLOW, "good"),
        UrlRule(BLOCK, "spam"),
        UrlRule(ALLOW, "shill", "/ok/"),
    ]
    seeds_df = table(
        spark, "host string, verdict string", [("Listed", BLOCK), (None, BLOCK)]
    )
    blocked = (
        classify_urls(make_pages_df(spark, rows), rules, seeds_df)
        .where("verdict = 'block'")
        .collect()
    )
    assert {row.url for row in blocked} == {
        f"http://{host}/" for host in ("spam", "shill", "feeder", "listed")
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "http://a/", "<!--" * 100_000),
        (1, "http://b/", "x" * 1_000_000 + make_links_html("a")),
        (1, "", ""),
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows),
        "host",
        "rule",
        "verdict",
    )
    classified_df = classify_urls(pages_df, [UrlRule(BLOCK, "a"), UrlRule(ALLOW, "a")])
    assert_conflicting_columns_preserved(classified_df)
    expected = [
        (None, "a", "a/", BLOCK),
        (1, "b", None, BLOCK),
        (1, "", None, ALLOW),
    ] * 2
    assert_same_rows(
        classified_df.select("page_id", "host", "rule", "verdict"), expected
    )


def test_empty_input_and_empty_rules(spark):
    assert classify_urls(make_pages_df(spark, []), queries.URL_RULES).collect() == []
    assert (
        classify_urls(make_pages_df(spark, [("http://a/", make_links_html("b"))]), [])
        .first()
        .verdict
        == ALLOW
    )
