"""Parquet-to-Parquet CLI with one subcommand per corpus operator: `python -m tablewash.llm <command> --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.llm import language_id
from tablewash.llm.decontamination import LeakSettings, decontaminate
from tablewash.llm.domain_classifier import train_domain_classifier
from tablewash.llm.html_extraction import extract_main_text
from tablewash.llm.line_dedup import dedup_lines
from tablewash.llm.mixing import mix_to_targets, resample
from tablewash.llm.nearest_neighbours import find_nearest_neighbours
from tablewash.llm.secret_scan import BlobLedger, scan_for_secrets
from tablewash.llm.simhash_dedup import drop_near_duplicates
from tablewash.llm.substring_dedup import dedup_substrings
from tablewash.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tablewash.session import build_session
from tablewash.workspace import exists


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    spark = build_session(settings=dict(args.conf))
    # Fail fast: operators do most of their work before the write would reject an existing output path.
    if exists(spark, args.output):
        raise SystemExit(f"{args.output} exists already")
    args.command(spark.read.parquet(args.input), args).write.parquet(args.output)


def _filter_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Classify each page (url, html) by the longest matching rule or by host reputation."""
    rules = [
        UrlRule(verdict, *host_and_path)
        for verdict in (BLOCK, ALLOW)
        for host_and_path in getattr(args, verdict)
    ]
    return classify_urls(
        pages,
        rules,
        pages.sparkSession.read.parquet(args.seeds) if args.seeds else None,
    )


def _extract_html(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Extract the main text from each page (page_id, url, html)."""
    return extract_main_text(pages)


def _identify_languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Label each text with its most likely language and a score."""
    training_df = docs.sparkSession.read.parquet(args.examples or args.input)
    return language_id.identify_languages(docs, language_id.train(training_df))


def _scan_secrets(versions: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find credential spans in each text, scanning only content not already in the ledger."""
    return scan_for_secrets(versions, BlobLedger(versions.sparkSession, args.ledger))


def _dedup_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove near-duplicates of earlier lines from documents (doc_id, text)."""
    return dedup_lines(docs, args.max_edits)


def _dedup_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document (doc_id, text) from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, max_distance=args.max_distance)


def _dedup_substrings(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove duplicates of earlier passages from documents (doc_id, text)."""
    return dedup_substrings(docs, args.window_words)


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove documents (doc_id, text) that contain a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontaminate(
        docs, benchmark, LeakSettings(min_similarity=args.min_similarity)
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Resample documents (doc_id, text) to match each domain's target share of tokens."""
    classifier = train_domain_classifier(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    targets = dict(args.targets)
    if unknown_domains := sorted(targets.keys() - classifier.domains):
        raise SystemExit(
            f"No example of these domains was learned: {', '.join(unknown_domains)}"
        )
    return resample(mix_to_targets(docs, classifier, targets, args.total_tokens))


def _find_nearest_neighbours(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the nearest vectors (vec_id, embedding) for each query."""
    queries = vectors.sparkSession.read.parquet(args.queries)
    return find_nearest_neighbours(vectors, queries, args.neighbours, args.recall)


def _parse_host_and_path(rule: str) -> tuple[str, str]:
    host, _, path = rule.partition("/")
    if not host or host.endswith(":"):
        raise argparse.ArgumentTypeError(
            f"{rule} is no host with an optional path, such as example.com/de/"
        )
    return host.lower(), f"/{path}"


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_domain_weight(text: str) -> tuple[str, float]:
    domain, weight = _parse_key_value(text)
    return domain, float(weight)


_URL_RULE_OPTION = {
    "type": _parse_host_and_path,
    "nargs": "+",
    "action": "extend",
    "default": [],
}

_OPTIONS = {
    "input": {"required": True, "help": "path or URI of a Parquet table"},
    "output": {"required": True, "help": "new folder for the result"},
    "allow": {
        **_URL_RULE_OPTION,
        "help": "hosts to allow with their subdomains, or paths on them, such as example.net/en/",
    },
    "block": {**_URL_RULE_OPTION, "help": "hosts or paths to block"},
    "seeds": {"help": "table of further trusted and blocked hosts (host, verdict)"},
    "examples": {"help": "table to learn from (text, lang); by default the input"},
    "ledger": {
        "required": True,
        "help": "folder that remembers earlier scans; made if absent",
    },
    "max-edits": {
        "type": int,
        "default": 1,
        "help": "characters by which a repeated line may differ",
    },
    "max-distance": {
        "type": int,
        "default": 2,
        "help": "bits by which linked fingerprints may differ",
    },
    "window-words": {
        "type": int,
        "default": 20,
        "help": "words in the shortest passage that is cut",
    },
    "benchmark": {"required": True, "help": "table of the items (item_id, text)"},
    "min-similarity": {
        "type": float,
        "default": LeakSettings.min_similarity,
        "help": "of a passage and an item",
    },
    "labels": {
        "required": True,
        "help": "table of some documents' domains (doc_id, domain)",
    },
    "targets": {
        "type": _parse_domain_weight,
        "nargs": "+",
        "required": True,
        "help": "weights, such as web=3 code=1",
    },
    "total-tokens": {
        "type": float,
        "help": "size of the mix; by default that of the input",
    },
    "queries": {"required": True, "help": "table of the queries (vec_id, embedding)"},
    "neighbours": {
        "type": int,
        "default": 10,
        "help": "how many to find for each query",
    },
    "recall": {
        "type": float,
        "default": 0.96,
        "help": "share of the true neighbours to find",
    },
    "conf": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "help": "a Spark setting, as key=value",
    },
}

_COMMANDS = {
    "filter-urls": (_filter_urls, ["allow", "block", "seeds"]),
    "extract-html": (_extract_html, []),
    "identify-languages": (_identify_languages, ["examples"]),
    "scan-secrets": (_scan_secrets, ["ledger"]),
    "dedup-lines": (_dedup_lines, ["max-edits"]),
    "dedup-documents": (_dedup_documents, ["max-distance"]),
    "dedup-substrings": (_dedup_substrings, ["window-words"]),
    "decontaminate": (_decontaminate, ["benchmark", "min-similarity"]),
    "mix": (_mix, ["labels", "targets", "total-tokens"]),
    "nearest": (_find_nearest_neighbours, ["queries", "neighbours", "recall"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tablewash.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ["input", "output", *options, "conf"]:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
