import pytest

from tablewash.llm.cli import main
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import generate_text

DOCS = "doc_id long, text string"
PAGES = "page_id long, url string, html string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that writes each keyword's (schema, rows) to Parquet and passes the path as that option."""

    def run_command(command, **tables):
        for option, (schema, rows) in tables.items():
            table(spark, schema, rows).write.parquet(f"{tmp_path}/{option}")
        main(
            [
                *command.split(),
                *(f"--{option}={tmp_path}/{option}" for option in (*tables, "output")),
            ]
        )
        return spark.read.parquet(f"{tmp_path}/output")

    return run_command


def test_filter_urls_applies_rules_and_seeds(run):
    urls = [
        "http://example.net/",
        "http://example.net/en/a",
        "http://example.org/",
        "http://example.com/",
    ]
    pages = PAGES, [(page_id, url, None) for page_id, url in enumerate(urls)]
    seeds = "host string, verdict string", [("example.org", "block")]
    result_df = run(
        "filter-urls --block NET --allow example.net/en/", input=pages, seeds=seeds
    )
    expected = [
        (0, "net/", "block"),
        (1, "example.net/en/", "allow"),
        (2, None, "block"),
        (3, None, "allow"),
    ]
    assert_same_rows(result_df.select("page_id", "rule", "verdict"), expected)


def test_extract_html_returns_article_text(run):
    pages = PAGES, [
        (
            1,
            "http://example.org/",
            "<nav>Home</nav><article><p>Salt &amp; pepper</p></article>",
        )
    ]
    assert run("extract-html", input=pages).first().text == "Salt & pepper"


def test_identify_languages_trains_on_examples_table(run):
    examples = "text string, lang string", [
        (generate_text(1, 50), "en"),
        (generate_text(2, 50, "ka ko ku"), "fi"),
    ]
    assert (
        run("identify-languages", input=(DOCS, [(1, "kuka koko")]), examples=examples)
        .first()
        .lang_pred
        == "fi"
    )


def test_scan_secrets_reports_findings_and_writes_ledger(spark, run, tmp_path):
    # This is a dummy credential.
    result_df = run(
        f"scan-secrets --ledger {tmp_path}/ledger",
        input=(DOCS, [(1, "secret=made-up")]),
    )
    assert result_df.first().findings == [("assign", 0, 14)]
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 1


@pytest.mark.parametrize(
    ("command", "texts"),
    [
        ("dedup-lines --max-edits 0", ["one two three", "", "one two three!"]),
        ("dedup-documents --max-distance 64", ["one two three"]),
        ("dedup-substrings --window-words 2", ["one two three", "", "three!"]),
    ],
)
def test_dedup_commands_respect_threshold_options(run, command, texts):
    docs = DOCS, enumerate(["one two three", "one two three", "one two three!"])
    assert_same_rows(
        run(command, input=docs).select("doc_id", "text"), enumerate(texts)
    )


def test_decontaminate_drops_documents_containing_benchmark_items(run):
    docs = [(1, generate_text(1, 20)), (2, generate_text(2, 20))]
    items = ("item_id long, text string", [(7, generate_text(1, 20))])
    assert_same_rows(
        run("decontaminate", input=(DOCS, docs), benchmark=items), docs[1:]
    )


def test_mix_resamples_to_total_tokens(run):
    labels = "doc_id long, domain string", [(1, "web")]
    mixed_df = run(
        "mix --targets web=1 --total-tokens 6",
        input=(DOCS, [(1, "a b")]),
        labels=labels,
    )
    assert_same_rows(mixed_df.select("doc_id", "copy"), [(1, 1), (1, 2), (1, 3)])


def test_mix_rejects_unknown_domain(run):
    with pytest.raises(SystemExit, match="wbe"):
        run(
            "mix --targets wbe=1",
            input=(DOCS, [(1, "a b")]),
            labels=("doc_id long, domain string", [(1, "web")]),
        )


def test_nearest_accepts_separate_queries_table(run):
    vectors = (VECTORS_SCHEMA, [(1, [1.0]), (2, [5.0])])
    queries = (VECTORS_SCHEMA, [(9, [4.0])])
    assert_same_rows(
        run("nearest --neighbours 1", input=vectors, queries=queries), [(9, 1, 2, 1.0)]
    )


def test_rejects_existing_output_path_before_reading_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(
            ["extract-html", "--input", f"{tmp_path}/absent", "--output", str(tmp_path)]
        )


def test_filter_urls_rejects_rule_with_scheme(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "filter-urls",
                "--input",
                "pages",
                "--output",
                "judged",
                "--block",
                "https://example.net/",
            ]
        )
    assert "is no host" in capsys.readouterr().err
