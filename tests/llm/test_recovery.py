"""Check that every operator returns the same result when each task reading its input fails once and is retried."""

import pytest
from pyspark.sql import functions as F

from tablewash.llm import language_id, queries
from tablewash.llm.decontamination import decontaminate
from tablewash.llm.html_extraction import extract_main_text
from tablewash.llm.line_dedup import dedup_lines
from tablewash.llm.nearest_neighbours import find_nearest_neighbours
from tablewash.llm.secret_scan import BlobLedger, scan_for_secrets
from tablewash.llm.simhash_dedup import find_near_duplicate_groups
from tablewash.llm.substring_dedup import dedup_substrings
from tablewash.llm.url_filter import classify_urls
from tablewash.sources.tables import read_table
from tablewash.workspace import make_temp_folder_uri
from tests.helpers import assert_same_rows, fail_first_attempt_after_output

OPERATORS = {
    "url filter": lambda read: classify_urls(read("pages"), queries.URL_RULES),
    "html extraction": lambda read: extract_main_text(read("pages")),
    "language": lambda read: language_id.identify_languages(
        read("documents"), language_id.train(read("documents"))
    ),
    "secrets": lambda read: scan_for_secrets(
        docs_df := read("documents"), make_ledger(docs_df.sparkSession)
    ),
    "lines": lambda read: dedup_lines(read("documents")),
    "near copies": lambda read: find_near_duplicate_groups(read("documents")),
    "substrings": lambda read: dedup_substrings(read("documents")),
    "decontamination": lambda read: decontaminate(read("documents"), read("benchmark")),
    "mixing": lambda read: queries.mix_by_labels(
        read("documents"), read("labels")
    ).select("doc_id", "rate"),
    "neighbours": lambda read: find_nearest_neighbours(
        read("embeddings"), read("embeddings").where(F.col("label") == 0)
    ),
}


def make_ledger(spark):
    return BlobLedger(spark, make_temp_folder_uri(spark, "ledger"))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=list(OPERATORS))
def test_task_retries_do_not_change_results(spark, data_root, operator):
    def read(table_name):
        return read_table(spark, f"{data_root}/sf0.001", table_name)

    assert_same_rows(
        operator(lambda table_name: fail_first_attempt_after_output(read(table_name))),
        operator(read),
    )
