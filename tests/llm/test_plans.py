"""Check that corpus operators avoid partition skew and that JVM-only operators run no Python on executors."""

import pytest
from pyspark.sql import functions as F

from tablewash.llm import nearest_neighbours, queries
from tablewash.llm.html_extraction import extract_main_text
from tablewash.llm.line_dedup import dedup_lines
from tablewash.llm.secret_scan import BlobLedger, scan_for_secrets
from tablewash.llm.simhash_dedup import find_near_duplicate_groups
from tablewash.llm.url_filter import classify_urls
from tablewash.workspace import make_temp_folder_uri, stage
from tests.helpers import collect_rows, session_settings
from tests.llm.corpora import make_documents_df

N_ROWS = 6000

OPERATORS = {
    "url filter": lambda df: classify_urls(df, queries.URL_RULES),
    "html extraction": extract_main_text,
    "secrets": lambda df: scan_for_secrets(
        df, BlobLedger(df.sparkSession, make_temp_folder_uri(df.sparkSession, "l"))
    ),
    "near copies": find_near_duplicate_groups,
}


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("operator", OPERATORS.values(), ids=list(OPERATORS))
def test_skewed_host_or_text_is_spread_across_partitions(spark, operator):
    key_expr = "md5(string(if(id % 2 = 0, 0, id)))"
    columns = (
        "id AS doc_id",
        "id AS page_id",
        f"{key_expr} AS text",
        f"{key_expr} AS html",
        f"'http://' || {key_expr} AS url",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        result_df = operator(spark.range(N_ROWS, numPartitions=24).selectExpr(*columns))
        partition_sizes = [
            n
            for _, n in collect_rows(
                result_df.checkpoint().groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 3


def test_duplicate_vectors_are_pruned_before_shuffle(spark, monkeypatch, capsys):
    vectors_df = spark.range(N_ROWS).selectExpr(
        "id AS vec_id", "array(double(if(id % 2 = 0, 1, id))) AS embedding"
    )
    index = nearest_neighbours.VectorIndex.build(vectors_df)
    monkeypatch.setattr(
        nearest_neighbours, "stage", lambda df: df.explain() or stage(df)
    )
    assert index.with_ties_settled(10).leaf_rows.max() < N_ROWS / 30
    plan_lines = capsys.readouterr().out.splitlines()
    shuffle_inputs = [
        child for line, child in zip(plan_lines, plan_lines[1:]) if "Exchange" in line
    ]
    assert shuffle_inputs and all("WindowGroupLimit" in line for line in shuffle_inputs)


def test_line_dedup_runs_no_python_on_executors(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(1, "a line that is long enough"), (2, "a line that is long enough!")]
    )
    monkeypatch.delattr("pyspark.core.rdd._prepare_for_python_RDD")
    assert sorted(row.n_removed for row in dedup_lines(docs_df).collect()) == [0, 1]
