import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tablewash.workspace import stage
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)


def write_data_folder(spark, path, labels, items):
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, "item_id long, text string", items).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_rows_and_preserves_clean_documents(
    spark, tmp_path
):
    long_text = generate_text("long", 60_000)
    clean_texts = {
        doc_id: f"{generate_text(doc_id, 40)}\n{generate_text(-doc_id, 40)}"
        for doc_id in range(1, 21)
    } | {21: long_text}
    dirty_texts = {
        30: None,
        31: "12 34",
        32: clean_texts[1],
        33: f"one two {long_text} three four",
        34: f"{generate_text(34, 50)} {BENCHMARK_ITEM} {generate_text(-34, 50)}",
        35: f"{clean_texts[2].splitlines()[0]}!\n{generate_text(35, 40)}",
    }
    rows = [
        (doc_id, text, "en", "web", None)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    rows += [
        rows[2],
        (None, generate_text("no id", 40), None, None, None),
        (36, "猫が好き", None, "web", 4),
    ]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [(1, 1, 0), (1, 1, 0), (2, None, None)],
        [(1, BENCHMARK_ITEM), (None, None)],
    )

    docs_df, remaining_ids = table(spark, DOCUMENTS_SCHEMA, rows), [
        row[0] for row in rows
    ]
    for (name, stage_fn), removed_ids in zip(
        STAGES, ([30, 31, 36], [32], [33, 3], [34], []), strict=True
    ):
        docs_df = stage(
            stage_fn(
                spark,
                with_conflicting_columns(docs_df, "score", "n_removed", "rate"),
                data_dir,
            )
        )
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            map(str, remaining_ids)
        ), name
        assert (
            tuple(docs_df.columns if removed_ids else docs_df.columns[:5])
            == DOCUMENT_COLUMNS
        )
    output_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert {doc_id: output_by_id[doc_id].text for doc_id in clean_texts} == clean_texts
    assert (
        output_by_id[35].text,
        output_by_id[35].n_chars,
        output_by_id[None].lang,
    ) == (generate_text(35, 40), len(generate_text(35, 40)), "en")


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    rows = [
        (doc_id, text, "en", "web", None)
        for doc_id, text in enumerate(
            [generate_text(1, 40), generate_text(1, 40), BENCHMARK_ITEM, None]
        )
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    data_dir = write_data_folder(spark, tmp_path, [], [(1, BENCHMARK_ITEM)])
    output_dir = f"{tmp_path}/mix"

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.where(F.raise_error("a failure, made up for the test").isNull())

    def inject_failure_at(position):
        return [
            (name, failing_stage if i == position else stage_fn)
            for i, (name, stage_fn) in enumerate(STAGES)
        ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", inject_failure_at(1))
    with pytest.raises((PySparkException, Py4JJavaError), match="made up for the test"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", inject_failure_at(0))
    report = corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir).collect()
    assert [(row.rows_in, row.rows_out) for row in report] == [
        (4, 3),
        (3, 2),
        (2, 2),
        (2, 1),
        (1, 1),
    ]
    assert_same_rows(
        spark.read.parquet(report[-1].folder).select("doc_id", "text"), [rows[0][:2]]
    )


def test_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(("position", "n_kept"), list(enumerate([0, 4, 1, 4, 0])))
def test_each_stage_handles_null_and_empty_text_in_isolation(
    spark, tmp_path, position, n_kept
):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(None,) * 5, (1, "", "en", "web", 0)] * 2)
    _, stage_fn = STAGES[position]
    assert (
        len(
            stage_fn(
                spark,
                docs_df,
                write_data_folder(spark, tmp_path, [(1, 1, 0)], [(1, BENCHMARK_ITEM)]),
            ).collect()
        )
        == n_kept
    )
