"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result
is materialized as Parquet on shared storage, so losing an executor only recomputes part of one stage.

`spark-submit corpus_pipeline.py <data folder> <output folder>` checkpoints every stage and, after
a crash, resumes from the last completed checkpoint.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import language_id
from tablewash.llm.decontamination import decontaminate
from tablewash.llm.line_dedup import dedup_lines
from tablewash.llm.mixing import resample
from tablewash.llm.queries import mix_by_labels
from tablewash.llm.simhash_dedup import drop_near_duplicates
from tablewash.session import build_session
from tablewash.sources.tables import read_table
from tablewash.workspace import (
    exists,
    create_local_df,
    rename_if_present,
    stage,
    make_unique_name,
)

# Every stage ignores other columns, propagates nulls in these, and returns empty output for empty input.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_LANGUAGE_SCORE = 0.65


def filter_by_language_score(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least `MIN_LANGUAGE_SCORE` and set `lang` to the predicted language.

    The model is trained on documents that have a `lang`; if there are none, the result is empty. Texts
    that are null, have no letters or use another script are dropped. Duplicate rows are preserved.
    """
    predictions_df = language_id.identify_languages(
        docs.select(*DOCUMENT_COLUMNS), language_id.train(docs)
    )
    confident_df = predictions_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents with no lines left.

    `n_chars` is recomputed from the new text. Null texts, empty texts and duplicate rows are preserved.
    """
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = deduped_df.where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest `doc_id` in each near-duplicate cluster.

    Duplicate rows share a cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target domain weights, returning one row per `copy` with its sampling `rate`.

    Null and empty texts are dropped. If no document has a label, each remaining document appears once.
    """
    mixed_df = mix_by_labels(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return resample(mixed_df).select(*DOCUMENT_COLUMNS, "n_tokens", "rate", "copy")


STAGES = [
    ("language_id", filter_by_language_score),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", drop_near_duplicate_documents),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("mix_to_target_weights", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, checkpointing each to a numbered folder under `output`. The last holds the training mix.

    Each checkpoint is written to a temporary path and renamed on success. Checkpointed stages are skipped, so
    do not reuse `output` for another input. Returns a row per `stage` with `rows_in`, `rows_out` and `folder`.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_metrics = []
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, 1):
        checkpoint_path = f"{output}/{stage_number}_{stage_name}"
        if not exists(spark, checkpoint_path):
            temp_path = f"{checkpoint_path}.{make_unique_name('unfinished')}"
            stage_fn(spark, docs, sf_dir).write.parquet(temp_path)
            rename_if_present(spark, temp_path, checkpoint_path)
        checkpoint_df = spark.read.parquet(checkpoint_path)
        stage_metrics.append(
            (stage_name, docs.count(), checkpoint_df.count(), checkpoint_path)
        )
        docs = checkpoint_df
    return create_local_df(
        spark, stage_metrics, "stage string, rows_in long, rows_out long, folder string"
    )


def main() -> None:
    """Make the training mix of a data folder, and print how many rows each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with the tables documents, benchmark and labels"
    )
    parser.add_argument(
        "output",
        help="folder for the stages' results; give the same one again to resume",
    )
    args = parser.parse_args()
    run_with_checkpoints(build_session("corpus pipeline"), args.data, args.output).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
