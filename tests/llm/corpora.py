"""Small corpora. All text here is made up for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc_key version lines line numbers blanks starts cut best member draw rank first key place count "
    "cohort n_cohorts vector leaf shard fingerprint _input_0 _group_rows _salt a.b `"
).split()


def generate_text(
    seed: object,
    n_words: int,
    syllables: str = "th he in er an re on at en nd ti es or",
) -> str:
    rng = random.Random(str(seed))
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert len(set(map(str.lower, df.columns))) == len(df.columns)
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
