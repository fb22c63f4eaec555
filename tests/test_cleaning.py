"""Test the cleaning rules on small tables whose results can be verified by hand."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash import CleaningSettings, Limits, Role, clean
from tablewash.operators import cell_rules
from tablewash.operators.imputation import impute_mean
from tablewash.operators.roles import (
    assign_roles,
    get_categorical_columns,
    compute_numeric_string_ratio,
    select_columns_by_role,
)
from tablewash.queries.cleaning import select_measure_columns
from tests.brute_force import clean_column
from tests.helpers import INF, NAN, assert_same_rows, collect_rows, table

SETTINGS = CleaningSettings(as_of=date(2025, 1, 1))


def clean_single_column(spark, ddl, values, cleaning_settings=SETTINGS):
    """Clean one column and return its values. A unique id prevents equal values from being deduplicated."""
    result_df = clean(
        table(spark, f"id int, {ddl}", enumerate(values)), cleaning_settings
    )
    return [value for _, value in sorted(collect_rows(result_df))]


@pytest.mark.parametrize(
    ("ddl", "values", "expected"),
    [
        pytest.param(
            "x int",
            [3, 4, 9, 10, 27, None],
            [7, 4, 9, 10, 7, 7],
            id="values on a bound are outliers",
        ),
        pytest.param(
            "x int",
            [-4, -5, None],
            [-4, -5, -4],
            id="integer fills truncate toward zero",
        ),
        pytest.param(
            "age double",
            [0.01, 0.5, 35.0, 114.5, 115.0],
            [50, 0.5, 35, 114.5, 50],
            id="age has limits",
        ),
        pytest.param(
            "x int",
            [0, 0, 0, 1, 499, None],
            [0, 0, 0, 1, 499, 100],
            id="median 0 keeps everything",
        ),
        pytest.param(
            "x int",
            [-9, -6, -3, -6, 1],
            [-9, -6, -3, -6, -6],
            id="negative medians work",
        ),
        pytest.param("x double", [2.0, 4.0, NAN], [2, 4, 3], id="NaN is a gap"),
        pytest.param(
            "x float",
            [0.0, 0.0, 6.0, NAN],
            [0, 0, 6, 2],
            id="NaN is a gap without bounds too",
        ),
        pytest.param(
            "x double",
            [2.0, 4.0, 3.0, INF, -INF],
            [2, 4, 3, 3, 3],
            id="infinities are outliers",
        ),
        pytest.param(
            "x double",
            [None, None],
            [None, None],
            id="a column without values stays null",
        ),
        pytest.param("x double", [], [], id="an empty table"),
        pytest.param(
            "x string",
            ["6"] * 10 + ["n/a"],
            [6.0] * 11,
            id="junk in numeric text is filled",
        ),
        pytest.param(
            "x string",
            ["6"] * 9 + [" n/a"],
            ["6"] * 9 + ["n/a"],
            id="exactly 90% numbers is text",
        ),
        pytest.param(
            "mileage int",
            [200, 300, None],
            [200, 300, 250],
            id="age must be a whole token",
        ),
        pytest.param(
            "page_id int", [1, 900, None], [1, 900, None], id="ids are no measures"
        ),
        pytest.param("x boolean", [True, None], [True, None], id="booleans pass"),
        pytest.param(
            "s string",
            [" a ", "\ta\u00a0", "  ", None],
            ["a", "\ta\u00a0", "", None],
            id="only spaces go",
        ),
        pytest.param(
            "x bigint",
            [2**62 + 1, 2**62 + 4, None],
            [2**62 + 1, 2**62 + 4, 2**62 + 2],
            id="exact 64 bits",
        ),
        pytest.param(
            "x decimal(9,2)",
            [Decimal("1.00"), Decimal("1.01"), None],
            [Decimal("1.00"), Decimal("1.01"), Decimal("1.01")],
            id="decimal fills round half up",
        ),
        pytest.param(
            "seen timestamp_ntz",
            [datetime(2025, 1, 1, 23, 59, 59), datetime(2025, 1, 2)],
            [date(2025, 1, 1), None],
            id="the as-of day is kept at any hour",
        ),
    ],
)
def test_cleans_single_column(spark, ddl, values, expected):
    assert clean_single_column(spark, ddl, values) == expected


def test_dates_are_parsed_strictly(spark):
    valid = {
        "2025-01-01": date(2025, 1, 1),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    # Synthetic, deliberately invalid date strings.
    invalid = [
        "2025-01-02",
        "2023-02-29",
        "2020-1-5",
        "0000-01-01",
        " 2020-01-01",
        "2020-01-01\n",
        "２０２０-01-01",
        "",
    ]
    assert clean_single_column(spark, "visit_date string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_medians_include_duplicates_and_means_exclude_them(spark):
    result_df = clean(table(spark, "x int", [(30,), (30,), (30,), (8,), (20,)]))
    assert_same_rows(result_df, [(30,), (25,), (20,)])


def test_keeps_duplicates_created_by_cleaning(spark):
    assert_same_rows(
        clean(table(spark, "s string", [("a",), (" a",), ("a",)])), [("a",), ("a",)]
    )


@pytest.mark.parametrize(("nan_equals_null", "n_rows"), [(False, 3), (True, 2)])
def test_nan_equals_null_controls_deduplication(spark, nan_equals_null, n_rows):
    df = table(spark, "x double", [(1.0,), (NAN,), (None,)])
    assert (
        clean(df, CleaningSettings(nan_equals_null=nan_equals_null)).count() == n_rows
    )


@pytest.mark.parametrize(
    ("changes", "ddl", "values", "expected"),
    [
        ({"name_match": "substring"}, "mileage int", [200, 300], [None, None]),
        (
            {"numeric_hints": ("age",), "stringify_other": True},
            "bmi double",
            [16.97],
            ["16.97"],
        ),
        ({"factor": 20}, "x int", [1, 10, 100], [1, 10, 100]),
        (
            {"column_ranges": {"age": Limits(high=200)}},
            "age int",
            [-5, 151, 200],
            [-5, 151, 73],
        ),
        ({"roles": {"flag": Role.TEXT}}, "flag int", [1, 1, 0], [1, 1, 0]),
        (
            {"date_format": "dd.MM.yyyy"},
            "date string",
            ["14.03.2024", "2024-03-14"],
            [date(2024, 3, 14), None],
        ),
        (
            {"as_of": None},
            "date string",
            ["2020-01-01", "2999-01-01"],
            [date(2020, 1, 1), None],
        ),
    ],
)
def test_applies_setting_overrides(spark, changes, ddl, values, expected):
    assert (
        clean_single_column(spark, ddl, values, replace(SETTINGS, **changes))
        == expected
    )


@pytest.mark.parametrize(
    "wrong", [{"factor": 1}, {"name_match": "fuzzy"}, {"min_numeric_ratio": 90}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        CleaningSettings(**wrong)


def test_rejects_role_for_missing_column(spark):
    with pytest.raises(ValueError, match="weight"):
        clean(
            table(spark, "x int", []), CleaningSettings(roles={"weight": Role.NUMERIC})
        )


def test_role_precedence_is_numeric_then_date_then_text(spark):
    ddl = "age_date string, visit_date string, updated_by string, ID int, date_id int"
    df = table(spark, ddl, [("20", "soon", "desk", 1, 2)])
    assert assign_roles(df, SETTINGS) == {
        Role.NUMERIC: ["age_date"],
        Role.DATE: ["visit_date"],
        Role.TEXT: ["updated_by", "ID", "date_id"],
    }
    substring_settings = replace(SETTINGS, name_match="substring")
    assert select_columns_by_role(df, Role.DATE, substring_settings).columns == [
        "visit_date",
        "updated_by",
    ]


def test_categorical_columns_exclude_ids(spark):
    df = table(spark, "User_ID int, provider string, age int, city string", [])
    assert get_categorical_columns(df, ["age"], SETTINGS) == ["provider", "city"]
    assert get_categorical_columns(
        df, ["age"], replace(SETTINGS, name_match="substring")
    ) == ["city"]


def test_detects_visit_measure_columns_by_type_and_content(spark, data_root):
    measures_df = select_measure_columns(spark, str(data_root / "sf0.01"))
    assert measures_df.columns == [
        "age",
        "weight_kg",
        "weight_change",
        "insulin_units",
        "fee",
    ]


def test_inference_counts_only_plain_numbers_but_coercion_parses_all_numbers(spark):
    numbers = {".5": 0.5, "5.": 5.0, "+5": 5.0, "1e3": 1000.0, " 5 ": 5.0}
    non_numeric = [
        "5\n",
        "\t5",
        "1d",
        "0x1p3",
        "Infinity",
        "nan",
        "NaN",
        "７２",
        "72,5",
        ".",
        "",
    ]
    df = table(spark, "x string", [(text,) for text in [*numbers, *non_numeric]])
    assert compute_numeric_string_ratio(df, ["x"]).first().n_numeric == 1
    parsed_df = cell_rules.coerce_to_numeric(df.withColumn("text", F.col("x")), ["x"])
    assert {
        text: value for value, text in collect_rows(parsed_df)
    } == numbers | dict.fromkeys(non_numeric)


def test_supports_special_characters_in_column_names(spark):
    df = table(
        spark, "a string, b double, c string", [("f", 1.0, " x"), ("f", None, "y")]
    )
    renamed_df = df.toDF("file.name", "weight (kg)", "back`tick")
    result_df = clean(renamed_df, by=["file.name"])
    assert result_df.columns == renamed_df.columns
    assert_same_rows(result_df, [("f", 1.0, "x"), ("f", 1.0, "y")])


def test_group_means_fall_back_to_original_table_mean(spark):
    rows = [("a", 1.0), ("a", None), ("a", NAN), (None, 7.0), (None, None), ("b", None)]
    imputed_df = impute_mean(
        table(spark, "lab string, x double", rows), ["x"], by=["lab"]
    )
    assert_same_rows(imputed_df, [("a", 1.0)] * 3 + [(None, 7.0)] * 2 + [("b", 4.0)])


@pytest.mark.parametrize(
    ("ddl", "values", "fill"),
    [
        ("x bigint", [2**62 + 1, 2**62 + 4], 2**62 + 2),
        ("x decimal(30,20)", [Decimal("1e-20"), Decimal("2e-20")], Decimal("2e-20")),
        ("x decimal(38,10)", [Decimal("1e-10"), Decimal("-4e-10")], Decimal("-2e-10")),
        ("x double", [0.1, 0.2], (0.1 + 0.2) / 2),
        ("x double", [1.0, -INF], -INF),
        ("x tinyint", [], None),
    ],
)
def test_imputation_preserves_precision(spark, ddl, values, fill):
    df = table(spark, ddl, zip([*values, None]))
    imputed_df = impute_mean(df, ["x"])
    assert imputed_df.dtypes == df.dtypes
    assert collect_rows(imputed_df) == list(zip([*values, fill]))


def test_unbounded_range_keeps_infinity_but_not_nan(spark):
    df = table(
        spark,
        "x double, y double",
        [(value, value) for value in (-INF, 0.0, 1.0, INF, NAN)],
    )
    result_df = cell_rules.null_out_of_range(
        df, {"x": Limits(low=0), "y": Limits(high=1), "absent": Limits()}
    )
    assert_same_rows(
        result_df, [(None, -INF), (None, 0.0), (1.0, None), (INF, None), (None, None)]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c", "", None]), st.none() | st.integers(-30, 90)
        ),
        min_size=20,
        max_size=80,
    ),
    n_partitions=st.integers(1, 5),
)
def test_groups_are_cleaned_independently(spark, rows, n_partitions):
    expected = [
        (group, value)
        for group in {group for group, _ in rows}
        for value in clean_column([value for key, value in rows if key == group])
    ]
    assert_same_rows(
        clean(
            table(spark, "file string, x int", rows).repartition(n_partitions),
            by=["file"],
        ),
        expected,
    )
