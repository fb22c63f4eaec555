"""The cleaning algorithm for CSV files of any layout, all files in one set of jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.bounds import Bounds
from tablewash.functions.columns import alias_columns, let
from tablewash.functions.dates import (
    parse_date,
    parse_date_from_timestamp,
    null_if_future,
)
from tablewash.functions.headers import EMPTY_FILE
from tablewash.functions.names import make_header_unique, word_pattern
from tablewash.functions.numbers import parse_number
from tablewash.functions.text_kinds import TypeFlag, has_type_flag
from tablewash.operators.csv_columns import (
    COLUMN_KEY,
    explode_cells,
    compute_column_stats,
    infer_column_role,
    pad_rows_to_header,
    aggregate_cells,
)
from tablewash.operators.group_lookup import GROUP_ROWS, GroupLookup
from tablewash.operators.medians import compute_medians
from tablewash.operators.spreading import aggregate_per_group
from tablewash.settings import CleaningSettings, Role
from tablewash.sources.csv_files import CsvFiles, is_record
from tablewash.workspace import stage, staged


@dataclass(frozen=True)
class CleanedFiles:
    """The outcome of `clean_csv_files`, by record or by cell.

    A cleaned cell has a `role`, and `numeric_value`, `date_value` and `text_value`, of which only the
    role's is set. Its `bigint_value` has all the digits of a 64-bit number.

    Attributes:
        ruled: The distinct records as they were read, each with its file's `layout` and `rules`.
            A file without records has its header here instead, as record 0.
        failures: `file_name` and `problem` of the files that are empty or cannot be read.
        settings: The settings that the rules were made with.
    """

    ruled: DataFrame
    failures: DataFrame
    settings: CleaningSettings

    def records(self) -> DataFrame:
        """`file_name`, `record_no`, the file's `layout`, such as "age int, city string", and the array `cells`.

        A file that has only a header has one row without cells, so that its layout is not lost.
        """

        def cleaned(field: Column, rule: Column) -> Column:
            return let(
                parse_number(field),
                lambda number: _clean_cell(field, number, rule, self.settings),
            )

        cells = F.when(is_record(), F.zip_with("fields", "rules", cleaned)).otherwise(
            F.array()
        )
        return self.ruled.select(
            "file_name", "record_no", "layout", cells.alias("cells")
        )

    def cells(self) -> DataFrame:
        """`file_name`, `record_no`, `column_no` from 1, and the parts of the cleaned cell."""
        index, field = F.col("index"), F.col("field")
        return (
            self.ruled.where(is_record())
            .select("*", F.posexplode_outer("fields").alias("index", "field"))
            .withColumns({"number": parse_number(field), "rule": F.col("rules")[index]})
            .withColumn(
                "cell",
                _clean_cell(field, F.col("number"), F.col("rule"), self.settings),
            )
            .select("file_name", "record_no", (index + 1).alias("column_no"), "cell.*")
        )


def clean_csv_files(files: CsvFiles, settings: CleaningSettings) -> CleanedFiles:
    """Clean each file alone, finding its numeric, date and text columns from its own content.

    The steps are those of `clean`. Records are repeats if their text is equal, and the first stays.
    One scan tallies the cells by their number, and roles, medians and means all come from the tallies.
    """
    distinct = stage(
        pad_rows_to_header(files)
        .groupBy("file_name", "problem", is_record().alias("is_record"), "fields")
        .agg(F.min("record_no").alias("record_no"), F.count("*").alias("copies"))
    )
    headers = distinct.where(~is_record())
    number = F.when(is_record(), parse_number(F.col("cell"))).alias("number")
    # Dropping repeats scatters a file's records, and scattered cells would hardly combine before a shuffle.
    tallied = aggregate_per_group(
        distinct,
        ["file_name"],
        lambda rows: aggregate_cells(explode_cells(rows), F.col("copies"), number),
    )
    with staged(tallied) as tallies:
        rules = _group_rules_by_file(
            _with_fill_values(_build_column_rules(tallies, headers, settings), tallies)
        )
    problem = F.coalesce("problem", F.lit(EMPTY_FILE)).alias("problem")
    failures = headers.where(F.size("fields") == 0).select("file_name", problem)
    return CleanedFiles(
        rules.join(distinct).where(is_record() | F.col("has_only_header")),
        failures,
        settings,
    )


def _build_column_rules(
    tallies: DataFrame, headers: DataFrame, settings: CleaningSettings
) -> GroupLookup:
    """Per file and column: its unique name, type, role, kinds and bounds."""
    evidence = compute_column_stats(tallies).withColumn(
        "role", infer_column_role(settings)
    )
    middles = compute_medians(
        tallies, ["number"], COLUMN_KEY, weight="n_records"
    ).select(*COLUMN_KEY, GROUP_ROWS, "median")
    names = explode_cells(
        headers.withColumn("fields", make_header_unique(F.col("fields")))
    ).select(*COLUMN_KEY, "cell")
    role = F.col("role")
    dtype = (
        F.when(role == Role.DATE.value, "date")
        .when(role == Role.TEXT.value, "string")
        .when(has_type_flag(F.col("kinds"), TypeFlag.INT), "int")
        .when(has_type_flag(F.col("kinds"), TypeFlag.BIGINT), "bigint")
        .otherwise("double")
    )
    low, high = _bounds_by_name(F.col("column_name"), F.col("median"), settings)
    facts = alias_columns(low=low, high=high, dtype=dtype, column_name=F.col("cell"))
    rules = evidence.join(middles, list(COLUMN_KEY)).join(names, list(COLUMN_KEY))
    return GroupLookup.measure(
        rules.select(*COLUMN_KEY, GROUP_ROWS, "role", "kinds", *facts), COLUMN_KEY
    )


def _bounds_by_name(name: Column, median: Column, settings: CleaningSettings) -> Bounds:
    """The first configured limits that the name calls for, else the bounds around the median."""
    choices = [
        (name == exact, limits) for exact, limits in settings.column_ranges.items()
    ]
    for word, limits in settings.fixed_ranges.items():
        choices.append((name.rlike(word_pattern([word], settings.name_match)), limits))
    chosen = F.coalesce(
        *(
            F.when(applies, F.array(*Bounds.fixed(limits)))
            for applies, limits in choices
        ),
        F.array(*Bounds.around(median, settings.factor)),
    )
    return Bounds(chosen[0], chosen[1])


def _with_fill_values(rules: GroupLookup, tallies: DataFrame) -> DataFrame:
    """The rules with `n_cells` and `fill`: the kept numbers' mean, truncated in columns of whole numbers only."""
    bounds = rules.with_frame(
        rules.frame.select(*COLUMN_KEY, GROUP_ROWS, "low", "high")
    )
    kept = Bounds(F.col("low"), F.col("high")).keep(F.col("number"))
    n_cells = F.col("n_cells")
    totals = alias_columns(
        mean=F.sum(kept * n_cells) / F.sum(F.when(kept.isNotNull(), n_cells)),
        n_cells=F.sum(n_cells),
    )
    means = bounds.join(tallies).groupBy(*COLUMN_KEY).agg(*totals)
    mean = F.col("mean")
    fill = F.when(
        has_type_flag(F.col("kinds"), TypeFlag.WHOLE_NUMBER),
        F.nanvl(mean - mean % 1, mean),
    ).otherwise(mean)
    return rules.frame.join(means, list(COLUMN_KEY)).withColumn("fill", fill)


def _group_rules_by_file(column_rules: DataFrame) -> GroupLookup:
    """Per file, its `layout` and the array of its `rules`, one for each column of its header."""
    rule = F.struct(
        "column_no", "column_name", "dtype", "role", "kinds", "low", "high", "fill"
    )
    per_file = column_rules.groupBy("file_name").agg(
        F.max("n_cells").alias(GROUP_ROWS),
        F.sort_array(F.collect_list(rule)).alias("rules"),
    )
    layout = F.array_join(
        F.transform(
            "rules", lambda each: F.concat_ws(" ", each.column_name, each.dtype)
        ),
        ", ",
    )
    described = per_file.withColumns(
        {"layout": layout, "has_only_header": F.col(GROUP_ROWS) == 0}
    )
    return GroupLookup.measure(described, ["file_name"])


def _clean_cell(
    field: Column, number: Column, rule: Column, settings: CleaningSettings
) -> Column:
    kept = Bounds(rule.low, rule.high).keep(number)
    exact = F.when(kept.isNotNull(), field.try_cast("bigint")).otherwise(
        rule.fill.try_cast("bigint")
    )
    holds_timestamps = has_type_flag(rule.kinds, TypeFlag.TIMESTAMP)
    day = F.when(holds_timestamps, parse_date_from_timestamp(field)).otherwise(
        parse_date(field, settings.date_format)
    )
    values = alias_columns(
        role=rule.role,
        numeric_value=F.when(
            rule.role == Role.NUMERIC.value, F.coalesce(kept, rule.fill)
        ),
        date_value=F.when(
            rule.role == Role.DATE.value, null_if_future(day, settings.as_of)
        ),
        text_value=F.when(
            (rule.role == Role.TEXT.value) & (field != ""), F.trim(field)
        ),
        bigint_value=F.when(rule.dtype == "bigint", exact),
    )
    return F.struct(*values)
