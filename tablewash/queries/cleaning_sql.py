"""DuckDB SQL equivalents of the cleaning jobs."""

from tablewash.queries.shared_sql import (
    CATEGORIES,
    CLEANED_AS_ONE_TABLE,
    CLEANED_PER_FILE,
    CLINICAL_COLUMNS,
    LAB_CELLS,
    LAB_MEASURES,
    parse_iso_date,
    render_each,
    null_if_outlier,
    within_median_bounds,
    nan_to_null,
    parse_double,
    null_if_future,
)

_VISIT_TEXTS = ["location", "visit_type", "pulse", "notes"]
_VISIT_TIMES = ["birth_date", "changed_at", "received_at"]
_WITHIN_RULE = "coalesce(value > min_value, true) AND coalesce(value < max_value, true)"
_CELLS_WITH_RULES = f"{LAB_CELLS} LEFT JOIN (SELECT *, true AS has_rule FROM range_rules) USING (column_name)"


def _pivot_cells(cells_sql: str) -> str:
    pivot_exprs = render_each(
        "max(result) FILTER (column_name = '@') AS @", LAB_MEASURES
    )
    return f"SELECT panel_id, {pivot_exprs} FROM ({cells_sql}) GROUP BY panel_id"


def _impute_mean_sql(name: str) -> str:
    return f"coalesce({null_if_outlier(name)}, avg({null_if_outlier(name)}) OVER ())"


def _impute_mean_cents_sql(fee_expr: str) -> str:
    total_cents = f"(sum({fee_expr}) OVER () * 100)::HUGEINT"
    count_expr = f"nullif(count({fee_expr}) OVER (), 0)"
    return f"coalesce({fee_expr}, (sign({total_cents}) * ((2 * abs({total_cents}) + {count_expr}) // (2 * {count_expr})))::BIGINT * 0.01)::DECIMAL(9, 2)"


CLEAN_CLINICAL_TABLE = CLEANED_AS_ONE_TABLE

CLEAN_PER_FILE = CLEANED_PER_FILE

CLEAN_TABLE = f"""
    WITH distinct_visits AS (
        SELECT DISTINCT *, median({nan_to_null(parse_double("weight_kg"))}) OVER () AS median_weight_kg,
            {render_each(f"median({nan_to_null('@')}) OVER () AS median_@", ["weight_change", "insulin_units", "fee"])}
        FROM visit_exports
    ),
    numbers AS (
        SELECT * REPLACE ({nan_to_null(parse_double("weight_kg"))} AS weight_kg, {nan_to_null("weight_change")} AS weight_change)
        FROM distinct_visits
    )
    SELECT * EXCLUDE (median_weight_kg, median_weight_change, median_insulin_units, median_fee) REPLACE (
        trunc({_impute_mean_sql("age")})::INT AS age,
        {_impute_mean_sql("weight_kg")} AS weight_kg,
        {_impute_mean_sql("weight_change")} AS weight_change,
        trunc({_impute_mean_sql("insulin_units")})::SMALLINT AS insulin_units,
        {_impute_mean_cents_sql(null_if_outlier("fee"))} AS fee,
        {null_if_future(parse_iso_date("visit_date"))} AS visit_date,
        {render_each(null_if_future("@") + " AS @", _VISIT_TIMES)},
        {render_each("trim(@, ' ') AS @", _VISIT_TEXTS)})
    FROM numbers
"""

_IMPUTED_CELLS = f"""
    SELECT panel_id, column_name, coalesce(kept, avg(kept) OVER (PARTITION BY column_name)) AS result
    FROM (
        SELECT *, CASE WHEN if(has_rule, {_WITHIN_RULE}, {within_median_bounds("value", "median")}) THEN value END AS kept
        FROM {_CELLS_WITH_RULES}
    )
"""

CLEAN_WIDE_TABLE = f"""
    FROM (SELECT panel_id, user_id, trim(lab, ' ') AS lab FROM lab_panels)
    JOIN ({_pivot_cells(_IMPUTED_CELLS)}) USING (panel_id)
"""

DROP_DUPLICATE_ROWS = f"SELECT DISTINCT {CLINICAL_COLUMNS} FROM clinical_raw"

DROP_CROSS_FILE_DUPLICATES = f"""
    SELECT min(source_file) AS source_file, {CLINICAL_COLUMNS} FROM clinical_raw GROUP BY {CLINICAL_COLUMNS}
"""

_SPELLING_CORRECTION_CTES = """
    counted_@ AS (
        SELECT @ AS spelling, count(*) AS n, n * 100 < (SELECT count(*) FROM clinical_raw) AS is_rare,
            translate(trim(@, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM clinical_raw GROUP BY @
    ),
    respelt_@ AS (
        SELECT rare.spelling, first(common.spelling ORDER BY common.n DESC, common.spelling) AS meant
        FROM counted_@ rare JOIN counted_@ common USING (folded)
        WHERE rare.is_rare AND NOT common.is_rare GROUP BY rare.spelling
    )
"""

CORRECT_RARE_VALUES = f"""
    WITH {render_each(_SPELLING_CORRECTION_CTES, CATEGORIES)}
    SELECT * REPLACE ({render_each("coalesce((SELECT meant FROM respelt_@ WHERE spelling = @), @) AS @", CATEGORIES)})
    FROM clinical_raw
"""

REPLACE_OUTLIERS_WITH_MEAN = f"""
    SELECT source_file, location, trunc({_impute_mean_sql("year")})::INT AS year, {_impute_mean_sql("age")} AS age,
        {_impute_mean_sql("bmi")} AS bmi, {_impute_mean_sql("hba1c_level")} AS hba1c_level,
        trunc({_impute_mean_sql("blood_glucose_level")})::INT AS blood_glucose_level
    FROM (
        SELECT *, {render_each("median(@::DOUBLE) OVER () AS median_@", ["year", "bmi", "hba1c_level", "blood_glucose_level"])}
        FROM (SELECT * REPLACE ({render_each(nan_to_null("@") + " AS @", ["age", "bmi", "hba1c_level"])}) FROM clinical_raw)
    )
"""

NULL_MEDIAN_OUTLIERS = _pivot_cells(
    f"SELECT *, CASE WHEN {within_median_bounds('value', 'median')} THEN value END AS result FROM {LAB_CELLS}"
)

NULL_OUT_OF_RANGE = _pivot_cells(
    f"SELECT *, CASE WHEN has_rule IS NULL THEN raw WHEN {_WITHIN_RULE} THEN value END AS result FROM {_CELLS_WITH_RULES}"
)

IMPUTE_MEAN = f"""
    SELECT visit_id,
        coalesce(age, trunc(avg(age) OVER ()))::INT AS age,
        coalesce({nan_to_null("weight_change")}, avg({nan_to_null("weight_change")}) OVER ()) AS weight_change,
        coalesce(insulin_units, trunc(avg(insulin_units) OVER ()))::SMALLINT AS insulin_units,
        {_impute_mean_cents_sql("fee")} AS fee
    FROM visit_exports
"""

IMPUTE_GROUP_MEAN = f"""
    SELECT panel_id, lab, {render_each("coalesce(@, avg(@) OVER (PARTITION BY lab), avg(@) OVER ()) AS @", LAB_MEASURES)}
    FROM (SELECT panel_id, lab, {render_each(nan_to_null("@") + " AS @", LAB_MEASURES)} FROM lab_panels)
"""

PARSE_DATE_STRINGS = f"SELECT visit_id, visit_date, {parse_iso_date('visit_date')} AS parsed_date FROM visit_exports"

TRUNCATE_TO_DATE = f"SELECT visit_id, {render_each('@::DATE AS @', ['changed_at', 'received_at'])} FROM visit_exports"

NULL_FUTURE_DATES = f"SELECT visit_id, {render_each(null_if_future('@') + ' AS @', _VISIT_TIMES)} FROM visit_exports"

TRIM_TEXT = f"""SELECT visit_id, {render_each("trim(@, ' ') AS @", _VISIT_TEXTS)} FROM visit_exports"""

SELECT_DATE_COLUMNS = (
    "SELECT visit_date, birth_date, changed_at, received_at FROM visit_exports"
)
