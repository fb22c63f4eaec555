"""DuckDB SQL reference queries for the profiling jobs."""

from tablewash.queries.shared_sql import (
    CATEGORIES,
    CLINICAL,
    FLAGS,
    LAB_MEASURES,
    MEASURES,
    PLAIN_NUMBER,
    RACES,
    VISIT_COLUMNS,
    parse_iso_date,
    render_each,
    nan_to_null,
    parse_double,
    null_if_future,
    union_all,
)

_VISIT_STRINGS = ["location", "visit_type", "weight_kg", "pulse", "visit_date", "notes"]
_VISIT_TIMES = ["birth_date", "changed_at", "received_at"]

# Clinical records with double columns cast to strings, matching Spark's formatting.
_DOUBLE_AS_TEXT = (
    "CASE WHEN isnan(@) THEN 'NaN' WHEN @ = 0 THEN '0.0' ELSE @::VARCHAR END AS @"
)
_CLINICAL_AS_TEXT = f"""(
    SELECT * REPLACE ({render_each(_DOUBLE_AS_TEXT, ["bmi", "hba1c_level"])})
    FROM clinical_raw
)"""

NUMERIC_STRING_RATIO = union_all(
    f"""
    SELECT '@' AS column_name, count(@) AS n_values,
        count(*) FILTER (regexp_full_match(@, {PLAIN_NUMBER})) AS n_numeric,
        n_numeric / nullif(n_values, 0) AS ratio, coalesce(ratio > 0.9, false) AS is_numeric
    FROM visit_exports
    """,
    _VISIT_STRINGS,
)

VALUE_COUNTS = union_all(
    f"SELECT '@' AS column_name, @::VARCHAR AS column_value, count(*) AS n FROM {_CLINICAL_AS_TEXT} GROUP BY @",
    [name for name in CLINICAL if name != "age"],
)

MISSING_COUNTS = union_all(
    """
    SELECT '@' AS column_name, count(*) AS n_rows, count(*) FILTER (@ IS NULL OR @::VARCHAR = '') AS n_missing
    FROM visit_exports
    """,
    VISIT_COLUMNS,
)

COLUMN_MEDIANS = union_all(
    """
    SELECT '@' AS column_name, count(@) AS n_values, coalesce(median(@), 0) AS median
    FROM lab_panels WHERE NOT isnan(@)
    """,
    LAB_MEASURES,
)

MEDIAN_BOUNDS = union_all(
    f"""
    SELECT source_file, '@' AS column_name, coalesce(median({nan_to_null("@")}), 0) AS median,
        least(median / 3, median * 3) AS threshold_min, greatest(median / 3, median * 3) AS threshold_max
    FROM clinical_raw GROUP BY source_file
    """,
    MEASURES,
)

COLUMN_MEANS = union_all(
    f"""
    SELECT '@' AS column_name, count({nan_to_null("@")}) AS n_values, avg({nan_to_null("@")}) AS mean
    FROM (SELECT * REPLACE ({parse_double("weight_kg")} AS weight_kg) FROM visit_exports)
    """,
    ["age", "weight_kg", "weight_change", "insulin_units", "fee"],
)

RAREST_VALUE = union_all(
    """
    SELECT '@' AS column_name, @::VARCHAR AS column_value, count(*) AS n
    FROM visit_exports GROUP BY @ ORDER BY n, column_value NULLS FIRST LIMIT 1
    """,
    [
        "location",
        "visit_type",
        "pulse",
        "fasting",
        "visit_date",
        *_VISIT_TIMES,
        "notes",
    ],
)

RARE_VALUE_FLAGS = union_all(
    f"""
    SELECT source_file, '@' AS column_name, column_value, n, (sum(n) OVER (PARTITION BY source_file))::BIGINT AS n_rows
    FROM (SELECT source_file, @::VARCHAR AS column_value, count(*) AS n FROM {_CLINICAL_AS_TEXT} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY n, column_value NULLS FIRST) = 1 AND n * 100 < n_rows
    """,
    [*CATEGORIES, "bmi", *FLAGS],
)

DATE_ANOMALY_REPORT = f"""
    WITH days AS (
        SELECT *, {parse_iso_date("visit_date")} AS day_visit_date, {render_each("@::DATE AS day_@", _VISIT_TIMES)} FROM visit_exports
    )
""" + union_all(
    f"""
    SELECT '@' AS column_name, count(*) FILTER (@ IS NULL) AS n_missing,
        count(*) FILTER (@ IS NOT NULL AND day_@ IS NULL) AS n_malformed,
        count(*) FILTER (day_@ > DATE '2025-01-01') AS n_future, count({null_if_future("day_@")}) AS n_valid,
        min({null_if_future("day_@")}) AS earliest, max({null_if_future("day_@")}) AS latest
    FROM days
    """,
    ["visit_date", *_VISIT_TIMES],
)

FLAG_VALIDATION = f"""
    SELECT source_file, count(*) AS n_rows, count(*) FILTER (has_null) AS n_null_flag,
        count(*) FILTER (has_bad) AS n_bad_flag, count(*) FILTER (bad_race) AS n_bad_race,
        count(*) FILTER (NOT has_null AND NOT has_bad AND NOT bad_race) AS n_sound
    FROM (
        SELECT source_file, {render_each("@ IS NULL", FLAGS, " OR ")} AS has_null,
            coalesce({render_each("@ NOT IN (0, 1)", FLAGS, " OR ")}, false) AS has_bad,
            coalesce({render_each("@ IN (0, 1)", RACES, " AND ")} AND {render_each("@::BIGINT", RACES, " + ")} <> 1, false)
                AS bad_race
        FROM clinical_raw
    )
    GROUP BY source_file
"""

TABLE_PROFILE = union_all(
    f"""
    SELECT '@' AS column_name, count(*) FILTER (@ IS NULL) AS n_null, count(*) FILTER (isnan(@)) AS n_nan,
        count(value) AS n_values, count(DISTINCT value) AS n_distinct, min(value) AS min_value,
        max(value) AS max_value, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS stddev
    FROM (SELECT @, {nan_to_null("@")} AS value FROM lab_panels)
    """,
    LAB_MEASURES,
)

APPROX_FREQUENT_VALUES = union_all(
    """
    SELECT '@' AS column_name, @::VARCHAR AS column_value, count(*) AS approx_n
    FROM visit_exports WHERE @ IS NOT NULL
    GROUP BY @ HAVING count(*) * 100 >= (SELECT count(*) FROM visit_exports)
    """,
    ["user_id", *_VISIT_STRINGS],
)
