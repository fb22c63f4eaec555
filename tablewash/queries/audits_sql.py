"""DuckDB SQL equivalents of the audit jobs."""

from tablewash.queries.shared_sql import (
    CLEANED_PER_FILE,
    CLINICAL,
    CLINICAL_COLUMNS,
    LAB_CELLS,
    LAB_MEASURES,
    MEASURES,
    distinct_with_medians,
    null_if_outlier,
    within_median_bounds,
    nan_to_null,
    union_all,
)

_DISTINCT_PER_FILE = distinct_with_medians("clinical_raw", "PARTITION BY source_file")


def _outlier_report_sql(name: str) -> str:
    lower_bound = (
        "0.01" if name == "age" else f"least(median_{name} / 3, median_{name} * 3)"
    )
    mean = (
        f"avg({null_if_outlier(name)})"
        if name in ("age", "hba1c_level")
        else f"trunc(avg({null_if_outlier(name)}))"
    )
    return f"""
        SELECT source_file, '{name}' AS column_name, count(*) - count({name}) AS n_missing,
            count(*) FILTER ({null_if_outlier(name)} IS NULL AND {name} <= {lower_bound}) AS n_low,
            count(*) FILTER ({null_if_outlier(name)} IS NULL AND {name} > {lower_bound}) AS n_high,
            count({null_if_outlier(name)}) AS n_kept, {mean} AS fill_value
        FROM distinct_rows GROUP BY source_file
    """


ROW_COUNT_AUDIT = f"""
    SELECT source_file, rows_before, rows_after, rows_before - rows_after AS rows_removed
    FROM (SELECT source_file, count(*) AS rows_before FROM clinical_raw GROUP BY ALL)
    JOIN (SELECT source_file, count(*) AS rows_after FROM ({_DISTINCT_PER_FILE}) GROUP BY ALL) USING (source_file)
"""

MISSING_BEFORE_AFTER = f"WITH cleaned AS MATERIALIZED ({CLEANED_PER_FILE})" + union_all(
    """
    SELECT '@' AS column_name,
        (SELECT count(*) FROM clinical_raw WHERE @ IS NULL OR @::VARCHAR = '') AS missing_before,
        (SELECT count(*) FROM cleaned WHERE @ IS NULL OR @::VARCHAR = '') AS missing_after
    """,
    CLINICAL,
)

OUTLIER_REPORT = f"WITH distinct_rows AS ({_DISTINCT_PER_FILE}) {' UNION ALL '.join(map(_outlier_report_sql, MEASURES))}"

CELL_CHANGE_LOG = f"""
    SELECT panel_id, column_name, value AS old_value, avg(kept) OVER (PARTITION BY column_name) AS new_value,
        CASE WHEN raw IS NULL THEN 'missing' WHEN isnan(raw) THEN 'nan' WHEN value < median THEN 'low'
            ELSE 'high' END AS reason
    FROM (SELECT *, CASE WHEN {within_median_bounds("value", "median")} THEN value END AS kept FROM {LAB_CELLS})
    QUALIFY kept IS NULL AND (raw IS NOT NULL OR new_value IS NOT NULL)
"""

OUTLIER_FACTOR_SWEEP = f"""
    SELECT column_name, factor, count(*) FILTER (kept IS NULL AND value < median) AS n_low,
        count(*) FILTER (kept IS NULL AND value > median) AS n_high, count(kept) AS n_kept,
        avg(kept) AS mean_kept, stddev_samp(kept) AS stddev_kept
    FROM (
        SELECT *, CASE WHEN {within_median_bounds("value", "median", "factor")} THEN value END AS kept
        FROM (SELECT *, unnest([2, 3, 4, 5, 10]) AS factor FROM (SELECT unnest({LAB_MEASURES}) AS column_name))
        LEFT JOIN {LAB_CELLS} USING (column_name)
    )
    GROUP BY column_name, factor
"""

_VALUE_LIST = "SELECT '@' AS column_name, coalesce(list(@), []) AS kept FROM lab_panels WHERE NOT isnan(@)"

MEDIAN_BOUNDS_UNTIL_STABLE = f"""
    WITH RECURSIVE passes AS (
        SELECT column_name, len(kept) AS n_values, 0 AS n_rounds, kept
        FROM ({union_all(_VALUE_LIST, LAB_MEASURES)})
        UNION ALL
        SELECT column_name, n_values, n_rounds + 1, still_kept
        FROM (
            SELECT *, [value FOR value IN kept IF {within_median_bounds("value", "median")}] AS still_kept
            FROM (SELECT *, list_median(kept) AS median FROM passes)
        )
        WHERE len(still_kept) < len(kept)
    )
    SELECT column_name, n_values, n_rounds, len(kept) AS n_kept, list_median(kept) AS final_median
    FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY column_name)
"""

FILE_MEDIAN_DRIFT = union_all(
    f"""
    SELECT *, if(file_median < table_median, 'low', 'high') AS direction
    FROM (
        SELECT source_file, '@' AS column_name, count({nan_to_null("@")}) AS n_values, median({nan_to_null("@")}) AS file_median,
            (SELECT median({nan_to_null("@")}) FROM clinical_raw) AS table_median
        FROM clinical_raw GROUP BY source_file
    )
    WHERE NOT {within_median_bounds("file_median", "table_median")}
    """,
    ["year", "hba1c_level", "blood_glucose_level"],
)

CROSS_FILE_DUPLICATES = f"""
    SELECT source_file, count(*) AS n_distinct, count(*) FILTER (n_files > 1) AS n_shared,
        count(*) FILTER (source_file > first_file) AS n_redundant
    FROM (
        SELECT source_file, count(*) OVER equal_rows AS n_files, min(source_file) OVER equal_rows AS first_file
        FROM (SELECT DISTINCT * FROM clinical_raw)
        WINDOW equal_rows AS (PARTITION BY {CLINICAL_COLUMNS})
    )
    GROUP BY source_file
"""

OVERLAPPING_FILE_GROUPS = f"""
    WITH RECURSIVE complete AS (
        SELECT DISTINCT * FROM (FROM clinical_raw WHERE COLUMNS(*) IS NOT NULL)
        WHERE NOT (isnan(age) OR isnan(bmi) OR isnan(hba1c_level))
    ),
    links AS (
        SELECT one.source_file AS file, two.source_file AS other
        FROM complete AS one JOIN complete AS two USING ({CLINICAL_COLUMNS})
        GROUP BY ALL HAVING count(*) >= 5
    ),
    reachable AS (
        SELECT DISTINCT source_file, source_file AS file FROM clinical_raw
        UNION
        SELECT source_file, other FROM reachable JOIN links USING (file)
    )
    SELECT source_file, min(file) AS group_file, count(*) AS n_files FROM reachable GROUP BY source_file
"""
