"""DuckDB SQL equivalents of the loading jobs."""

from tablewash.queries.shared_sql import (
    BUCKET,
    CATEGORIES,
    CLEANED_AS_ONE_TABLE,
    CLEANED_PER_FILE,
    CLINICAL,
    CLINICAL_COLUMNS,
    CLINICAL_FIELDS,
    INBOX_CSV,
    MEASURES,
    NUMBER_PATTERN,
    PLAIN_NUMBER,
    TOP_LEVEL_CSV,
    accepted,
    csv_record_ctes,
    render_each,
    null_if_outlier,
    nan_to_null,
    parse_double,
    cast_to_warehouse_type,
)

_LANDED_FILES = f"""(
    SELECT file_name, coalesce(bucket.content, inbox.content) AS content
    FROM {INBOX_CSV} AS inbox LEFT JOIN {BUCKET} AS bucket USING (file_name)
)"""


def loaded_files(files_sql: str) -> str:
    """Build a query that converts a table of `file_name` and `content` into warehouse rows with their `source_file`."""
    is_measure_template = f"""
        bool_and(regexp_full_match(@, {NUMBER_PATTERN})) OVER file
        OR avg(regexp_full_match(@, {PLAIN_NUMBER})::INT) OVER file > 0.9 AS is_measure_@
    """
    numeric_cols = [name for name in CLINICAL if name not in CATEGORIES]
    imputed_exprs = ", ".join(
        f"if(is_measure_{name}, coalesce({null_if_outlier(name)}, avg({null_if_outlier(name)}) OVER file), {name}) AS {name}"
        for name in MEASURES
    )
    return f"""
        WITH {csv_record_ctes(files_sql)},
        distinct_texts AS (
            SELECT DISTINCT *, {render_each(is_measure_template, MEASURES)},
                {render_each(f"median({nan_to_null(parse_double('@'))}) OVER file AS median_@", MEASURES)}
            FROM (SELECT file_name AS source_file, {CLINICAL_FIELDS} FROM records WHERE is_clinical)
            WINDOW file AS (PARTITION BY source_file)
        ),
        cleaned AS (
            SELECT * REPLACE ({imputed_exprs}, {render_each("trim(@, ' ') AS @", CATEGORIES)})
            FROM (SELECT * REPLACE ({render_each(nan_to_null(parse_double("@")) + " AS @", numeric_cols)}) FROM distinct_texts)
            WINDOW file AS (PARTITION BY source_file)
        )
        {accepted(f"(SELECT source_file, {CLINICAL_COLUMNS} FROM cleaned)")}
    """


def _validation_failure_sql(name: str) -> str:
    value_expr = name if name in CATEGORIES else nan_to_null(name)
    return f"CASE WHEN ({cast_to_warehouse_type(name)}) IS NULL THEN ['{name}', if({value_expr} IS NULL, 'missing', 'range')] END"


FOLDER_TO_WAREHOUSE = loaded_files(_LANDED_FILES)

FOLDER_TO_DATABASE = f"""
    SELECT {CLINICAL_COLUMNS} FROM ({FOLDER_TO_WAREHOUSE}) WHERE isfinite(bmi) AND isfinite(hba1c_level)
"""

OBJECT_TO_WAREHOUSE = f"""
    FROM health_data
    UNION ALL
    SELECT {CLINICAL_COLUMNS} FROM ({loaded_files(f"(FROM {BUCKET} WHERE file_name = 'registry_export.csv')")})
"""

BUCKET_REBUILD_WAREHOUSE = f"SELECT {CLINICAL_COLUMNS} FROM ({loaded_files(f'(FROM {BUCKET} WHERE {TOP_LEVEL_CSV})')})"

FOLDER_LOAD_REPORT = f"""
    WITH {csv_record_ctes(_LANDED_FILES)},
    sizes AS (
        SELECT file_name, count(*) AS n_records, count(DISTINCT list_resize(fields, 16)) AS n_distinct
        FROM records GROUP BY file_name
    ),
    outcomes AS (
        SELECT file_name, if(is_clinical, 'loaded', 'failed') AS status,
            if(file_name IN (SELECT object_name FROM bucket_objects), 'bucket', 'inbox') AS origin,
            if(is_clinical, coalesce(n_records, 0), NULL) AS rows_before,
            if(is_clinical, coalesce(n_distinct, 0), NULL) AS rows_after,
            [name FOR name IN {CLINICAL} IF NOT list_contains(lower_names, name)] AS missing,
            len(header) - 16 + len(missing) AS n_extra,
            CASE WHEN len(header) = 0 THEN 'the file is empty'
                WHEN NOT is_clinical THEN concat_ws('; ',
                    if(len(missing) > 0, 'missing columns: ' || array_to_string(missing, ','), NULL),
                    if(n_extra > 0, 'extra columns: ' || n_extra, NULL))
            END AS reason
        FROM headers LEFT JOIN sizes USING (file_name)
    )
    SELECT file_name, coalesce(status, 'skipped') AS status, origin, rows_before, rows_after, reason
    FROM inbox_files LEFT JOIN outcomes USING (file_name)
"""

LAND_NEW_FILES = f"""
    SELECT file_name AS object_name, if(bucket.content IS NULL, 'inbox', 'bucket') AS origin,
        strlen(coalesce(bucket.content, inbox.content)) AS n_bytes,
        sha256(coalesce(bucket.content, inbox.content)) AS sha256,
        coalesce(bucket.content <> inbox.content, false) AS hides_change
    FROM {BUCKET} AS bucket FULL JOIN {INBOX_CSV} AS inbox USING (file_name)
"""

LOAD_CLINICAL_TABLE = (
    f"FROM health_data UNION ALL {accepted(f'({CLEANED_AS_ONE_TABLE})')}"
)

LOAD_QUARANTINE = f"""
    SELECT * EXCLUDE (failure), failure[1] AS bad_column, failure[2] AS reason
    FROM (SELECT *, coalesce({", ".join(map(_validation_failure_sql, CLINICAL))}) AS failure FROM ({CLEANED_PER_FILE}))
    WHERE failure IS NOT NULL
"""

RESUME_INTERRUPTED_LOAD = accepted(f"({CLEANED_PER_FILE})")

_LATEST_FILES = f"""(
    SELECT file_name, coalesce(inbox.content, bucket.content) AS content,
        CASE WHEN bucket.content IS NULL THEN 'new' WHEN bucket.content <> inbox.content THEN 'changed'
            ELSE 'unchanged' END AS change
    FROM {INBOX_CSV} AS inbox FULL JOIN (FROM {BUCKET} WHERE {TOP_LEVEL_CSV}) AS bucket USING (file_name)
)"""

RELOAD_CHANGED_FILES = f"""
    SELECT source_file, change, {CLINICAL_COLUMNS}
    FROM ({loaded_files(_LATEST_FILES)}) JOIN {_LATEST_FILES} ON source_file = file_name
"""


def _is_invalid_sql(name: str) -> str:
    is_float = name in ("bmi", "hba1c_level")
    return f"({f'isfinite(TRY_CAST({nan_to_null(name)} AS FLOAT)) OR NULL' if is_float else cast_to_warehouse_type(name)}) IS NULL"


_FILL_VALUE_EXPRS = {
    **{name: f"trunc(avg({name}))::INT" for name in ("year", "blood_glucose_level")},
    **{
        name: f"avg({name}::DOUBLE) FILTER (isfinite({nan_to_null(name)}))"
        for name in ("age", "bmi", "hba1c_level")
    },
}
_UNREPAIRABLE_CONDITIONS = [
    (
        f"{_is_invalid_sql(name)} AND fill_{name} IS NULL"
        if name in _FILL_VALUE_EXPRS
        else _is_invalid_sql(name)
    )
    for name in CLINICAL
]
_REPAIRED_COLUMNS = [
    f"if(status = 'released' AND {_is_invalid_sql(name)}, fill_{name}, {name}) AS {name}"
    for name in _FILL_VALUE_EXPRS
]

REPLAY_QUARANTINE = f"""
    WITH fills AS (SELECT {", ".join(f"{mean_expr} AS fill_{name}" for name, mean_expr in _FILL_VALUE_EXPRS.items())} FROM health_data)
    SELECT * EXCLUDE ({render_each("fill_@", _FILL_VALUE_EXPRS)}) REPLACE ({", ".join(_REPAIRED_COLUMNS)})
    FROM (
        SELECT *, if({" OR ".join(_UNREPAIRABLE_CONDITIONS)}, 'held', 'released') AS status
        FROM clinical_raw, fills WHERE {" OR ".join(map(_is_invalid_sql, CLINICAL))}
    )
"""
