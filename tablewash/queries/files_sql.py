"""DuckDB SQL equivalents of the CSV jobs."""

from tablewash.queries.shared_sql import (
    BUCKET,
    CLINICAL,
    CLINICAL_FIELDS,
    FLAGS,
    INBOX_CSV,
    NUMBER_PATTERN,
    PLAIN_NUMBER,
    csv_record_ctes,
    parse_iso_date,
    render_each,
    within_median_bounds,
    nan_to_null,
    parse_double,
    null_if_future,
)

_INBOX = f"WITH {csv_record_ctes(INBOX_CSV)}"
_IS_INTEGER = "regexp_full_match(cell, '[+-]?[0-9]+')"
_TIME = "'([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'"

# Adds the `cells` CTE and the `file_columns` CTE, which holds per-column type inference flags.
_INBOX_COLUMNS = f"""{_INBOX},
    named AS (
        SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers
    ),
    cells AS (
        SELECT file_name, record_no, generate_subscripts(header, 1)::INT AS column_no,
            unnest(list_resize(fields, len(header))) AS cell
        FROM records
    ),
    gaps AS (SELECT file_name, column_no, count(*) AS n_missing FROM cells WHERE cell IS NULL GROUP BY ALL),
    shapes AS (
        SELECT file_name, column_no,
            bool_and({_IS_INTEGER}) AS all_whole,
            bool_and({_IS_INTEGER} AND TRY_CAST(cell AS INT) IS NOT NULL) AS all_int,
            bool_and({_IS_INTEGER} AND TRY_CAST(cell AS BIGINT) IS NOT NULL) AS all_bigint,
            bool_and({_IS_INTEGER} AND length(ltrim(cell, '+-0')) <= 38) AS all_decimal,
            bool_and(regexp_full_match(cell, {NUMBER_PATTERN})) AS all_numbers,
            bool_and(lower(cell) IN ('true', 'false')) AS all_boolean,
            bool_and({parse_iso_date("cell")} IS NOT NULL) AS all_days,
            bool_and({parse_iso_date("left(cell, 10)")} IS NOT NULL AND regexp_full_match(substr(cell, 11), {_TIME})) AS all_times,
            all_numbers OR avg(regexp_full_match(cell, {PLAIN_NUMBER})::INT) > 0.9 AS holds_numbers
        FROM cells WHERE cell IS NOT NULL GROUP BY file_name, column_no
    ),
    file_columns AS (
        FROM named LEFT JOIN shapes USING (file_name, column_no) LEFT JOIN gaps USING (file_name, column_no)
    )
"""


def _role_sql(date_name_predicate: str) -> str:
    return f"""
        CASE WHEN holds_numbers AND NOT ends_with('_' || lower(column_name), '_id') THEN 'numeric'
            WHEN all_times OR {date_name_predicate} THEN 'date' ELSE 'text' END
    """


CSV_SCAN = f"""{_INBOX}
    SELECT * REPLACE (
        {render_each(parse_double("@") + " AS @", ["age", "bmi", "hba1c_level"])},
        {render_each(f"TRY_CAST(trunc({parse_double('@')}) AS INT) AS @", ["year", "blood_glucose_level", *FLAGS])})
    FROM (SELECT file_name AS source_file, {CLINICAL_FIELDS} FROM records WHERE is_clinical)
"""

CSV_SCAN_MULTILINE = f"""{_INBOX}
    SELECT file_name, record_no, fields[list_position(header, 'notes')] AS notes
    FROM records WHERE list_contains(header, 'notes')
"""

CSV_DIRECTORY_SCAN = f"""{_INBOX}
    SELECT file_name, headers.n_bytes, len(headers.header)::INT AS n_columns, count(record_no) AS n_records
    FROM headers LEFT JOIN records USING (file_name) GROUP BY ALL
"""

OBJECT_STORE_SCAN = f"""
    WITH {csv_record_ctes(f"(FROM {BUCKET} WHERE ends_with(file_name, '.csv'))")}
    SELECT file_name AS object_name, record_no, {CLINICAL_FIELDS} FROM records
"""

CSV_MALFORMED_RECORDS = f"""{_INBOX}
    SELECT file_name, record_no, len(header)::INT AS n_expected, len(fields)::INT AS n_found,
        if(n_found < n_expected, 'short', 'long') AS problem
    FROM records WHERE n_found <> n_expected
"""

SANITIZE_COLUMN_NAMES = f"""
    WITH RECURSIVE {csv_record_ctes(INBOX_CSV)},
    chosen AS (
        SELECT file_name, header, names, []::VARCHAR[] AS taken FROM headers
        UNION ALL
        SELECT file_name, header, names, list_append(taken, [
            name FOR name IN [if(n = 1, base, base || '_' || n) FOR n IN range(1, len(taken) + 2)]
            IF NOT list_contains([lower(earlier) FOR earlier IN taken], lower(name))
        ][1])
        FROM (
            SELECT *, coalesce(nullif(names[len(taken) + 1], ''), 'col_' || (len(taken) + 1)) AS base
            FROM chosen WHERE len(taken) < len(names)
        )
    )
    SELECT file_name, len(taken)::INT AS column_no, header[len(taken)] AS raw_name, taken[-1] AS column_name
    FROM chosen WHERE len(taken) > 0
"""

HEADER_DRIFT_REPORT = f"""{_INBOX}
    SELECT file_name,
        CASE WHEN len(header) = 0 THEN 'empty' WHEN lower_names = {CLINICAL} THEN 'same'
            WHEN is_clinical THEN 'reordered' ELSE 'mismatch' END AS verdict,
        concat_ws(',', {render_each("CASE WHEN NOT list_contains(lower_names, '@') THEN '@' END", CLINICAL)})
            AS missing_columns,
        (len(header) - len(list_intersect(lower_names, {CLINICAL})))::INT AS n_extra
    FROM headers
"""

SCHEMA_REPORT = f"""{_INBOX_COLUMNS}
    SELECT file_name, column_no, column_name,
        CASE WHEN all_int THEN 'int' WHEN all_bigint THEN 'bigint' WHEN all_decimal THEN 'decimal'
            WHEN all_numbers THEN 'double' WHEN all_boolean THEN 'boolean' WHEN all_days THEN 'date'
            WHEN all_times THEN 'timestamp' ELSE 'string' END AS dtype,
        coalesce(n_missing, 0) AS n_missing
    FROM file_columns
"""

PREVIEW_ROWS = f"""{_INBOX}
    SELECT file_name, record_no::INT AS record_no, generate_subscripts(header, 1)::INT AS column_no,
        unnest(header) AS raw_name, unnest(list_resize(fields, len(header))) AS cell
    FROM records WHERE record_no <= 3
"""

PROFILE_CSV_FOLDER = f"""{_INBOX_COLUMNS}
    SELECT file_name, column_no, column_name, cell AS column_value, count(*) AS n
    FROM cells JOIN named USING (file_name, column_no) WHERE column_name NOT IN ('user_id', 'age') GROUP BY ALL
"""

SELECT_NUMERIC_COLUMNS = f"""{_INBOX_COLUMNS}
    SELECT file_name, column_no, column_name, if(all_numbers, 'typed', 'mostly_numeric') AS reason
    FROM file_columns WHERE holds_numbers AND regexp_matches(column_name, 'age|year|hbA1c_level|blood_glucose_level')
"""

COLUMN_ROLES = f"""{_INBOX_COLUMNS}
    SELECT file_name, column_no, column_name, {_role_sql("contains(column_name, 'date')")} AS role,
        {_role_sql("list_contains(string_split(lower(column_name), '_'), 'date')")} AS role_by_token
    FROM file_columns
"""

CLEAN_ANY_CSV_FOLDER = f"""{_INBOX_COLUMNS},
    firsts AS (
        SELECT file_name, min(record_no) AS record_no FROM records GROUP BY file_name, list_resize(fields, len(header))
    ),
    numbered AS (
        SELECT *, {_role_sql("contains(column_name, 'date')")} AS role, {nan_to_null(parse_double("cell"))} AS value,
            median({nan_to_null(parse_double("cell"))}) OVER (PARTITION BY file_name, column_no) AS median
        FROM cells JOIN file_columns USING (file_name, column_no)
    ),
    screened AS (
        SELECT *, CASE
            WHEN if(contains(column_name, 'age'), value > 0.01 AND value < 115, {within_median_bounds("value", "median")})
            THEN value END AS kept
        FROM numbered SEMI JOIN firsts USING (file_name, record_no)
    ),
    averaged AS (SELECT *, avg(kept) OVER (PARTITION BY file_name, column_no) AS mean FROM screened)
    SELECT file_name, record_no, column_no, role,
        CASE WHEN role = 'numeric' THEN coalesce(kept, if(all_whole, trunc(mean), mean)) END AS numeric_value,
        CASE WHEN role = 'date' THEN {null_if_future(parse_iso_date("if(all_times, left(cell, 10), cell)"))} END AS date_value,
        CASE WHEN role = 'text' THEN trim(cell, ' ') END AS text_value
    FROM averaged
"""
