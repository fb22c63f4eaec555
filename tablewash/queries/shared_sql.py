"""DuckDB SQL fragments shared by the `_sql` modules.

The reference queries reimplement each job with their own column lists and constants, so they do
not inherit bugs from the library.
"""

from collections.abc import Iterable

RACES = [
    "race_africanamerican",
    "race_asian",
    "race_caucasian",
    "race_hispanic",
    "race_other",
]
FLAGS = [*RACES, "hypertension", "heart_disease", "diabetes"]
CATEGORIES = ["gender", "location", "smoking_history"]
MEASURES = ["year", "age", "hba1c_level", "blood_glucose_level"]
CLINICAL = [
    *("year", "gender", "age", "location", *RACES, "hypertension", "heart_disease"),
    *("smoking_history", "bmi", "hba1c_level", "blood_glucose_level", "diabetes"),
]
CLINICAL_COLUMNS = ", ".join(CLINICAL)

VISIT_COLUMNS = """
    visit_id user_id location visit_type age weight_kg pulse weight_change insulin_units fee fasting
    visit_date birth_date changed_at received_at notes
""".split()
LAB_MEASURES = """
    glucose hba1c insulin c_peptide cholesterol hdl ldl triglycerides creatinine urea egfr uric_acid
    sodium potassium chloride calcium magnesium phosphate albumin bilirubin alt ast ggt crp ferritin
    tsh hemoglobin platelets base_excess ketones sensor_signal retired_assay
""".split()

PLAIN_NUMBER = r"'-?[0-9]*\.?[0-9]+'"
NUMBER_PATTERN = r"' *(NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *'"


def render_each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render `template` for each column, replacing `@` with its name, and join with `separator`."""
    return separator.join(template.replace("@", name) for name in columns)


def union_all(template: str, columns: Iterable[str]) -> str:
    """Render the query `template` for each column and combine the results with UNION ALL."""
    return render_each(f"({template})", columns, " UNION ALL ")


def parse_double(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"


def nan_to_null(expr: str) -> str:
    """Return SQL that casts a value to double and replaces NaN with null.

    Uses a string comparison because Parquet statistics can cause a numeric predicate to miss NaN.
    """
    return f"(CASE WHEN ({expr})::VARCHAR NOT IN ('nan', '-nan') THEN ({expr})::DOUBLE END)"


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, yielding null for invalid input."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({expr} AS DATE) END"


def null_if_future(expr: str) -> str:
    """Return SQL that casts a value to date, yielding null if it is after the snapshot date."""
    return f"CASE WHEN ({expr})::DATE <= DATE '2025-01-01' THEN ({expr})::DATE END"


def within_median_bounds(expr: str, median: str, factor: str = "3") -> str:
    """Return a predicate that is true if a value is strictly within the median bounds or the median is zero."""
    low, high = (
        f"{func}({median} / {factor}, {median} * {factor})"
        for func in ("least", "greatest")
    )
    return f"({median} = 0 OR ({expr} > {low} AND {expr} < {high}))"


def null_if_outlier(name: str) -> str:
    """Return SQL that replaces a measure's outliers with null.

    Age uses fixed bounds. Other measures require a `median_<name>` column.
    """
    condition = (
        "age > 0.01 AND age < 115"
        if name == "age"
        else within_median_bounds(name, f"median_{name}")
    )
    return f"CASE WHEN {condition} THEN {name} END"


def distinct_with_medians(source: str, window_spec: str) -> str:
    """Return a query for distinct clinical rows, with per-window medians computed before deduplication."""
    return f"""
        SELECT DISTINCT *, {render_each(f"median(@::DOUBLE) OVER ({window_spec}) AS median_@", MEASURES)}
        FROM (SELECT * REPLACE ({render_each(nan_to_null("@") + " AS @", ["age", "hba1c_level"])}) FROM {source})
    """


def clean_clinical_sql(source: str, window_spec: str) -> str:
    """Return a query that cleans the clinical rows of `source` using statistics computed over `window_spec`."""
    imputed = {
        name: f"coalesce({null_if_outlier(name)}, avg({null_if_outlier(name)}) OVER ({window_spec}))"
        for name in MEASURES
    }
    return f"""
        SELECT * EXCLUDE ({render_each("median_@", MEASURES)}) REPLACE (
            trunc({imputed["year"]})::INT AS year,
            {imputed["age"]} AS age,
            {imputed["hba1c_level"]} AS hba1c_level,
            trunc({imputed["blood_glucose_level"]})::INT AS blood_glucose_level,
            {render_each("trim(@, ' ') AS @", CATEGORIES)})
        FROM ({distinct_with_medians(source, window_spec)})
    """


def cast_to_warehouse_type(name: str) -> str:
    """Return SQL that casts a clinical column to its warehouse type, yielding null for unsupported values."""
    if name in CATEGORIES:
        return name
    if name in ("bmi", "hba1c_level"):
        return f"{nan_to_null(name)}::FLOAT"
    max_value, dtype = (
        (65535, "INT") if name in ("year", "blood_glucose_level") else (255, "SMALLINT")
    )
    return f"CASE WHEN trunc({name}) BETWEEN 0 AND {max_value} THEN trunc({name})::{dtype} END"


WAREHOUSE_CASTS = ", ".join(
    f"{cast_to_warehouse_type(name)} AS {name}" for name in CLINICAL
)


def accepted(source: str) -> str:
    """Return a query that casts `source` to the warehouse schema and drops rows with null or invalid values."""
    return f"SELECT * FROM (SELECT * REPLACE ({WAREHOUSE_CASTS}) FROM {source}) WHERE COLUMNS(*) IS NOT NULL"


DELIVERED_ROWS = f"(SELECT {CLINICAL_COLUMNS} FROM clinical_raw)"
CLEANED_AS_ONE_TABLE = clean_clinical_sql(DELIVERED_ROWS, "")
CLEANED_PER_FILE = clean_clinical_sql("clinical_raw", "PARTITION BY source_file")

# Lab panels unpivoted to one row per panel and measure: `raw`, `value` (NaN as null) and the column's `median`.
LAB_CELLS = f"""(
    SELECT *, {nan_to_null("raw")} AS value, median({nan_to_null("raw")}) OVER (PARTITION BY column_name) AS median
    FROM ({union_all("SELECT panel_id, '@' AS column_name, @ AS raw FROM lab_panels", LAB_MEASURES)})
)"""

TOP_LEVEL_CSV = "ends_with(file_name, '.csv') AND NOT contains(file_name, '/')"
INBOX_CSV = f"(SELECT file_name, content FROM inbox_files WHERE {TOP_LEVEL_CSV})"
BUCKET = "(SELECT object_name AS file_name, content FROM bucket_objects)"


def csv_record_ctes(source: str) -> str:
    """Return CTEs that parse CSV files from a table with `file_name` and `content` columns.

    `headers` has one row per file, with its raw `header` and sanitized `names`. `records` has one
    row per record, with its `fields` and their names.
    """
    field_pattern = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
    return rf"""
        files AS MATERIALIZED (
            SELECT file_name, strlen(content) AS n_bytes, [
                regexp_replace(line, '\r?\n$', '')
                FOR line IN regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '{field_pattern}(?:,{field_pattern})*\n?')
                IF NOT regexp_full_match(line, '(\r?\n)?')
            ] AS lines
            FROM {source}
        ),
        split AS MATERIALIZED (
            SELECT file_name, line_no - 1 AS record_no, [
                nullif(if(text LIKE '"%', replace(regexp_extract(text, '^"((?:[^"]|"")*)', 1), '""', '"'), text), '')
                FOR text IN regexp_extract_all(',' || line, ',({field_pattern})', 1)
            ] AS fields
            FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
        ),
        headers AS (
            SELECT file_name, n_bytes, [coalesce(name, '') FOR name IN coalesce(fields, [])] AS header,
                [trim(regexp_replace(name, '[^A-Za-z0-9_]+', '_', 'g'), '_') FOR name IN header] AS names,
                [lower(name) FOR name IN names] AS lower_names,
                list_sort(lower_names) = list_sort({CLINICAL}) AS is_clinical
            FROM files LEFT JOIN (FROM split WHERE record_no = 0) USING (file_name)
        ),
        records AS (FROM split JOIN headers USING (file_name) WHERE record_no > 0)
    """


CLINICAL_FIELDS = render_each("fields[list_position(lower_names, '@')] AS @", CLINICAL)
