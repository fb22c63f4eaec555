"""DuckDB SQL reference queries for the final state of the streaming jobs' output tables."""

from tablewash.queries.loading_sql import loaded_files
from tablewash.queries.shared_sql import (
    CATEGORIES,
    INBOX_CSV,
    MEASURES,
    parse_iso_date,
    render_each,
    null_if_outlier,
    nan_to_null,
    null_if_future,
    union_all,
)

_VISIT_VERSION_COLUMNS = ["changed_at", "received_at", "location", "visit_type", "fee"]


def _with_saved_medians(table: str) -> str:
    medians = render_each(
        f"(SELECT coalesce(median({nan_to_null('@')}), 0) FROM health_data) AS median_@",
        MEASURES,
    )
    return f"SELECT * REPLACE ({render_each(nan_to_null('@') + ' AS @', MEASURES)}), {medians} FROM {table}"


def _impute_mean_sql(name: str) -> str:
    return f"coalesce({null_if_outlier(name)}, (SELECT avg({null_if_outlier(name)}) FROM history))"


STREAM_FOLDER_TO_WAREHOUSE = loaded_files(INBOX_CSV)

STREAM_DROP_DUPLICATES = "SELECT DISTINCT * FROM visit_exports"

STREAM_CLEAN_SAVED_STATISTICS = f"""
    WITH history AS ({_with_saved_medians("health_data")})
    SELECT * EXCLUDE ({render_each("median_@", MEASURES)}) REPLACE (
        trunc({_impute_mean_sql("year")})::INT AS year,
        {_impute_mean_sql("age")} AS age,
        {_impute_mean_sql("hba1c_level")} AS hba1c_level,
        trunc({_impute_mean_sql("blood_glucose_level")})::INT AS blood_glucose_level,
        {render_each("trim(@, ' ') AS @", CATEGORIES)})
    FROM ({_with_saved_medians("clinical_raw")})
"""

STREAM_DAILY_QUALITY = f"""
    SELECT changed_at::DATE AS change_day, count(*) AS n_rows,
        count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late,
        count(*) FILTER (age IS NULL) AS n_missing_age, count(*) FILTER (age <= 0.01 OR age >= 115) AS n_bad_age,
        count(*) FILTER (visit_date IS NOT NULL AND {null_if_future(parse_iso_date("visit_date"))} IS NULL) AS n_bad_date
    FROM visit_exports GROUP BY change_day
"""

STREAM_RARE_VALUES = union_all(
    """
    SELECT '@' AS column_name, @ AS column_value, count(*) AS n,
        n * 100 < (SELECT count(*) FROM clinical_raw) AS is_rare
    FROM clinical_raw GROUP BY @
    """,
    CATEGORIES,
)

STREAM_UPSERT_VISITS = f"""
    SELECT visit_id, {render_each("@", _VISIT_VERSION_COLUMNS)}, count(*) OVER (PARTITION BY visit_id) AS n_received
    FROM visit_exports
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY {render_each("@ DESC NULLS LAST", _VISIT_VERSION_COLUMNS)}) = 1
"""
