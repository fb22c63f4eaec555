"""DuckDB SQL reference queries for the storage jobs."""

from tablewash.queries.shared_sql import (
    CLINICAL,
    DELIVERED_ROWS,
    WAREHOUSE_CASTS,
    VISIT_COLUMNS,
    accepted,
    render_each,
)

_JDBC_COMPATIBLE_ROWS = "health_data WHERE isfinite(bmi) AND isfinite(hba1c_level)"

JDBC_APPEND = f"SELECT * FROM {_JDBC_COMPATIBLE_ROWS} UNION ALL SELECT * FROM {_JDBC_COMPATIBLE_ROWS} AND year >= 2020"

JDBC_OVERWRITE = f"SELECT DISTINCT * FROM {_JDBC_COMPATIBLE_ROWS}"

CREATE_TABLE_IF_ABSENT = "SELECT * FROM health_data"

CONFORM_TO_SCHEMA = f"""
    SELECT *, {render_each("@ IS NOT NULL", CLINICAL, " AND ")} AS is_valid,
        concat_ws(',', {render_each("CASE WHEN @ IS NULL THEN '@' END", CLINICAL)}) AS bad_columns
    FROM (SELECT source_file, {WAREHOUSE_CASTS} FROM clinical_raw)
"""

_KEY_RANGES = """
    SELECT year, location, age, n_rows, last_row - n_rows + 1 AS first_row, last_row
    FROM (
        SELECT year, location, age, count(*) AS n_rows,
            (sum(count(*)) OVER (ORDER BY year, location, age))::BIGINT AS last_row
        FROM stored GROUP BY year, location, age
    )
"""

SORTED_TABLE_WRITE = f"WITH stored AS (FROM health_data) {_KEY_RANGES}"

COMPACT_WAREHOUSE = f"WITH stored AS (FROM health_data UNION ALL {accepted(DELIVERED_ROWS)}) {_KEY_RANGES}"

MERGE_NEW_ROWS = f"""
    SELECT *, false AS is_new FROM health_data
    UNION ALL
    SELECT *, true FROM ({accepted(DELIVERED_ROWS)} EXCEPT FROM health_data)
"""

REPLACE_DELIVERED_SLICES = f"""
    WITH delivery AS ({accepted(f"(SELECT DISTINCT * FROM {DELIVERED_ROWS})")})
    FROM delivery UNION ALL FROM health_data ANTI JOIN delivery USING (year, location)
"""

UPSERT_LATEST_VISITS = f"""
    SELECT * FROM visit_exports
    QUALIFY row_number() OVER (
        PARTITION BY visit_id ORDER BY {render_each("@ DESC NULLS LAST", ["changed_at", "received_at", *VISIT_COLUMNS])}
    ) = 1
"""

LOAD_RECONCILIATION = f"""
    WITH delivery AS ({accepted(DELIVERED_ROWS)}),
    sides AS (
        SELECT year, location, 'delivered' AS side FROM delivery
        UNION ALL SELECT year, location, 'warehouse' FROM health_data
        UNION ALL SELECT year, location, 'both' FROM (FROM delivery INTERSECT ALL FROM health_data)
    )
    SELECT year, location, count(*) FILTER (side = 'delivered') AS n_delivered,
        count(*) FILTER (side = 'warehouse') AS n_warehouse, count(*) FILTER (side = 'both') AS n_matched,
        n_delivered - n_matched AS n_missing, n_warehouse - n_matched AS n_surplus
    FROM sides GROUP BY year, location
"""
