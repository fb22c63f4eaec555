"""DuckDB SQL equivalents of the dashboard jobs."""

from tablewash.queries.shared_sql import RACES, nan_to_null, union_all

_CASES = "count(*) AS n_rows, count(*) FILTER (diabetes = 1) AS n_cases"
_PREVALENCE = f"{_CASES}, n_cases / n_rows AS prevalence"

PREVALENCE_BY_YEAR_LOCATION = f"""
    SELECT CASE grouping(year, location) WHEN 0 THEN 'location' WHEN 1 THEN 'year' ELSE 'all' END AS grain,
        year, location, {_PREVALENCE}, avg({nan_to_null("bmi")}) AS mean_bmi, avg({nan_to_null("hba1c_level")}) AS mean_hba1c,
        avg(blood_glucose_level) AS mean_glucose
    FROM health_data GROUP BY ROLLUP (year, location) HAVING count(*) > 0
"""

PREVALENCE_BY_AGE_GENDER = f"""
    SELECT (age // 10 * 10)::INT AS age_band, gender, {_PREVALENCE}, median({nan_to_null("hba1c_level")}) AS median_hba1c,
        median(blood_glucose_level::DOUBLE) AS median_glucose
    FROM health_data GROUP BY age_band, gender
"""

PREVALENCE_BY_RISK_FACTOR = union_all(
    f"""
    SELECT *, prevalence * (sum(n_rows) OVER () - n_rows) / nullif(sum(n_cases) OVER () - n_cases, 0) AS relative_risk
    FROM (SELECT '@' AS factor, @::VARCHAR AS factor_value, {_PREVALENCE} FROM health_data GROUP BY @)
    """,
    ["smoking_history", "hypertension", "heart_disease", *RACES],
)

MEASURE_HISTOGRAMS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, floor({name}::DOUBLE / {bin_width}) * {bin_width} AS bin_start, {_CASES}
    FROM health_data WHERE isfinite({name}::DOUBLE) GROUP BY bin_start
    """
    for name, bin_width in [
        ("bmi", 1),
        ("hba1c_level", 0.5),
        ("blood_glucose_level", 10),
    ]
)
