"""Predefined jobs for a clinic's data directory, each a function of `(spark, data_dir)`.

The directory contains the Parquet tables `clinical_raw`, `health_data`, `inbox_files`, `bucket_objects`,
`visit_exports`, `lab_panels` and `range_rules`. Jobs treat it as read-only and write any output to
new tables in the shared directory.

Each module has a companion `_sql` module that computes the same results in plain DuckDB SQL.
"""
