"""Generate copies of a data folder with empty tables, or with skewed data and edge cases."""

from datetime import date, datetime
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewash.queries.shared_sql import CLINICAL
from tests.helpers import INF, NAN

TABLES = [
    "clinical_raw",
    "health_data",
    "inbox_files",
    "bucket_objects",
    "visit_exports",
    "lab_panels",
    "range_rules",
]

# Synthetic values and files, deliberately corrupted for the tests.
EDGE_CASE_VALUES = {
    "clinical_raw": {
        "source_file": ["", "one row.csv", "Å/b.csv"],
        "year": [0, 65535, 65536, 2**31 - 1, -(2**31)],
        "age": [INF, -INF, -0.0, -0.99, 255.99, 1e300],
        "location": ["", " ", "a/b", "__HIVE_DEFAULT_PARTITION__", "🩺" * 3000],
        "bmi": [-0.0, 0.0, NAN],
        "race_asian": [2**31 - 1, 255],
    },
    "health_data": {
        "bmi": [NAN, INF, -0.0],
        "hba1c_level": [NAN, -0.25],
        "location": ["a ", "a", "🩺" * 40_000],
    },
    "visit_exports": {
        "visit_date": [
            "0001-01-01",
            "1582-10-10",
            "0000-01-01",
            "2024-01-01\n",
            "9999-12-31",
        ],
        "birth_date": [date(1, 1, 1), date(9999, 12, 31)],
        "changed_at": [
            datetime(1, 1, 1),
            datetime(9999, 12, 31, 23, 59, 59, 999_999),
            None,
        ],
        "weight_kg": ["70\n", "1d", "Infinity", "-.5e1"],
        "weight_change": [-0.0, 0.0, NAN, None],
        "fee": [Decimal("9999999.99"), Decimal("-9999999.99")],
        "insulin_units": [32767, -32768],
    },
    "lab_panels": {
        "lab": [None, "", " "],
        "ketones": [-0.0, NAN],
        "retired_assay": [NAN],
        "sodium": [1e100],
    },
}
_HEADER = ",".join(CLINICAL)
_RECORD = "2020,Male,50,Here,0,0,1,0,0,0,0,never,25.5,5.5,100,0"
EDGE_CASE_FILES = {
    "_hidden.csv": f"{_HEADER}\n{_RECORD}",
    ".csv": f"\ufeff{_HEADER.upper()}\r\n\r\n{_RECORD}\r\n{_RECORD},surplus\r\n,\r\n",
    "10:30 [a] 5% #*?.csv": f'{_HEADER}\n{_RECORD.replace("2020", "2.02e3").replace("100", "3e9")}\n{_RECORD}\n',
    "unclosed.csv": f'{_HEADER}\n{_RECORD}\n2021,"Male\n{_RECORD}',
    "key=value/deep.csv": f"{_HEADER}\n{_RECORD}\n",
    "blank.csv": "\n\n",
    "notes.csv": 'notes,notes,,\n"a\r\n""b""",c\n""\n \n',
}


def write_empty_tables(source: Path, target: Path) -> Path:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return target


def write_edge_case_tables(source: Path, target: Path) -> Path:
    """Copy the tables, adding edge-case files and values, and skew by duplicating one row to a third of its table."""
    for name in TABLES:
        original = pq.read_table(source / f"{name}.parquet")
        rows = original.to_pylist()
        template = next(
            row for row in rows if name == "lab_panels" or None not in row.values()
        )
        if name in EDGE_CASE_VALUES:
            duplicates = [dict(template) for _ in range(len(rows) // 2)]
            if name == "clinical_raw":
                files = cycle(
                    sorted({row["source_file"] for row in rows})
                    + [f"tiny {n}.csv" for n in range(40)]
                )
                duplicates = [
                    duplicate | {"source_file": next(files)} for duplicate in duplicates
                ]
            rows += duplicates + [
                template | {key: value}
                for key, values in EDGE_CASE_VALUES[name].items()
                for value in values
            ]
        if name == "lab_panels":
            rows = [row | {"panel_id": panel_id} for panel_id, row in enumerate(rows)]
        if "content" in template:
            rows += [
                template | {original.column_names[0]: path, "content": text}
                for path, text in EDGE_CASE_FILES.items()
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )
    return target
