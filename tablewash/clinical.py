"""Warehouse schema and cleaning settings for the diabetes screening dataset."""

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tablewash.operators.conform import TargetColumn, TargetSchema
from tablewash.settings import CleaningSettings

# The warehouse stores unsigned 8- and 16-bit integers, which map to the next wider signed type in Spark.
_UINT8 = (ShortType(), (0, 255))
_UINT16 = (IntegerType(), (0, 65535))

RACE_FLAGS = (
    "race_africanamerican",
    "race_asian",
    "race_caucasian",
    "race_hispanic",
    "race_other",
)
COMORBIDITIES = ("hypertension", "heart_disease")
FLAGS = (*RACE_FLAGS, *COMORBIDITIES, "diabetes")
CATEGORIES = ("gender", "location", "smoking_history")

WAREHOUSE_SCHEMA = TargetSchema(
    columns=(
        TargetColumn("year", *_UINT16),
        TargetColumn("gender", StringType()),
        TargetColumn("age", *_UINT8),
        TargetColumn("location", StringType()),
        *(TargetColumn(flag, *_UINT8) for flag in (*RACE_FLAGS, *COMORBIDITIES)),
        TargetColumn("smoking_history", StringType()),
        TargetColumn("bmi", FloatType()),
        TargetColumn("hba1c_level", FloatType()),
        TargetColumn("blood_glucose_level", *_UINT16),
        TargetColumn("diabetes", *_UINT8),
    ),
    order_by=("year", "location", "age"),
)

# Raw data needs wider types: infants have fractional ages, and integer columns may hold arbitrary codes.
_SOURCE_TYPES = {
    **dict.fromkeys(CATEGORIES, StringType()),
    **dict.fromkeys(("age", "bmi", "hba1c_level"), DoubleType()),
}
SOURCE_SCHEMA = StructType(
    [
        StructField(name, _SOURCE_TYPES.get(name, IntegerType()))
        for name in WAREHOUSE_SCHEMA.names
    ]
)

# Keywords that identify measure columns, spelt as in the source headers.
MEASURE_HINTS = ("year", "age", "hbA1c_level", "blood_glucose_level")
MEASURES = tuple(hint.lower() for hint in MEASURE_HINTS)

SETTINGS = CleaningSettings(numeric_hints=MEASURE_HINTS, nan_equals_null=True)
