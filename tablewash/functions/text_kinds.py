"""Infer a string's candidate types as a bitmask, so `bit_and` yields the types valid for a whole column."""

from enum import IntFlag, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.dates import parse_date_from_timestamp
from tablewash.functions.numbers import is_number, is_plain_number
from tablewash.settings import ISO_DATE_FORMAT


class TypeFlag(IntFlag):
    """Bit flags for the types a string can be parsed as."""

    INT = auto()
    BIGINT = auto()
    DECIMAL = auto()
    DOUBLE = auto()
    BOOLEAN = auto()
    DATE = auto()
    TIMESTAMP = auto()
    WHOLE_NUMBER = auto()
    PLAIN_NUMBER = auto()


_TYPE_PRECEDENCE = (
    TypeFlag.INT,
    TypeFlag.BIGINT,
    TypeFlag.DECIMAL,
    TypeFlag.DOUBLE,
    TypeFlag.BOOLEAN,
    TypeFlag.DATE,
    TypeFlag.TIMESTAMP,
)


def infer_type_flags(text: Column) -> Column:
    """Return the `TypeFlag` bitmask for a string, or null for null. The most common formats are checked first."""
    whole_number_flags = TypeFlag.WHOLE_NUMBER | TypeFlag.DOUBLE
    plain_number_flag = _flag_if(is_plain_number(text), TypeFlag.PLAIN_NUMBER)
    width_flags = (
        _flag_if(text.try_cast("int").isNotNull(), TypeFlag.INT)
        + _flag_if(text.try_cast("bigint").isNotNull(), TypeFlag.BIGINT)
        + _flag_if(text.rlike(r"^[+-]?0*+[0-9]{0,38}\z"), TypeFlag.DECIMAL)
    )
    return (
        F.when(text.isNull(), None)
        .when(
            text.rlike(r"^-?[0-9]{1,9}\z"),
            int(
                whole_number_flags
                | TypeFlag.INT
                | TypeFlag.BIGINT
                | TypeFlag.DECIMAL
                | TypeFlag.PLAIN_NUMBER
            ),
        )
        .when(
            text.rlike(r"^-?[0-9]*+\.[0-9]++\z"),
            int(TypeFlag.DOUBLE | TypeFlag.PLAIN_NUMBER),
        )
        .when(
            text.rlike(r"^[+-]?[0-9]++\z"),
            width_flags + plain_number_flag + int(whole_number_flags),
        )
        .when(is_number(text), int(TypeFlag.DOUBLE))
        .when(text.rlike(r"^(?i:true|false)\z"), int(TypeFlag.BOOLEAN))
        .when(
            parse_date_from_timestamp(text).isNotNull(),
            _flag_if(F.length(text) == len(ISO_DATE_FORMAT), TypeFlag.DATE)
            + int(TypeFlag.TIMESTAMP),
        )
        .otherwise(0)
    )


def has_type_flag(flags: Column, flag: TypeFlag) -> Column:
    """Check whether `flag` is set. Returns false for a null bitmask, such as that of a column with no values."""
    return F.zeroifnull(flags).bitwiseAND(int(flag)) != 0


def narrowest_type(flags: Column) -> Column:
    """Return the name of the highest-precedence type set in `flags`, falling back to 'string'."""
    return F.coalesce(
        *(
            F.when(has_type_flag(flags, flag), flag.name.lower())
            for flag in _TYPE_PRECEDENCE
        ),
        F.lit("string")
    )


def _flag_if(condition: Column, flag: TypeFlag) -> Column:
    return F.when(condition, int(flag)).otherwise(0)
