"""Mean imputation for missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.columns import alias_columns, column, columns, get_column_type
from tablewash.functions.numbers import mean_as
from tablewash.operators.cell_rules import coerce_to_numeric
from tablewash.operators.group_lookup import GROUP_ROWS, GroupLookup


def impute_mean(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls and NaN with the column mean, cast to the column's type.

    With `by`, use the group mean, falling back to the global mean if the group has no values.
    """
    if not names:
        return df
    coerced = coerce_to_numeric(df, names)
    means = {
        f"_mean_{name}": mean_as(column(name), get_column_type(coerced, name))
        for name in names
    }
    lookup = GroupLookup.measure(coerced.agg(*alias_columns(**means)), keys=())
    if by:
        fill_values = {
            alias: F.coalesce(mean, lookup.constants[alias])
            for alias, mean in means.items()
        }
        group_means = coerced.groupBy(*columns(by)).agg(
            F.count("*").alias(GROUP_ROWS), *alias_columns(**fill_values)
        )
        lookup = GroupLookup.measure(group_means, by)
    imputed = {
        name: F.coalesce(column(name), column(alias))
        for name, alias in zip(names, means, strict=True)
    }
    return lookup.join(coerced).withColumns(imputed).drop(*means)
