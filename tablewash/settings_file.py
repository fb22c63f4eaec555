"""Build cleaning settings and a target schema from a parsed config file. See `examples/visits.toml` for the format."""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql.types import DataType

from tablewash.operators.conform import TargetColumn, TargetSchema
from tablewash.settings import CleaningSettings, Limits, Role


def parse_cleaning_settings(
    config: Mapping[str, Any], defaults: CleaningSettings
) -> CleaningSettings:
    """Return `defaults` with the overrides from the `[cleaning]` section applied."""
    overrides = dict(config.get("cleaning", {}))
    if "numeric_hints" in overrides:
        overrides["numeric_hints"] = tuple(overrides["numeric_hints"])
    if "roles" in overrides:
        overrides["roles"] = {
            name: Role(role) for name, role in overrides["roles"].items()
        }
    for key in {"fixed_ranges", "column_ranges"} & overrides.keys():
        overrides[key] = {
            name: Limits(**limits) for name, limits in overrides[key].items()
        }
    return replace(defaults, **overrides)


def parse_target_schema(
    config: Mapping[str, Any], default: TargetSchema
) -> TargetSchema:
    """Parse the schema from the `[target]` section, or return `default` if the section is missing."""
    if "target" not in config:
        return default
    target = config["target"]
    return TargetSchema(
        tuple(map(_parse_target_column, target["columns"])),
        tuple(target.get("order_by", ())),
    )


def _parse_target_column(column_spec: Mapping[str, Any]) -> TargetColumn:
    integer_range = tuple(column_spec["range"]) if "range" in column_spec else None
    return TargetColumn(
        column_spec["name"], DataType.fromDDL(column_spec["type"]), integer_range
    )
