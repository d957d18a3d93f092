"""Exact conversions of heights to centimetres and weights to kilograms."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, lower, when

from tagloom.functions.columns import map_lookup
from tagloom.functions.text import to_number

# Conversion factors to cm and kg, stored as decimal strings to avoid floating-point error.
CM_PER_UNIT = {"cm": "1", "m": "100", "in": "2.54"}
KG_PER_UNIT = {"kg": "1", "g": "0.001", "lb": "0.453592"}

# Scales and order forms may also report weight in jin (catties), equal to 0.5 kg.
KG_PER_MEASURED_UNIT = {**KG_PER_UNIT, "斤": "0.5"}

# Plausible value ranges (inclusive).
HEIGHT_RANGE_CM = (100, 250)
WEIGHT_RANGE_KG = (30, 200)

_FACTOR_TYPE = "decimal(9, 6)"


def _convert_declared_value(
    value_col: str, unit_col: str, factors: Mapping[str, str]
) -> Column:
    factor = coalesce(
        map_lookup(lower(unit_col), factors, _FACTOR_TYPE), lit(1).cast(_FACTOR_TYPE)
    )
    return when(isnotnull(unit_col), F.round(to_number(value_col) * factor, 1)).cast(
        "double"
    )


def declared_height_cm(value_col: str, unit_col: str) -> Column:
    """Convert a profile height to the nearest 0.1 cm; cm if the unit is unknown, null if null."""
    return _convert_declared_value(value_col, unit_col, CM_PER_UNIT)


def declared_weight_kg(value_col: str, unit_col: str) -> Column:
    """Convert a profile weight to the nearest 0.1 kg; kg if the unit is unknown, null if null."""
    return _convert_declared_value(value_col, unit_col, KG_PER_UNIT)


def unit_conversion_factor(unit_col: str, factors: Mapping[str, str]) -> Column:
    """Look up a unit's conversion factor: 1 if the unit is null or blank, null if it is unknown."""
    return map_lookup(
        expr(f"lower(trim(coalesce({unit_col}, '')))"),
        {**factors, "": "1"},
        _FACTOR_TYPE,
    )
