"""Typing text cells for declared columns only.

A sheet that parses typed-in text guesses: phones lose their leading zero,
a name starting with '=' becomes a formula, dates follow the locale.  Here
only the columns a caller declares are converted, by fixed rules, and a
value that does not follow the rule becomes NULL instead of a guess.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import digits_to_long, parse_sheet_time, plain_decimal

# Conversion rules by name: text -> typed column.
RULES = {
    "decimal": plain_decimal,
    "digits": digits_to_long,
    "sheet_time": parse_sheet_time,
}


def coerce_cells(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Replace each declared column by its typed value; other columns stay text."""
    unknown = set(types.values()) - set(RULES)
    if unknown:
        raise ValueError(f"unknown conversion rules: {sorted(unknown)}")
    return df.select(*[RULES[types[c]](c).alias(c) if c in types else F.col(c) for c in df.columns])
