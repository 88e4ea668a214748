"""Helpers for quoting column names and rendering text templates from column values."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + column.replace("`", "``") + "`"


def render_template(template: str, null_value: str = "-") -> Column:
    """Replace each `{column}` in `template` with that column's value, using `null_value` for nulls."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.coalesce(F.col(column).cast("string"), F.lit(null_value)))
    return F.concat(*parts)
