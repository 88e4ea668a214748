"""Find references to account IDs, either as exact values or embedded in names, paths, JSON and free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.text import quoted
from chatsteward.operators.joins import skew_join

_ID_CHARACTER = "[A-Za-z0-9]"


def unpivot_text_columns(
    table_name: str, df: DataFrame, row_key_expr: str
) -> DataFrame:
    """Unpivot string columns into (`table_name`, `row_key`, `column_name`, `value`) rows. `row_key_expr` is SQL."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    values = F.expr(
        f"CAST(array({', '.join(map(quoted, string_cols))}) AS array<string>)"
    )
    name_value_pairs = F.inline(
        F.arrays_zip(F.lit(string_cols).cast("array<string>"), values)
    ).alias("column_name", "value")
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.expr(row_key_expr).alias("row_key"),
        name_value_pairs,
    )


def find_account_references(text_values: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per account and location that references its `userid`. `accounts` must be materialized.

    `text_values` is the output of `unpivot_text_columns`. An ID matches the entire value or a complete ASCII
    alphanumeric token within it. Only tokens within the range of ID lengths are extracted, so free text produces
    very few join candidates regardless of the number of accounts.
    """
    length_bounds = (
        accounts.filter("userid != ''")
        .agg(F.min(F.length("userid")), F.max(F.length("userid")))
        .first()
    )
    min_length, max_length = (length or 1 for length in length_bounds)
    token_pattern = f"(?<!{_ID_CHARACTER}){_ID_CHARACTER}{{{min_length},{max_length}}}+(?!{_ID_CHARACTER})"
    full_value = F.when(F.length("value") <= max_length, F.col("value"))
    candidate_ids = F.array_distinct(
        F.array_append(
            F.regexp_extract_all("value", F.lit(token_pattern), 0), full_value
        )
    )
    candidates = text_values.filter(F.octet_length("value") >= min_length).withColumn(
        "userid", F.explode(candidate_ids)
    )
    matches = skew_join(candidates.filter(F.isnotnull("userid")), accounts, "userid")
    return matches.select(
        *accounts.columns, "table_name", "column_name", "row_key"
    ).distinct()
