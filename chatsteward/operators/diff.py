"""Row-level comparison of two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType, StructField

from chatsteward.operators.sieve import Sieve, should_use_bloom_filter
from chatsteward.sources.scratch import ScratchStorage, saved

_DIGEST_BYTES = 32


def _hash_if_long(field: StructField) -> Column:
    """Hash long strings with SHA-256. Unhashed strings are shorter than a digest, so they cannot collide with one."""
    value = F.col(field.name)
    if field.dataType != StringType():
        return value
    is_long = F.octet_length(value) >= _DIGEST_BYTES
    return (
        F.when(is_long, F.unhex(F.sha2(value, 256)))
        .otherwise(value.cast("binary"))
        .alias(field.name)
    )


def _has_lossless_string_cast(field: StructField) -> bool:
    return field.dataType == StringType() or isinstance(
        field.dataType, IntegralType | BooleanType
    )


def _hash_rows(
    df: DataFrame, key: str, columns: list[str], digest_column: str
) -> DataFrame:
    """Return each row's key hash as `slot`, and the first half of the SHA-256 of its length-prefixed values."""
    values = [F.col(name).cast("string") for name in (key, *columns)]
    parts = [
        part
        for value in values
        for part in (F.coalesce(F.octet_length(value), F.lit(-1)).cast("string"), value)
    ]
    digest = F.unhex(
        F.substring(F.sha2(F.concat_ws(",", *parts), 256), 1, _DIGEST_BYTES)
    )
    return df.filter(F.isnotnull(key)).select(
        F.xxhash64(key).alias("slot"), digest.alias(digest_column)
    )


def _build_change_filter(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: list[str]
) -> Column:
    """Build a predicate matching the keys of all changed rows, with few false positives. Shuffles 24 bytes per row."""
    digests = _hash_rows(old_df, key, columns, "old").join(
        _hash_rows(new_df, key, columns, "new"), "slot", "full"
    )
    with ScratchStorage(old_df.sparkSession) as scratch:
        bloom_filter = Sieve.of(
            scratch.save(digests.filter("NOT old <=> new").select("slot"))
        ).stored(saved)
    return F.isnull(key) | bloom_filter.passes(F.xxhash64(key))


def find_changed_rows(
    old_df: DataFrame, new_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the `key`, `change` and `changed_columns` of each deleted, inserted or updated row.

    Columns common to both versions are compared with null-safe equality. Large tables of string, integer and
    boolean columns are pre-filtered by row digest, so full rows are shuffled only if they may have changed.
    """
    columns = sorted(set(old_df.columns) & set(new_df.columns) - {key})
    field_pairs = [
        (old_df.schema[name], new_df.schema[name]) for name in (key, *columns)
    ]
    if should_use_bloom_filter(old_df) and all(
        _has_lossless_string_cast(old) and old.dataType == new.dataType
        for old, new in field_pairs
    ):
        may_differ = _build_change_filter(old_df, new_df, key, columns)
        old_df, new_df = old_df.filter(may_differ), new_df.filter(may_differ)
    before, after = (
        df.select(
            key,
            F.struct(*[_hash_if_long(df.schema[name]) for name in columns]).alias(side),
        )
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_type = (
        F.when(F.isnull("new"), "deleted")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    changed_names = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in columns
    ]
    changed_columns = F.when(
        change_type == "updated", F.concat_ws(",", *changed_names)
    ).otherwise("")
    return (
        before.join(after, key, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            key, change_type.alias("change"), changed_columns.alias("changed_columns")
        )
    )
