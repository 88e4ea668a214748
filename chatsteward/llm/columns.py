"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_BLOCK = 128


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array. Appending copies the array, so long ones are summed in blocks."""

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(F.transform(blocks, total), F.lit(0).cast("long")),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK),
            ),
        )

    return F.flatten(let(let(numbers, split_into_blocks), scan_blocks))


def row_key(*tie_breakers: Column | str) -> Column:
    """Build a 32-character sort key that orders by `doc_id`, nulls last, and then by a hash of `tie_breakers`."""
    unsigned_id = F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    hex_parts = [
        F.lpad(F.hex(number), 16, "0")
        for number in (unsigned_id, F.xxhash64(*tie_breakers))
    ]
    return F.concat(F.coalesce(hex_parts[0], F.lit("Z" * 16)), hex_parts[1])


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
