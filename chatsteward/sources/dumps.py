"""Read and write lossless table dumps as CSV with a header or as JSON Lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FORMATS = ("csv", "json")
CORRUPT_RECORD_COLUMN = "_damaged"

# Follow the usual database convention: quotes are doubled, null is an empty field and '' is a quoted empty field.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Gzip and multiline CSV files aren't splittable, so keep files small to allow parallel reads.
ROWS_PER_FILE = 1_000_000


def _require_format(dump_format: str) -> None:
    if dump_format not in FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMATS)}, not {dump_format}"
        )


def write_dump(
    df: DataFrame, path: str, dump_format: str, compression: str | None = None
) -> None:
    """Write `df` to a new folder. `read_dump` infers the `compression` codec, such as gzip, from the file extension."""
    _require_format(dump_format)
    options = _CSV_OPTIONS if dump_format == "csv" else {}
    compression_options = {"compression": compression} if compression else {}
    df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **options, **compression_options
    ).format(dump_format).save(path)


def read_dump(
    spark: SparkSession,
    path: str,
    dump_format: str,
    schema: StructType,
    key_column: str,
) -> DataFrame:
    """Read a dump into one row per record, flagging corrupt records.

    If a record doesn't match `schema` or its `key_column` is null, its text is kept in `CORRUPT_RECORD_COLUMN`.
    Materialize the result before selecting from it: Spark only detects corruption in the columns it parses.
    """
    _require_format(dump_format)
    read_schema = StructType(
        [*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    if dump_format == "json":
        options = {
            "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
            "allowSingleQuotes": "false",
        }
        lines_df = spark.read.text(path, lineSep="\n").filter(F.trim("value") != "")
        records_df = lines_df.select(
            F.col("value").alias("_text"),
            F.from_json("value", read_schema, options).alias("row"),
        )
        records_df = records_df.select("_text", "row.*")
        record_text = F.col("_text")
    else:
        # Spark reads a field equal to nullValue as null even when quoted, so use a value that never occurs in the data.
        options = {
            "multiLine": "true",
            "enforceSchema": "false",
            "nullValue": uuid.uuid4().hex,
        }
        records_df = spark.read.options(
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, **_CSV_OPTIONS, **options
        ).csv(path, read_schema)
        record_text = F.coalesce(
            CORRUPT_RECORD_COLUMN, F.to_csv(F.struct(*schema.names), _CSV_OPTIONS)
        )
    is_corrupt = F.isnotnull(CORRUPT_RECORD_COLUMN) | F.isnull(key_column)
    return records_df.select(
        *schema.names, F.when(is_corrupt, record_text).alias(CORRUPT_RECORD_COLUMN)
    )
