"""Schemas and primary keys of the workspace tables. Timestamps are epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

_MAIN_COLUMNS = {
    "posts": "id userid channelid rootid originalid type message props fileids ispinned"
    " createat updateat deleteat",
    "reactions": "postid userid emojiname createat deleteat",
    "threads": "postid replycount participants threaddeleteat",
    "users": "id username email roles emailverified createat updateat",
    "sessions": "id userid lastactivityat",
    "teams": "id name lastteamiconupdate",
    "channels": "id teamid type name displayname header purpose creatorid updateat deleteat"
    " lastpostat lastrootpostat totalmsgcount totalmsgcountroot",
    "channelmembers": "channelid userid msgcount msgcountroot lastviewedat"
    " schemeuser schemeadmin schemeguest",
    "preferences": "userid category name value",
    "fileinfo": "id path thumbnailpath previewpath",
}

# Narrow tables that an export combines into the single `siderows` table. Each also has the export's `rowno` column.
_SIDE_COLUMNS = {
    "status": "userid status manual lastactivityat",
    "teammembers": "teamid userid deleteat schemeuser schemeadmin schemeguest",
    "publicchannels": "id deleteat teamid displayname name header purpose",
    "channelmemberhistory": "channelid userid leavetime",
    "threadmemberships": "postid userid",
    "postspriority": "postid",
    "postacknowledgements": "postid userid",
    "drafts": "id message deleteat",
    "emoji": "id deleteat",
    "usergroups": "id deleteat",
    "outgoingwebhooks": "id deleteat",
    "incomingwebhooks": "id deleteat",
    "groupmembers": "groupid userid deleteat",
    "sidebarcategories": "id teamid userid type sorting",
    "sidebarchannels": "channelid categoryid",
    "commands": "id teamid deleteat",
    "audits": "id createat",
    "jobs": "id createat status",
    "linkmetadata": "id timestamp",
}

# A column name has the same type in every table. Unlisted columns default to string.
_BIGINT_COLUMNS = (
    "rowno createat updateat deleteat threaddeleteat lastactivityat lastteamiconupdate lastpostat"
    " lastrootpostat lastviewedat leavetime timestamp replycount totalmsgcount totalmsgcountroot"
    " msgcount msgcountroot size"
)
_BOOLEAN_COLUMNS = (
    "ispinned emailverified manual schemeuser schemeadmin schemeguest is_dir"
)
_COLUMN_TYPES = dict.fromkeys(_BIGINT_COLUMNS.split(), LongType()) | dict.fromkeys(
    _BOOLEAN_COLUMNS.split(), BooleanType()
)


def _build_schema(columns: str) -> StructType:
    names = dict.fromkeys(columns.split())
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in names]
    )


MAIN_TABLES = tuple(_MAIN_COLUMNS)
SIDE_TABLES = tuple(_SIDE_COLUMNS)
WORKSPACE_TABLES = MAIN_TABLES + SIDE_TABLES

SCHEMAS = {
    **{table: _build_schema(columns) for table, columns in _MAIN_COLUMNS.items()},
    **{
        table: _build_schema(f"rowno {columns}")
        for table, columns in _SIDE_COLUMNS.items()
    },
    "siderows": _build_schema(" ".join(["rowno tablename", *_SIDE_COLUMNS.values()])),
    "storefiles": _build_schema("path is_dir size"),
}

# Primary keys (unique and non-null). `reactions` has none because it can contain duplicate rows.
KEYS = {
    **dict.fromkeys(
        ("posts", "users", "sessions", "teams", "channels", "fileinfo"), ("id",)
    ),
    **dict.fromkeys(SIDE_TABLES, ("rowno",)),
    "threads": ("postid",),
    "channelmembers": ("channelid", "userid"),
    "preferences": ("userid", "category", "name"),
}

# Columns not used by any rule or report. If missing from a table, they are read as null and are not published.
OPTIONAL_COLUMNS = {
    **dict.fromkeys(
        (
            "sessions",
            "drafts",
            "commands",
            "outgoingwebhooks",
            "incomingwebhooks",
            "audits",
            "jobs",
            "linkmetadata",
        ),
        ("id",),
    ),
    "users": ("email",),
    "reactions": ("emojiname",),
    "preferences": ("value",),
    "status": ("status", "manual"),
    "teammembers": ("teamid",),
    "siderows": ("manual",),
}

_LOG_KEY_COLUMNS = KEYS | {
    "reactions": ("postid", "userid", "emojiname"),
    "publicchannels": ("id",),
}


class SchemaError(ValueError):
    """Raised when an input is missing a declared table or column, or a column has the wrong type."""


def row_key_sql(table: str) -> str:
    """Return a SQL expression for the string key that identifies a row of `table` in logs."""
    key_exprs = ", ".join(
        f"coalesce(string({column}), '')" for column in _LOG_KEY_COLUMNS[table]
    )
    return f"concat_ws('/', {key_exprs})"


def get_missing_optional_columns(table: str, df: DataFrame) -> list[str]:
    return [name for name in OPTIONAL_COLUMNS.get(table, ()) if name not in df.columns]


def validate_schema(table: str, df: DataFrame) -> DataFrame:
    """Check that `df` has the required columns and types of `table`, and return it. Extra columns are allowed."""
    missing_optional = get_missing_optional_columns(table, df)
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType
        and field.name not in missing_optional
    ]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df
