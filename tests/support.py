"""Test helpers for building small exports and comparing results."""

from __future__ import annotations

import importlib
import pkgutil
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chatsteward import plans, streaming
from chatsteward.functions.clock import DAY_MS, to_epoch_ms
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.schemas import MAIN_TABLES, SCHEMAS, SIDE_TABLES

NOW = to_epoch_ms(EXAMPLE_SITE.now)
PLACEHOLDER = EXAMPLE_SITE.placeholder_user
HOUSE_BOT = EXAMPLE_SITE.house_bot
(BANNED,), (IGNORED,) = EXAMPLE_SITE.banned_users, EXAMPLE_SITE.ignored_users
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EXPORT_FILES = (*MAIN_TABLES, "siderows", "storefiles")

# All test data, including these accounts and messages, is synthetic.
_COLUMN_DEFAULTS = {
    "posts": dict(
        userid="ann",
        channelid="town",
        rootid="",
        originalid="",
        type="",
        message="hello",
        props="{}",
        fileids="[]",
        ispinned=False,
        createat=NOW - 1,
        updateat=NOW - 1,
        deleteat=0,
    ),
    "users": dict(roles="system_user", emailverified=True, createat=0, updateat=NOW),
    "channels": dict(
        teamid="team", type="O", name="square", creatorid="", updateat=NOW, deleteat=0
    ),
    "teams": dict(name="campus", lastteamiconupdate=0),
    "reactions": dict(userid="ann", emojiname="tada", createat=NOW, deleteat=0),
    "storefiles": dict(is_dir=False),
}
_DEFAULT_SITE_TABLES = {
    "users": [dict(id=PLACEHOLDER)],
    "storefiles": [dict(path=f"stray/{name}", size=1) for name in "abc"],
}


def days_ago(days: float) -> int:
    return NOW - round(days * DAY_MS)


def accounts(*names: str) -> list[dict]:
    return [dict(id=name, username=name) for name in names]


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with their default or null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows_with_defaults = [_COLUMN_DEFAULTS.get(table, {}) | dict(row) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(SCHEMAS[table])), path
    )


def write_export(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a raw export and return its path. Side tables are passed by name and combined into `siderows`."""
    side_rows = [
        dict(row, tablename=name)
        for name in SIDE_TABLES
        for row in tables.get(name, [])
    ]
    side_rows += tables.get("siderows", [])
    tables = (
        _DEFAULT_SITE_TABLES
        | tables
        | {"siderows": [{"rowno": n} | row for n, row in enumerate(side_rows, start=1)]}
    )
    for name in EXPORT_FILES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def query(source: str, sql: str):
    """Run `sql` in DuckDB with the raw export's tables registered as views."""
    connection = duckdb.connect()
    for name in EXPORT_FILES:
        path = Path(source, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def column(df: DataFrame, name: str) -> list:
    return sorted(row[0] for row in df.select(name).collect())


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = df.select(key_col, value_col).collect()
    assert len(rows) == len(dict(rows)), f"{key_col} repeats"
    return dict(rows)


_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def assert_matches_sql(actual_df: DataFrame, source: str, sql: str) -> None:
    """Assert that `actual_df` has the same column names, types and rows as the DuckDB result of `sql`."""
    expected = query(source, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def job(name: str) -> Callable[..., DataFrame]:
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if function := getattr(importlib.import_module(module.name), name, None):
                return function
    raise LookupError(name)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under `folder`, for detecting writes."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def counted_jobs(spark: SparkSession):
    """Yield a list populated on exit with the IDs of Spark jobs started by the block, on any of its threads."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list populated on exit with the physical plans of the block's queries, newest first."""

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(n) for n in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    plans = []
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in takewhile(
            lambda execution: execution.executionId() > last_execution_id,
            iter_executions_newest_first(),
        )
    ]


@contextmanager
def moved_rows(spark: SparkSession):
    """Yield a counter populated on exit with the rows `read`, `shuffled` and `written` to files by the block's jobs."""
    row_counts, sc = Counter(), spark.sparkContext
    with counted_jobs(spark) as job_ids:
        yield row_counts
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        if sc.statusTracker().getStageInfo(stage_id):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=attempt.inputRecords(),
                shuffled=attempt.shuffleWriteRecords(),
                written=attempt.outputRecords(),
            )
