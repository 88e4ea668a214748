"""Detect faults in stored conversations and make each one well-formed at minimum edit cost.

A turn is labelled with the first fault that applies: `blank`; `duplicate`, if it repeats an earlier turn's role and
text; or `truncated`, if it does not end in `.`, `!` or `?`. Blank and duplicate turns are always deleted. The others
are kept, deleted or reassigned the expected role, and empty turns are inserted, at the costs in `edit_search`. Only the
first letter of a role matters.

Texts stay in the JVM; the search receives one character per turn. A typical conversation is shuffled once. A long one
is split into parts, and each part is summarised by its transition costs between every pair of states. Running the same
search over those summaries, level by level, gives each part's entry and goal states. The result is identical to a
single search over the whole conversation, but no task holds more than one part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chatsteward.llm import edit_search
from chatsteward.llm.batches import batch_udf, map_batches
from chatsteward.llm.columns import null_to_empty
from chatsteward.llm.edit_search import (
    CLOSING,
    DONE,
    OTHER,
    START,
    UNUSABLE,
    Transition,
    Step,
)
from chatsteward.llm.groups import with_group_row_numbers, split_by_group_size
from chatsteward.sources.scratch import saved

TURNS_PER_PART = 64
FAULTS = ("blank", "duplicate", "truncated")
METRICS = ("gaps", *FAULTS, "illegal", "cost")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_DEFAULT_BOUNDARY_STATES = {"entry": START, "goal": DONE}
# A serialised step: for each state, its transitions as [cost, next state] pairs.
_STEP_SCHEMA = "array<array<array<long>>>"
_REPAIR_SCHEMA = (
    "struct<audit: string, cost: long, turns: array<struct<place: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Repair `turns` (conv_id, turn, role, text), returning one row per conv_id and `part` in [0, `n_parts`).

    A part covers at most `turns_per_part` input turns; this limit does not affect the repair. Each row has the repaired
    `turns` (turn, role, text; inserted turns have a null number), the `audit` of the edits, their `cost`, and counts of
    turns with each fault, missing turn numbers (`gaps`) and `illegal` role transitions. Ties on cost are broken by the
    ASCII order of the audit.

    Turns are ordered by number, nulls first, and then by role and text. A null role or text is treated as empty, and
    texts of any length are compared in full. A repeated row counts as a duplicate. Rows with a null conv_id form one
    conversation. Empty input returns no rows. Other columns are ignored.
    """
    if not 2 <= turns_per_part <= 512:
        raise ValueError("turns_per_part must be from 2 to 512")
    df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    spark, (short_df, long_df) = turns.sparkSession, split_by_group_size(
        df, "conversation", turns_per_part
    )
    parts = _aggregate_parts(_annotate_short_conversations(short_df)).withColumns(
        {name: F.lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()}
    )
    if long_df is not None:
        compose_udf = _make_search_udf(
            spark,
            lambda turn_codes: _serialize_composed_steps(
                edit_search.build_steps(turn_codes)
            ),
            _STEP_SCHEMA,
            remember=True,
        )
        long_parts = saved(
            _aggregate_parts(_annotate_long_conversations(long_df, turns_per_part))
        )
        parts = parts.unionByName(
            _with_boundary_states(long_parts, compose_udf("spelling"), turns_per_part)
        )

    def build_repaired_turn(edit: Column) -> Column:
        source = F.get("given", edit["place"])
        role = F.coalesce(edit["role"], source["role"])
        return F.struct(
            source["turn"].alias("turn"),
            role.alias("role"),
            null_to_empty(source["text"]).alias("text"),
        )

    repair = _make_search_udf(spark, edit_search.repair, _REPAIR_SCHEMA, remember=True)(
        "spelling", "entry", "goal"
    )
    return parts.withColumn("repair", repair).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        F.transform("repair.turns", build_repaired_turn).alias("turns"),
        "repair.audit",
        *METRICS[:-1],
        "repair.cost",
    )


def build_repair_reports(parts: DataFrame) -> DataFrame:
    """Aggregate repaired `parts` into one row per conv_id with the `METRICS`, the full `audit` and `repaired_sha256`.

    The digest covers the repaired turns formatted as `role:text` and joined by newlines. Hashing is sequential, so the
    parts of a long conversation are streamed through a single task, one at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    parts = parts.select(
        "conv_id",
        "part",
        "n_parts",
        *METRICS,
        "audit",
        F.array_join(lines, "\n").alias("text"),
    )
    single_part = parts.where("n_parts = 1").selectExpr(
        "conv_id", *METRICS, "audit", "sha2(text, 256) AS repaired_sha256"
    )
    schema = single_part.schema.toNullable()
    arrow_schema = pa.schema(to_arrow_type(schema))

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            totals, audit, digest, separator = (
                dict.fromkeys(METRICS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audit.append(part["audit"])
                if part["text"]:
                    digest.update(separator + part["text"].encode())
                    separator = b"\n"
            report = {
                "conv_id": conv_id,
                "audit": "".join(audit),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report | totals], arrow_schema)

    sorted_parts = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(map_batches(sorted_parts, merge_parts, schema.toDDL()))


def _annotate_short_conversations(turns: DataFrame) -> DataFrame:
    """Add each turn's position, previous turn and duplicate flag to short conversations, using window functions."""
    window = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    numbered = turns.withColumns(
        {
            "position": F.row_number().over(window),
            "previous": F.lag(F.struct("turn", "role")).over(window),
        }
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("position")
        )
        > 1
    )
    return numbered.withColumns(
        {
            "is_repeat": is_duplicate,
            "part": F.lit(0).cast("long"),
            "n_parts": F.lit(1).cast("long"),
        }
    )


def _annotate_long_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the same columns as `_annotate_short_conversations`, joining on row numbers to avoid hot keys."""
    numbered = with_group_row_numbers(turns, "conversation", ["turn", "role", "text"])
    previous = numbered.where("position + 1 < n_rows").selectExpr(
        "row + 1 AS row", "struct(turn, role) AS previous"
    )
    first_occurrences = numbered.groupBy(
        "conversation", "role", F.sha2("text", 256)
    ).agg(F.min("row").alias("row"))
    return (
        numbered.join(previous, "row", "left")
        .join(
            first_occurrences.select("row", F.lit(False).alias("is_repeat")),
            "row",
            "left",
        )
        .fillna(True, ["is_repeat"])
        .withColumns(_part_columns("position", "n_rows", turns_per_part))
    )


def _part_columns(
    position_col: str, count_col: str, part_size: int
) -> dict[str, Column]:
    return {
        "part": F.expr(f"{position_col} div {part_size}"),
        "n_parts": F.expr(f"({count_col} - 1) div {part_size} + 1"),
    }


def _aggregate_parts(turns: DataFrame) -> DataFrame:
    """Aggregate each part's input turns (`given`), their encoding for the search (`spelling`) and the fault counts."""
    text = F.col("text")
    role_initial = F.left("role", F.lit(1))
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    role_code = F.when(role_initial.isin("s", "u", "a"), role_initial).otherwise(OTHER)
    turn_code = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", F.upper(role_code))
        .otherwise(UNUSABLE)
    )
    is_illegal = ~F.concat(F.left("previous.role", F.lit(1)), role_initial).isin(
        *_VALID_ROLE_TRANSITIONS
    )
    return (
        turns.withColumn("fault", fault)
        .groupBy("conversation", "part", "n_parts")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "position", turn_code.alias("letter"), "turn", "role", "text"
                    )
                )
            ),
            F.sum(F.greatest(F.try_subtract("turn", "previous.turn") - 1, F.lit(0))),
            *(F.count_if(F.col("fault") == name) for name in FAULTS),
            F.count_if(is_illegal),
        )
        .toDF("conversation", "part", "n_parts", "given", *METRICS[:-1])
        .withColumn(
            "spelling",
            F.concat_ws(
                "", "given.letter", F.when(F.expr("part + 1 = n_parts"), CLOSING)
            ),
        )
    )


def _with_boundary_states(
    parts: DataFrame, step_expr: Column, part_size: int
) -> DataFrame:
    """Add to each of the saved `parts` its entry and goal states in the optimal repair of its conversation."""
    spark = parts.sparkSession
    multi_part = parts.where("n_parts > 1")
    single_part = parts.where("n_parts = 1").withColumns(
        {name: F.lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()}
    )
    if multi_part.isEmpty():
        return single_part
    # Composing steps is CPU-heavy relative to the data size, so repartition across all cores first.
    repartitioned = multi_part.repartition(
        spark.sparkContext.defaultParallelism, "conversation", "part"
    )
    parent_parts = (
        repartitioned.select(
            "conversation",
            "part",
            "n_parts",
            F.struct("part", step_expr.alias("moves")).alias("step"),
        )
        .withColumns(_part_columns("part", "n_parts", part_size))
        .groupBy("conversation", "part", "n_parts")
        .agg(F.sort_array(F.collect_list("step"))["moves"].alias("steps"))
    )
    compose_udf = _make_search_udf(
        spark, lambda steps: _serialize_composed_steps(_steps(steps)), _STEP_SCHEMA
    )
    child_states = _make_search_udf(
        spark, _find_boundary_states, "array<struct<entry: int, goal: int>>"
    )("steps", "entry", "goal")
    boundary_states = (
        _with_boundary_states(saved(parent_parts), compose_udf("steps"), part_size)
        .select(
            "conversation", "part", F.posexplode(child_states).alias("place", "ends")
        )
        .select(
            "conversation",
            (F.col("part") * part_size + F.col("place")).alias("part"),
            "ends.*",
        )
    )
    return single_part.unionByName(
        multi_part.join(saved(boundary_states), ["conversation", "part"])
    )


def _steps(stored: list) -> list[Step]:
    return [
        [
            [Transition(*transition) for transition in transitions]
            for transitions in step
        ]
        for step in stored
    ]


def _serialize_composed_steps(steps: list[Step]) -> list:
    return [
        [[t.cost, t.state] for t in transitions]
        for transitions in edit_search.compose_steps(steps)
    ]


def _find_boundary_states(stored: list, entry: int, goal: int) -> list[tuple[int, int]]:
    return list(
        pairwise(
            [
                entry,
                *(
                    t.state
                    for _, t in edit_search.PathSearch(_steps(stored), goal).path(entry)
                ),
            ]
        )
    )


def _make_search_udf(
    spark: SparkSession, search: Callable, return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a per-row `search` in a batch UDF. `remember` caches results, since most conversations encode alike."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        search_fn = lru_cache(None)(search) if remember else search
        return pa.array(
            list(map(search_fn, *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    return batch_udf(spark, apply, return_type)
