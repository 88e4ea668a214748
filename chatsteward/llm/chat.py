"""Convert a chat service's event log to training text using only DataFrame expressions.

Each event has `conv_id`, `turn` (the message's position in the conversation), `message_id` (distinguishes
messages within a turn), `seq` (log sequence number), `role`, `text`, and one of these `kind` values:

- `message` creates a message, with or without text;
- `delta` appends streamed text to it;
- `edit` replaces its text;
- `regenerate` discards its text and starts a new attempt, which later deltas append to;
- `delete` removes it.

A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. Within a role or text, `<|` and anything that
looks like an escaped `<|` get one extra backslash. This prevents turn delimiter injection and is reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsteward.llm.columns import let, null_to_empty, running_totals
from chatsteward.llm.groups import with_group_row_numbers, split_by_group_size

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_SPLIT_ABOVE_EVENTS = 1 << 15

# Reference DuckDB SQL, equivalent to formatting a `conversations` table and calling `compute_chat_digests`.
CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
       length(learned) AS loss_chars, sha256(learned) AS loss_sha256,
       length(transcript) + n_turns * length('<|im_start|><|im_end|>')
           + len(regexp_extract_all(transcript, '<\\*\|')) AS formatted_chars
FROM joined
"""


def format_chats(
    events_df: DataFrame, messages_per_part: int = 256, loss_role: str = "assistant"
) -> DataFrame:
    """Render conversations as training text, returning `conv_id`, `part`, `n_parts`, `text` and `loss_spans`.

    Loss spans locate the text of `loss_role` messages as zero-based, end-exclusive code point offsets. Each part has
    at most `messages_per_part` messages, and concatenating the parts from 0 gives the full conversation. Events of
    normal-sized conversations are shuffled once. Oversized conversations are distributed across all tasks, even if
    their turn numbers are all equal or null.

    See `resolve_final_messages` for event edge cases. Messages in the same turn are ordered by role, then text, and
    null turns sort last. Texts may be empty or of any length. Empty input returns no rows. Extra columns are ignored.
    """
    sort_keys = [F.isnull("turn"), "turn", "role", "text"]

    def group_into_parts(numbered_df: DataFrame) -> DataFrame:
        part = f"position div {messages_per_part}"
        n_parts = f"(n_rows - 1) div {messages_per_part} + 1"
        return numbered_df.groupBy(
            "conversation", F.expr(part).alias("part"), F.expr(n_parts).alias("n_parts")
        ).agg(F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("messages"))

    normal_df, oversized_df = split_by_group_size(
        _known(events_df), "conversation", _SPLIT_ABOVE_EVENTS
    )
    ordered_window = Window.partitionBy("conversation").orderBy(*sort_keys)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbering_cols = {
        "position": F.row_number().over(ordered_window) - 1,
        "n_rows": F.count("*").over(unbounded_window),
    }
    parts_df = group_into_parts(
        _folded(normal_df.repartition("conversation")).withColumns(numbering_cols)
    )
    if oversized_df is not None:
        parts_df = parts_df.union(
            group_into_parts(
                with_group_row_numbers(_folded(oversized_df), "conversation", sort_keys)
            )
        )

    def render_turn(message: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(TURN_START), _escape_role(message["role"]), F.lit("\n")
            ).alias("head"),
            escape(message["text"]).alias("body"),
            (message["role"] == loss_role).alias("learned"),
        )

    def compute_loss_spans(end_offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            end = end_offsets[i] - len(TURN_END)
            return F.when(
                turn["learned"],
                F.struct(
                    (end - F.length(turn["body"])).alias("start"), end.alias("end")
                ),
            )

        return F.array_compact(F.transform("turns", build_span))

    return (
        parts_df.withColumn("turns", F.transform("messages", render_turn))
        .withColumn(
            "pieces",
            F.transform(
                "turns",
                lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END)),
            ),
        )
        .select(
            "conversation.conv_id",
            "part",
            "n_parts",
            F.concat_ws("", "pieces").alias("text"),
            let(
                running_totals(F.transform("pieces", lambda piece: F.length(piece))),
                compute_loss_spans,
            ).alias("loss_spans"),
        )
    )


def resolve_final_messages(events_df: DataFrame) -> DataFrame:
    """Replay possibly out-of-order events and return each message's final conv_id, turn, message_id, role and text.

    Events are deduplicated, and those with an unknown or null kind are dropped. Ties on `seq` are broken by
    `EVENT_KINDS` order, then by text; a null `seq` sorts first. The last non-null role is used, defaulting to ''.
    Null text is treated as empty. Deltas do not require a preceding `message` event, but do not restore a deleted
    message. Null is a valid grouping key for `conv_id`, `turn` and `message_id`.
    """
    return _folded(_known(events_df)).select(
        "conversation.conv_id", "turn", "message_id", "role", "text"
    )


def messages_to_events(messages_df: DataFrame) -> DataFrame:
    """Convert final messages (conv_id, turn, role, text) to one event each. Duplicate rows remain separate messages."""
    event_exprs = (
        "monotonically_increasing_id() AS message_id",
        "0L AS seq",
        "'message' AS kind",
    )
    return messages_df.selectExpr("conv_id", "turn", *event_exprs, "role", "text")


def compute_chat_digests(parts_df: DataFrame) -> DataFrame:
    """Parse formatted parts and compute counts and checksums per conv_id, for comparing copies of a dataset.

    Returns n_turns, turns_sha256 (over each role and text, both newline-terminated), loss_chars and loss_sha256 (over
    all text in the loss spans), and formatted_chars. SHA-256 needs a single string, so this is the only step that
    collects all parts of a long conversation into one row. Null conv_ids form one conversation, empty input returns
    no rows, and extra columns are ignored.
    """
    turns = parse_turns(F.col("text"))
    is_split = F.col("n_parts") > 1
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = parts_df.withColumns(
        {
            "lines": lines,
            "learned": extract_loss_span_texts(F.col("text"), F.col("loss_spans")),
        }
    )

    def compute_digest(column: str) -> Column:
        text = F.concat_ws("", column)
        sorted_parts = F.sort_array(
            F.collect_list(F.when(is_split, F.struct("part", text.alias("text"))))
        )
        return F.coalesce(
            F.max(F.when(~is_split, F.sha2(text, 256))),
            F.sha2(F.concat_ws("", sorted_parts["text"]), 256),
        )

    return parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("lines")).alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum(F.length(F.concat_ws("", "learned"))).alias("loss_chars"),
        compute_digest("learned").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )


def _known(events_df: DataFrame) -> DataFrame:
    event = F.struct(
        "seq",
        F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")),
        "kind",
        "text",
        "role",
    )
    conversation = F.struct("conv_id").alias("conversation")
    return events_df.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        conversation, "turn", "message_id", event.alias("event")
    )


def _folded(events_df: DataFrame) -> DataFrame:
    histories = events_df.groupBy("conversation", "turn", "message_id")
    histories = histories.agg(F.sort_array(F.collect_set("event")).alias("history"))
    history = F.col("history")
    # Every non-delta event resets the text, so only the last reset and the deltas after it are needed.
    last_reset_index = F.array_max(
        F.transform(
            history, lambda event, i: F.when(event["kind"] != "delta", i).otherwise(0)
        )
    )
    current_df = histories.withColumn(
        "current", F.slice(history, last_reset_index + 1, F.size(history))
    )
    return current_df.filter(F.col("current")[0]["kind"] != "delete").select(
        "conversation",
        "turn",
        "message_id",
        null_to_empty(
            F.try_element_at(F.array_compact(history["role"]), F.lit(-1))
        ).alias("role"),
        F.concat_ws("", F.col("current")["text"]).alias("text"),
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered `text` into the original role and text of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        return F.struct(
            _unescape_role(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(text: Column, spans: Column) -> Column:
    """Extract and unescape each loss span from rendered `text`."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _escape_role(role: Column) -> Column:
    """Escape a role and percent-encode its newlines, since a newline terminates the role header."""
    return escape(
        F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    )


def _unescape_role(role: Column) -> Column:
    return F.replace(
        F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
    )
