"""Helpers for building small test corpora, with synthetic text generated from syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chatsteward.sources.scratch import create_literal_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key matches spans shard fingerprint score scores kept host words lines row word n draw label buckets content
    metadata slot share ids start part event history quality failed_rules item_id excerpt rank position length annulus
    block visits tie conversation previous fault given cut prefix form root count
""".split()
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0] for word in words
    ).strip()


# Covers null, blank, special-character and very long texts, a duplicate row, a duplicate id, and null ids.
EDGE_CASE_ROWS = [
    (-5, None),
    (9001, ""),
    (9002, " \t\n\x0b\r "),
    (9003, "One"),
    (
        9004,
        "\ufeffÉcole  ÉCOLE\u00a0école 😀 e\u0301. 中文。 <|endoftext|> it's\x1c x ,y\n\n z ",
    ),
    (9005, generate_text(-1, 30_000)),
    (9006, "w" * 20_000),
    (9007, "Said twice over."),
    (9007, "Said twice over."),
    (9007, "Same id, other words."),
    (None, "No id at all."),
    (None, None),
    ((1 << 63) - 1, "The last id."),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) tuples, with extra columns to expose name collisions."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return with_conflicting_columns(
        create_literal_df(spark, full_rows, DOCUMENT_COLUMNS).repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


BASE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_pii_spans(text):
    """Return (type, start, end) for each valid regex match of the four base PII types, sorted by start offset."""
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
