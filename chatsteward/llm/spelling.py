"""Group rare spellings under frequent words at edit distance 1, using a permuterm index.

Each word gets a terminator and is expanded into all its rotations: `cat$`, `at$c`, `t$ca`, `$cat`. Every letter ends
one rotation. Dropping it leaves a prefix, such as `t$c`, that is shared by the rotations of all words differing only in
that letter (`t$cu`), and is itself a rotation of the word with that letter deleted (`ct`). Sorting the rotations
therefore puts neighbours at edit distance 1 in the same prefix range.

Spark sorts and scans the ranges. A range holds at most one word per letter of the alphabet, regardless of word
frequency or similarity, so there are no hot keys. Instead of emitting pairs, the scan gives each word its neighbour
count and its most frequent neighbour.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsteward.llm.batches import map_batches
from chatsteward.sources.scratch import ScratchStorage, saved

LETTER = r"[A-Za-zÀ-ÿ]"
TERMINATOR = "$"
# Rotations take space quadratic in the word length, so prefixes with more letters than this are sorted by digest.
_MAX_LITERAL_LENGTH = 64
_ENTRY_SCHEMA = "rank long, cut int, prefix string, skips boolean, opens_run boolean"
_ENTRY_BATCH_SIZE = 1 << 15

# DuckDB SQL equivalent of `group_variants` with the default config. Reads from an `occurrences` table.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences GROUP BY word HAVING length(word) >= 7 AND n >= 2
), gapped AS (
    SELECT word, cut, left(word, cut) || substr(word, cut + 2) AS rest FROM words, range(length(word)) AS cuts(cut)
), near(word, other) AS (
    SELECT a.word, b.word FROM gapped a JOIN gapped b USING (cut, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gapped WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM gapped WHERE rest IN (SELECT word FROM words)
), forms AS (
    SELECT own.word, own.n, count(other) AS n_near,
           first(other ORDER BY theirs.n DESC, other) FILTER (theirs.n >= 10 * own.n) AS form,
           max(theirs.n) FILTER (theirs.n >= 10 * own.n) AS form_n
    FROM words own LEFT JOIN near USING (word) LEFT JOIN words theirs ON theirs.word = other
    GROUP BY ALL
), roots(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON roots.word = form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""


@dataclass(frozen=True)
class VariantConfig:
    """Minimum word length (in code points), minimum word count, and minimum form-to-variant frequency ratio."""

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` Latin-1 letters in `text`.

    Only A-Z is lowercased.
    """
    word = F.col("word")
    matches = docs.select(
        "doc_id",
        F.explode(
            F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_length},}}+"), 0)
        ),
    )
    lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return matches.toDF("doc_id", "word").withColumn(
        "word", F.when(word.rlike("[A-Z]"), lowercased).otherwise(word)
    )


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Group spelling variants, given one input row per occurrence of a `word`.

    Returns one row per word with `word`, `form`, `root`, `n`, `n_near` and `form_n`. `n_near` counts the word's
    neighbours: words that differ by one inserted, deleted or substituted code point. `form` is the most frequent
    neighbour, with ties broken by code-point order. Its count `form_n` must be at least `ratio` times the word's
    count `n`; otherwise both are null. `root` is the last word in the chain of forms.

    Duplicate rows are all counted and null words are ignored. Words may have any length and contain any character,
    including the terminator. Empty input returns no rows. Extra columns are ignored.
    """
    if config.ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counts = (
        occurrences.filter(F.length("word") >= config.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with ScratchStorage(occurrences.sparkSession) as scratch:
        # The most frequent word has the lowest rank, so rank serves as both word id and priority when choosing a form.
        words = scratch.save(counts.filter(F.col("n") >= config.min_count)).orderBy(
            F.desc("n"), "word"
        )
        words = scratch.save(words.withColumn("rank", F.monotonically_increasing_id()))
        meets_ratio = F.col("best.n") >= config.ratio * F.col("n")
        forms = saved(
            words.join(
                _aggregate_neighbours(_build_permuterm_index(words)), "rank", "left"
            )
            .withColumn("best_rank", F.coalesce("best_rank", "rank"))
            .join(
                words.selectExpr("rank AS best_rank", "struct(word, n) AS best"),
                "best_rank",
            )
            .select(
                "word",
                F.when(meets_ratio, F.col("best.word")).alias("form"),
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(meets_ratio, F.col("best.n")).alias("form_n"),
            )
        )
    with_roots = forms.join(_resolve_roots(forms, config.ratio), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_permuterm_index(words: DataFrame) -> DataFrame:
    """Index each rotation under two prefixes: the full rotation, and the rotation minus its last letter (`skips`).

    `cut` is the number of letters after the terminator. Dropping either of two identical adjacent letters gives the
    same word, so only the first letter of a run (`opens_run`) counts as an insertion or deletion.
    """
    word = F.col("word")
    cut = F.col("cut")
    length = F.length("word")

    def build_entry(skips: bool) -> Column:
        prefix = F.concat(
            F.substr(word, cut + 1 + int(skips)), F.lit(TERMINATOR), F.left(word, cut)
        )
        opens_run = F.lit(skips) & (
            (cut == 0)
            | (F.substr(word, cut, F.lit(1)) != F.substr(word, cut + 1, F.lit(1)))
        )
        return F.struct(
            prefix.alias("prefix"),
            F.lit(skips).alias("skips"),
            opens_run.alias("opens_run"),
        )

    # Index entries are about 50x the size of their word, so spread words over all shuffle partitions before exploding.
    repartitioned = words.repartition(
        int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "rank"
    )
    n_letters = length - F.col("skips").cast("int")
    literal_entries = (
        repartitioned.filter(length <= _MAX_LITERAL_LENGTH + 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), length)))
        .select(
            "rank",
            "word",
            "cut",
            F.inline(F.array(build_entry(False), build_entry(True))),
        )
        .filter(n_letters.between(cut, _MAX_LITERAL_LENGTH))
        .drop("word")
    )
    return literal_entries.union(
        map_batches(
            words.filter(length > _MAX_LITERAL_LENGTH),
            _hash_long_word_entries,
            _ENTRY_SCHEMA,
        )
    )


def _hash_long_word_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build index entries for long words in linear time by incrementally hashing each side of the cut."""

    def iter_prefix_digests(letters: Iterable[str]) -> Iterator[str]:
        hasher = blake2b(digest_size=16)
        yield hasher.hexdigest()
        for letter in letters:
            hasher.update(letter.encode())
            yield hasher.hexdigest()

    def iter_entries(rank: int, word: str) -> Iterator[tuple]:
        suffix_digests = list(iter_prefix_digests(reversed(word)))[::-1]
        for cut, prefix_digest in enumerate(iter_prefix_digests(word)):
            yield rank, cut, suffix_digests[cut] + prefix_digest, False, False
            if cut < len(word) and len(word) - 1 > _MAX_LITERAL_LENGTH:
                yield rank, cut, suffix_digests[
                    cut + 1
                ] + prefix_digest, True, cut == 0 or word[cut - 1] != word[cut]

    fields = {
        "rank": pa.int64(),
        "cut": pa.int32(),
        "prefix": pa.string(),
        "skips": pa.bool_(),
        "opens_run": pa.bool_(),
    }
    for batch in batches:
        entries = (
            entry
            for row in batch.to_pylist()
            for entry in iter_entries(row["rank"], row["word"])
        )
        while chunk := list(islice(entries, _ENTRY_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(fields)))


def _aggregate_neighbours(entries: DataFrame) -> DataFrame:
    """For each `rank` with neighbours, return the neighbour count and the lowest rank, including its own."""
    prefix_window = Window.partitionBy("prefix", "cut")
    with_stats = entries.withColumns(
        {
            "members": F.count("*").over(prefix_window),
            "longer": F.count_if("skips").over(prefix_window),
            "insertions": F.count_if("opens_run").over(prefix_window),
            "best_rank": F.min("rank").over(prefix_window),
        }
    )
    deletions = F.when(
        F.col("opens_run"), F.col("members") - F.col("longer")
    ).otherwise(0)
    n_neighbours = F.when(F.col("skips"), F.col("longer") - 1 + deletions).otherwise(
        F.col("insertions")
    )
    matches_by_rank = with_stats.filter("members > 1").groupBy("rank")
    return matches_by_rank.agg(
        F.sum(n_neighbours).alias("n_near"), F.min("best_rank").alias("best_rank")
    )


def _resolve_roots(forms: DataFrame, ratio: int) -> DataFrame:
    """Resolve the `root` of each word that has a form.

    Counts grow by a factor of at least `ratio` per hop, so chains are short. The join key is always a word's direct
    form rather than its root, so no key has more rows than a word has neighbours.
    """
    edges = forms.filter(F.isnotnull("form"))
    min_count, max_count = edges.agg(F.min("n"), F.max("form_n")).first()
    roots = edges.selectExpr("word", "form AS root")
    n_hops = 1
    while min_count and min_count * ratio ** (n_hops + 1) <= max_count:
        joined = edges.join(roots.withColumnRenamed("word", "form"), "form", "left")
        roots = joined.selectExpr("word", "coalesce(root, form) AS root")
        n_hops = n_hops + 1
    return roots
