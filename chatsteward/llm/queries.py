"""Jobs that run each operator with its production settings on a directory of corpus tables.

The directory holds `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality),
`benchmark.parquet` (item_id, text), `embeddings.parquet` (vec_id, embedding) and `conversations.parquet` (conv_id,
turn, role, text). A job needs only the tables that it reads. See each operator's docstring for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.llm.chat import messages_to_events, compute_chat_digests, format_chats
from chatsteward.llm.columns import in_fold
from chatsteward.llm.conversation_repair import (
    repair_conversations,
    build_repair_reports,
)
from chatsteward.llm.cotraining import score_quality, train_quality_model
from chatsteward.llm.decontamination import find_contamination
from chatsteward.llm.host_rules import REPETITIVE, TOO_SHORT, apply_host_rules
from chatsteward.llm.language import identify_languages, learn_dictionaries
from chatsteward.llm.maxent import train_and_score
from chatsteward.llm.packing import pack_sequences, explode_pieces
from chatsteward.llm.pii.kinds import PII_KINDS
from chatsteward.llm.pii.label_model import train_span_classifier
from chatsteward.llm.pii.labelers import propose_candidates
from chatsteward.llm.pii.spans import find_personal_data
from chatsteward.llm.pivot_search import (
    build_pivot_index,
    quantise_embeddings,
    find_top_matches,
)
from chatsteward.llm.simhash import find_near_duplicate_groups
from chatsteward.llm.spelling import VariantConfig, group_variants, extract_words
from chatsteward.llm.token_files import read_token_files, write_token_files
from chatsteward.llm.tokens import tokenizer_path
from chatsteward.sources.scratch import resolve_output_dir

FILE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def cotrained_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality probability from content, page metadata and both, and whether it is kept."""
    docs = read_corpus_table(spark, source)
    return score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, source, "labels"))
    )


def maxent_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and maxent language models, with a 10% holdout."""
    docs = read_corpus_table(spark, source)
    held_out = in_fold(0, 10)
    model, scored = train_and_score(docs, held_out)
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, minimum edit distance and partial matches."""
    contamination = find_contamination(
        read_corpus_table(spark, source), read_corpus_table(spark, source, "benchmark")
    )
    min_edits = F.array_min("matches.edits").alias("fewest_edits")
    return contamination.select(
        "doc_id", "contaminated", "item_ids", min_edits, "partial_item_ids"
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint, and the smallest id and size of its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, source))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def huffman_token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    target = resolve_output_dir(spark, target)
    write_token_files(
        read_corpus_table(spark, source),
        tokenizer_path(FILE_TOKENIZER, tokenizer_dir),
        target,
        end_id=0,
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def compression_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language by compression, with 25% of documents held out from dictionary training."""
    docs = read_corpus_table(spark, source)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, learn_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the spans of the base kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    proposals = propose_candidates(read_corpus_table(spark, source), columns=["doc_id"])
    return find_personal_data(proposals, train_span_classifier(proposals)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.base
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return one row per document piece, with its checksum."""
    sequences = pack_sequences(
        read_corpus_table(spark, source),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return explode_pieces(sequences).drop("ids")


def chat_texts(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation as training text with its loss mask, using an injection-safe chat template."""
    return format_chats(
        messages_to_events(read_corpus_table(spark, source, "conversations"))
    )


def chat_text_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return digests of each conversation's turns and of the text its loss mask selects, parsed from `chat_texts`."""
    return compute_chat_digests(chat_texts(spark, source))


def host_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text stats, whether it is too short or repetitive, and whether it and its domain pass."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([TOO_SHORT.name, REPETITIVE.name])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rule_results = apply_host_rules(read_corpus_table(spark, source))
    return rule_results.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        "domain",
        "failed_rules",
        "domain_failed_rules",
    )


def top_inner_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 other embeddings by quantised inner product for each vec_id that is divisible by 20."""
    vectors = quantise_embeddings(read_corpus_table(spark, source, "embeddings"))
    return find_top_matches(
        build_pivot_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def conversation_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation's errors, the minimum-cost edits that fix them, and a digest of the repaired turns."""
    return build_repair_reports(
        repair_conversations(read_corpus_table(spark, source, "conversations"))
    )


def variant_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each recurring long word in the documents to its much more frequent canonical spelling."""
    return group_variants(
        extract_words(read_corpus_table(spark, source), VariantConfig.min_length)
    )
