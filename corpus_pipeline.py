"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mask PII and pack.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables. All stages
except the last preserve their input columns, including extra ones. Every stage accepts null ids and duplicate
rows, processes texts without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.llm.cotraining import drop_low_quality, train_quality_model
from chatsteward.llm.decontamination import drop_contaminated
from chatsteward.llm.packing import pack_sequences, explode_pieces
from chatsteward.llm.pii.label_model import train_span_classifier
from chatsteward.llm.pii.labelers import propose_candidates
from chatsteward.llm.pii.spans import mask_personal_data
from chatsteward.llm.queries import PACKING_TOKENIZER, read_corpus_table
from chatsteward.llm.simhash import drop_near_duplicates
from chatsteward.llm.tokens import tokenizer_path
from chatsteward.sources.scratch import ScratchStorage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and blank texts. A score of 0.5 passes."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate group. Texts with no words form one group.

    Ties between equal or null ids are broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item within the maximum edit distance. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII spans with tags and recompute `n_chars`. No rows are dropped, and null texts stay null.

    Spans with the same start offset are replaced with the tag of the PII type listed first.
    """
    candidates_df = propose_candidates(docs)
    masked_df = mask_personal_data(candidates_df, train_span_classifier(candidates_df))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk with its token ids.

    A null text yields only the EOS token, and long texts span multiple sequences. Tied ids are ordered by text hash.
    """
    return explode_pieces(pack_sequences(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_private_spans),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result in shared scratch storage and deleting the previous one."""
    docs = read_corpus_table(spark, sf_dir)
    scratch = ScratchStorage(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.keep_only([docs])
    return docs
