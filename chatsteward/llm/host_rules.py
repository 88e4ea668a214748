"""Quality rules evaluated per registrable domain: if too many of a site's pages fail, all of its pages are rejected.

Implemented entirely with DataFrame expressions. Text metrics are computed map-side, so only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.columns import let, null_to_empty
from chatsteward.llm.domains import COMMON_SUFFIXES, registrable_domain
from chatsteward.llm.groups import hot_key_join
from chatsteward.sources.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
# Minimum and maximum prior strength, in documents: a single page never fails a domain, but enough pages always can.
_PRIOR_STRENGTH = (4.0, 1000.0)


@dataclass(frozen=True)
class Rule:
    """`fails` is a SQL predicate on the `measure_texts` columns. `host_limit` is a domain's max smoothed failure rate."""

    name: str
    fails: str
    host_limit: float


TOO_SHORT = Rule("too_short", "n_words < 50", 0.8)
REPETITIVE = Rule("repetitive", "100 * n_repeat_words > 50 * n_words", 0.5)
SYMBOL_HEAVY = Rule("symbol_heavy", "100 * n_symbols > 10 * word_chars", 0.5)
REPEATED_LINES = Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines", 0.5)
RULES = (TOO_SHORT, REPETITIVE, SYMBOL_HEAVY, REPEATED_LINES)


def apply_host_rules(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return the `measure_texts` columns plus `failed_rules`, `domain_failed_rules` and `kept` (true if both are empty).

    Hosts are grouped by registrable domain, as determined by `suffixes`. A null text has no words and fails as too
    short; long texts are not truncated. A row without a `source` has no domain and only gets document-level checks.
    A count exactly at a threshold passes. Duplicate rows are preserved and each counts towards its domain, and
    `doc_id` may be null. Empty input returns no rows. Other columns are ignored.
    """
    failed_rules = _true_condition_names(
        {rule.name: F.expr(rule.fails) for rule in rules}
    )
    metrics_df = saved(measure_texts(docs_df, suffixes)).withColumn(
        "failed_rules", failed_rules
    )
    domain_results_df = evaluate_domains(metrics_df, rules).select(
        "domain", "n_docs", "domain_failed_rules"
    )
    passes_rules = F.size(F.concat("failed_rules", "domain_failed_rules")) == 0
    joined_df = hot_key_join(metrics_df, domain_results_df, "domain", "n_docs")
    return joined_df.select(
        *metrics_df.columns, "domain_failed_rules", passes_rules.alias("kept")
    )


def measure_texts(
    docs_df: DataFrame, suffixes: Sequence[str] = COMMON_SUFFIXES
) -> DataFrame:
    """Return doc_id, the `domain` of the hostname or address in `source` ('' if none), and metrics for `text`.

    The metrics are n_words, word_chars (code points in words), n_symbols, n_lines (non-blank lines), n_dup_lines
    (non-blank lines that duplicate an earlier one) and n_repeat_words (words covered by a repeated trigram).
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenised_df = docs_df.select(
        "doc_id", "source", null_to_empty("text").alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    }
    domain = registrable_domain("source", suffixes).alias("domain")
    return tokenised_df.select(
        "doc_id",
        domain,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def evaluate_domains(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Aggregate `failed_rules` by `domain` into n_docs, `rates` (smoothed failure rates) and domain_failed_rules.

    Each rule's rate is the beta posterior mean under a prior fitted to all domains. Small domains shrink towards the
    overall mean, while large ones stay near their observed rate. The prior alone never fails a domain: the observed
    rate must exceed the threshold too.
    """
    failures = F.struct(
        *(
            F.count_if(F.array_contains("failed_rules", rule.name)).alias(rule.name)
            for rule in rules
        )
    )
    domains_df = saved(
        metrics_df.groupBy("domain").agg(
            F.count("*").alias("n_docs"), failures.alias("failures")
        )
    )
    has_domain, failures, n_docs = (
        F.col("domain") != "",
        F.col("failures"),
        F.col("n_docs"),
    )
    priors = estimate_beta_priors(
        domains_df.filter(has_domain), [rule.name for rule in rules]
    )
    rates = {
        name: (failures[name] + alpha) / (n_docs + alpha + beta)
        for name, (alpha, beta) in priors.items()
    }
    exceeds_limit = {
        rule.name: has_domain
        & (F.least(rates[rule.name], failures[rule.name] / n_docs) > rule.host_limit)
        for rule in rules
    }
    return domains_df.select(
        "domain",
        "n_docs",
        F.struct(*(rate.alias(name) for name, rate in rates.items())).alias("rates"),
        _true_condition_names(exceeds_limit).alias("domain_failed_rules"),
    )


def estimate_beta_priors(
    domains_df: DataFrame, rule_names: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Estimate alpha and beta for each field of `failures`, using the beta-binomial method of moments.

    Domains are weighted equally so that one large site cannot dominate the prior. Given within-domain correlation r,
    a rate over n documents has variance `mean * (1 - mean) * (1/n + r * (1 - 1/n))`.
    """
    rates = [F.col("failures")[name] / F.col("n_docs") for name in rule_names]
    moment_exprs = [
        F.array(F.coalesce(F.avg(rate), F.lit(0.0)), F.var_pop(rate)) for rate in rates
    ]
    mean_inv_n, *moments = domains_df.agg(
        F.coalesce(F.avg(1 / F.col("n_docs")), F.lit(1.0)), *moment_exprs
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    priors = {}
    for name, (mean, variance) in zip(rule_names, moments, strict=True):
        bernoulli_var = mean * (1 - mean)
        correlation = (
            (variance / bernoulli_var - mean_inv_n) / (1 - mean_inv_n)
            if bernoulli_var and mean_inv_n < 1
            else 0.0
        )
        strength = (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        )
        priors[name] = (mean * strength, (1 - mean) * strength)
    return priors


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicates adjacent, so this runs in O(n log n)."""

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *(words[start + i] for i in range(_WINDOW_WORDS))).alias(
                "text"
            ),
            start.alias("at"),
        )

    def find_duplicates(ngrams: Column) -> Column:
        def matches_at(ngram: Column, i: Column) -> Column:
            return ngram["text"].eqNullSafe(F.get(ngrams, i)["text"])

        return F.filter(
            ngrams, lambda ngram, i: matches_at(ngram, i - 1) | matches_at(ngram, i + 1)
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_ngram)
    )
    positions = F.transform(
        let(sorted_ngrams, find_duplicates),
        lambda x: F.sequence(x["at"], x["at"] + _WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
