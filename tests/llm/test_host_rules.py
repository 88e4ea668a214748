import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chatsteward.llm.domains import registrable_domain, parse_suffix_rules
from chatsteward.llm.host_rules import (
    apply_host_rules,
    estimate_beta_priors,
    measure_texts,
)
from chatsteward.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    split_words,
    documents,
    generate_text,
    uses_python_udf,
)
from tests.support import to_multiset


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "\n", " \n", "\r\n", "<#> ", "😀"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(200)] + [
        (-1, "x " * 50_000),
        *EDGE_CASE_ROWS,
    ]
    metrics_df = measure_texts(documents(spark, rows))
    assert not uses_python_udf(metrics_df)
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, "site", *counts(text)) for doc_id, text in rows
    )


def test_rejects_domain_only_with_sufficient_evidence(spark):
    clean_text = generate_text(0, 80)
    spam_text = "buy now " * 40
    pages = [
        (f"site{n}.example", text)
        for n in range(12)
        for text in [clean_text] * 18 + [spam_text] * (n % 3)
    ]
    pages += [(f"https://www.Farm.example/page/{n}", spam_text) for n in range(150)] + [
        ("farm.example:8080", clean_text)
    ]
    pages += [
        ("unlucky.example", spam_text),
        ("unlucky.example", spam_text),
        ("unlucky.example", clean_text),
    ]
    pages += [(None, spam_text)] * 30 + [(None, clean_text), ("site0.example", None)]
    result_df = apply_host_rules(
        documents(spark, [(None, text, "en", source) for source, text in pages])
    )
    rows = result_df.collect()
    assert len(rows) == len(pages) and not uses_python_udf(result_df)
    assert not any(row.kept for row in rows if row.failed_rules)
    rejected = [
        (row.domain, row.domain_failed_rules)
        for row in rows
        if not row.failed_rules and not row.kept
    ]
    assert rejected == [("farm.example", ["repetitive"])]


def test_subdomains_are_grouped_and_prior_does_not_reject_clean_domain(spark):
    clean_text = generate_text(0, 80)
    spam_text = "buy now " * 40
    for host_template, expect_kept in (
        ("s{}.farm.example", False),
        ("farm{}.example", True),
    ):
        pages = [(n, spam_text, "en", host_template.format(n)) for n in range(150)] + [
            (150, clean_text, "en", host_template.format(150))
        ]
        pages += [(n, clean_text, "en", "innocent.org") for n in range(151, 154)]
        kept_rows = apply_host_rules(documents(spark, pages)).filter("kept").collect()
        assert sorted(row.doc_id for row in kept_rows) == [150] * expect_kept + [
            151,
            152,
            153,
        ]


def test_registrable_domain_applies_suffix_rules(spark):
    rules = parse_suffix_rules(
        "// made up\nco.uk\n\n*.ck\n!www.ck remark\nPages.Host.example\n"
    )
    expected = {
        "HTTPS://ann@News.Shop.co.uk:80/a.b?c": "shop.co.uk",
        "a.b.site.org.": "site.org",
        "x.y.any.ck": "y.any.ck",
        "x.www.ck": "www.ck",
        "m.ann.pages.host.example": "ann.pages.host.example",
        "co.uk": "co.uk",
        "intranet": "intranet",
        "http://10.1.2.3/": "10.1.2.3",
        "http://[::1]:8080": "[::1]",
        None: "",
    }
    sources_df = create_literal_df(
        spark, [(source,) for source in expected], "source string"
    )
    assert (
        dict(sources_df.select("source", registrable_domain("source", rules)).collect())
        == expected
    )


def test_filter_decisions_match_reference(spark):
    rng = random.Random(0)
    texts = [generate_text(0, 80), "few words", "buy now " * 40]
    pages = []
    for site in range(60):
        weights = [rng.random() ** 2 for _ in texts]
        pages += [
            (f"site{site}.co.uk", text)
            for text in rng.choices(texts, weights, k=rng.randint(1, 30))
        ]
    failures = defaultdict(list)
    for domain, text in pages:
        failures[domain].append([text == texts[1], text == texts[2]])
    doc_counts = np.array(
        [[len(domain_failures)] for domain_failures in failures.values()]
    )
    rates = np.array(
        [np.mean(domain_failures, axis=0) for domain_failures in failures.values()]
    )
    prior_mean = rates.mean(axis=0)
    mean_inverse_count = np.mean(1 / doc_counts)
    prior_strength = np.clip(
        (1 - mean_inverse_count)
        / (rates.var(axis=0) / (prior_mean * (1 - prior_mean)) - mean_inverse_count)
        - 1,
        4,
        1000,
    )
    posterior_rates = (rates * doc_counts + prior_mean * prior_strength) / (
        doc_counts + prior_strength
    )
    is_rejected = dict(
        zip(
            failures,
            (np.minimum(posterior_rates, rates) > [0.8, 0.5]).any(axis=1),
            strict=True,
        )
    )

    docs_df = documents(
        spark,
        [
            (n, text, "en", f"h{n % 3}.{domain}")
            for n, (domain, text) in enumerate(pages)
        ],
    )
    expected = [text == texts[0] and not is_rejected[domain] for domain, text in pages]
    assert [row.kept for row in sorted(apply_host_rules(docs_df).collect())] == expected
    assert 0 < sum(is_rejected.values()) < (rates > [0.8, 0.5]).any(axis=1).sum()


def test_count_exactly_at_threshold_passes(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words,
        unique_words[:49],
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
    ]
    result_df = apply_host_rules(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert [row.failed_rules for row in sorted(result_df.collect())] == [
        [],
        ["too_short"],
        [],
        ["repetitive"],
    ]


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, 5000))
    rows = [
        (int(n_docs), {"rule": int(n_failures)})
        for n_docs, n_failures in zip(doc_counts, failures, strict=True)
    ]
    hosts_df = create_literal_df(
        spark, rows, "n_docs long, failures struct<rule: long>"
    )
    assert estimate_beta_priors(hosts_df, ["rule"])["rule"] == pytest.approx(
        (3, 12), rel=0.2
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, [])).collect() == []
