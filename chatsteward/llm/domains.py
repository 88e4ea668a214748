"""Extract the registrable domain of a URL using rules in Public Suffix List format."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.llm.columns import let, null_to_empty

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:]*+)"
_IP_ADDRESS_PATTERN = r"^\[|^[0-9.]++$"

# Country-code TLDs that register names under these second-level domains, and platforms with a subdomain per customer.
_COUNTRIES = "ar au br cn co eg hk id il in jp ke kr mx my ng nz pe ph pk pl sg th tr tw ua uk vn za"
_SECOND_LEVELS = "ac co com edu go gov ne net or org"
_PLATFORMS = "blogspot.com github.io gitlab.io herokuapp.com netlify.app pages.dev vercel.app wordpress.com"
COMMON_SUFFIXES = (
    *(
        f"{level}.{country}"
        for country in _COUNTRIES.split()
        for level in _SECOND_LEVELS.split()
    ),
    *_PLATFORMS.split(),
)


def parse_suffix_rules(text: str) -> list[str]:
    """Parse a suffix list into rules, taking the first token of each line that is not blank or a comment."""
    return [
        line.split()[0]
        for line in text.splitlines()
        if line.strip() and not line.startswith("//")
    ]


def registrable_domain(
    source: Column | str, rules: Iterable[str] = COMMON_SUFFIXES
) -> Column:
    """Return the public suffix plus one label (eTLD+1) of a hostname or URL, or '' if there is no host.

    Every TLD is a public suffix, as is any suffix that matches a rule, unless a `!` exception rule excludes it. `*`
    matches any leftmost label. The longest match wins. IP addresses and hosts that are suffixes are returned whole.
    """
    rules = sorted({rule.lower() for rule in rules} | {"*"})
    max_labels = max(rule.count(".") for rule in rules) + 1

    def extract_domain(host: Column) -> Column:
        def match_suffix(n_labels: Column) -> Column:
            """Return [is exception, suffix label count], or null if no rule matches. Exceptions take precedence."""
            suffix = _last_labels(host, n_labels)
            candidates = F.array(
                F.concat(F.lit("!"), suffix),
                suffix,
                F.regexp_replace(suffix, "^[^.]*+", "*"),
            )
            return let(
                F.transform(candidates, lambda candidate: candidate.isin(rules)),
                lambda matches: F.when(
                    matches[0], F.array(F.lit(1), n_labels - 1)
                ).when(matches[1] | matches[2], F.array(F.lit(0), n_labels)),
            )

        n_suffix_labels = F.array_max(
            F.transform(F.sequence(F.lit(1), F.lit(max_labels)), match_suffix)
        )[1]
        return F.when(host.rlike(_IP_ADDRESS_PATTERN), host).otherwise(
            _last_labels(host, n_suffix_labels + 1)
        )

    return let(
        F.rtrim(
            F.regexp_extract(F.lower(F.trim(null_to_empty(source))), _HOST_PATTERN, 1),
            F.lit("."),
        ),
        extract_domain,
    )


def _last_labels(host: Column, n: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n)
