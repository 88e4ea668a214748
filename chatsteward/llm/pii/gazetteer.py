"""Term lists for the gazetteer labeler, loaded from a table such as a name registry."""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TERMS_PER_BUCKET = 4


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase terms, encoded as `+kind:term` for positive evidence of a PII kind and `-kind:term` for negative."""

    entries: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, terms: DataFrame, max_terms: int = 250_000) -> Gazetteer:
        """Build a gazetteer from `kind`, `term` and `is_personal` columns, dropping duplicates and rows with nulls.

        Raises ValueError if there are more than `max_terms` terms, because they are serialized with every task.
        """
        sign = F.when(F.col("is_personal"), "+").when(~F.col("is_personal"), "-")
        entries = (
            terms.select(F.concat(sign, "kind", F.lit(":"), F.lower("term")))
            .dropna()
            .distinct()
        )
        if len(rows := entries.take(max_terms + 1)) > max_terms:
            raise ValueError(f"the gazetteer has more than max_terms, {max_terms}")
        return cls(tuple(sorted(entry for (entry,) in rows)))

    def lists(self, kind: str, is_personal: bool, value: Column) -> Column | None:
        """Check whether `value` or any word in it is listed for `kind` and `is_personal`. Return None if no terms apply."""
        prefix = f"{'+' if is_personal else '-'}{kind}:"
        if not (
            terms := [
                entry.removeprefix(prefix)
                for entry in self.entries
                if entry.startswith(prefix)
            ]
        ):
            return None
        buckets: list[list[str]] = [[] for _ in terms[::_TERMS_PER_BUCKET]]
        for term in terms:
            buckets[zlib.crc32(term.encode()) % len(buckets)].append(term)
        hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<array<string>>")
        lookup_keys = F.array_append(
            F.regexp_extract_all(F.lower(value), F.lit(r"[\p{L}0-9]++"), 0),
            F.lower(value),
        )
        return F.exists(
            lookup_keys,
            lambda key: F.array_contains(hash_table[F.crc32(key) % len(buckets)], key),
        )
