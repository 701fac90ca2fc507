"""Parse URLs into host and path, and match them against allowlist and blocklist rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from pictolex.llm.core.documents import ascii_lower

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = (col("host") == self.host) | col("host").endswith(
            f".{self.host}"
        )
        return host_matches & col("path").startswith(self.path)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for each (page_id, url) row.

    The longest matching rule takes precedence, and block rules win ties. ``rule`` and ``verdict`` are null if no rule
    matches. A null URL, or one without ``://``, has an empty host and path.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(
            rule.fits(),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    best_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_urls.withColumn("winner", best_match).select(
        "page_id", "host", "path", "winner.rule", "winner.verdict"
    )
