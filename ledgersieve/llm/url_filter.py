"""Allow or block pages by URL, using a small set of site rules and a blocklist of any size."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from ledgersieve.llm.expressions import unique_column_name
from ledgersieve.sources.workspace import observe_metrics, snapshot

# Query parameters used only for referral and campaign tracking.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for paths that start with ``path`` on a host and all its subdomains."""

    host: str
    path: str
    verdict: Literal["allow", "block"]

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if missing."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Drops the scheme, user info, leading ``www.``, default port, fragment, tracking parameters and repeated or
    trailing slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|$)", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the columns of :func:`flag_blocklisted` to each page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked only if it is
    on the blocklist. A null URL, or one without ``://``, has an empty host and path and is allowed.
    """
    parsed = flag_blocklisted(pages, block_list, max_filter_bytes).withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_conditions = [
        (rule, rule.fits(F.col("host"), F.col("path"))) for rule in sorted_rules
    ]
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return parsed.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(matches, rule.name) for rule, matches in rule_conditions),
                F.lit(None).cast("string"),
            ),
            "verdict": F.coalesce(
                *(F.when(matches, rule.verdict) for rule, matches in rule_conditions),
                blocklist_verdict,
            ),
        }
    )


def flag_blocklisted(
    pages: DataFrame, block_list: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add ``canonical_url`` and ``listed``, which is true if a ``url`` in ``block_list`` has the same canonical form.

    A Bloom filter on the blocklist rules out most pages without a shuffle. Only candidate matches go through the
    shuffle hash join that removes false positives, where adaptive query execution splits skewed URLs.
    Null and duplicate blocklist entries have no effect.
    """
    entry_col = unique_column_name(pages, "entry")
    candidate_col = unique_column_name(pages, "possible")
    entries = block_list.select(canonical_url(F.col("url")).alias(entry_col)).distinct()
    entries, observation = observe_metrics(entries, n_entries="count(*)")
    entries = snapshot(entries).dropna()
    bloom = BlockedBloomFilter(
        entries, F.col(entry_col), observation.get["n_entries"], max_filter_bytes
    )

    join_key = F.col("canonical_url")
    probed = bloom.mark(
        pages.withColumn("canonical_url", canonical_url(F.col("url"))),
        join_key,
        candidate_col,
    )
    non_candidates = probed.filter(~F.col(candidate_col)).withColumn(
        "listed", F.lit(False)
    )
    candidates = probed.filter(candidate_col).join(
        entries.hint("shuffle_hash"), join_key == F.col(entry_col), "left"
    )
    return non_candidates.union(
        candidates.withColumn("listed", F.isnotnull(entry_col)).drop(entry_col)
    ).drop(candidate_col)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
