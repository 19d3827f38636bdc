"""Allow or block pages by URL, using explicit rules first and host reputation as a fallback.

A host's reputation is a beta posterior over its bad-page rate. The priors are hierarchical: a
host's is centred on the other hosts in its registered domain, a domain's on the other domains with
its suffix, and a suffix's on the whole corpus. Prior weights are estimated from the between-group
variance. All logic uses native Spark expressions; no Python runs on the executors.
"""

from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.corpus import text_or_empty
from wattmill.llm.runtime import store
from wattmill.operators.salting import salted_join

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under two-letter country-code TLDs, as in example.co.uk.
SECOND_LEVEL_LABELS = ["ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org"]

_LEVELS = ["host", "domain", "suffix", "corpus"]
# Minimum, maximum and fallback prior weights, as pseudo-counts of pages.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 200.0
_DEFAULT_PRIOR = 10.0


class Rule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns to each page.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page
    is blocked when its host's bad-page rate exceeds ``max_bad_share`` at the given ``confidence``.
    ``bad_share`` is the posterior mean and ``bad_share_bound`` is its lower bound.
    ``outcomes_df`` contains the ``url`` and ``bad`` label of each labelled page.

    URLs that are null or lack ``://`` get an empty host and path and the corpus-level reputation.
    Long URLs are not truncated. Outcomes with a null value or no host are ignored; if there are no
    outcomes, only rules can block a page. All pages are returned, including duplicates, and ids are
    not used. Other columns pass through unless an output column has the same name. Empty input
    produces an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    hosts_df = store(
        pages_df.groupBy(url_host().alias("host")).agg(F.count("*").alias("group_size"))
    )
    reputations_df = compute_host_reputations(hosts_df, outcomes_df, confidence)

    output_cols = ["host", "path", "rule", "verdict", "bad_share", "bad_share_bound"]
    parsed_df = pages_df.drop(*output_cols).select(
        F.struct("*").alias("page"), url_host().alias("host"), url_path().alias("path")
    )
    salt_source = F.struct("path", F.spark_partition_id())
    joined_df = salted_join(
        parsed_df, reputations_df, ["host"], salt_source, sizes=hosts_df
    )
    matched_rule = _longest_matching_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    classified_df = joined_df.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], reputation_verdict),
        }
    )
    return classified_df.select("page.*", *output_cols)


def compute_host_reputations(
    hosts_df: DataFrame, outcomes_df: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute ``bad_share`` and ``bad_share_bound`` for each ``host``, including unlabelled hosts.

    The lower bound uses a normal approximation with the posterior's mean and variance.
    """
    level_stats = _aggregate_levels(outcomes_df)
    n_pages, n_bad = level_stats["corpus"].select("n_pages", "n_bad").first() or (0, 0)
    df = _with_domain_and_suffix(hosts_df.select("host"))
    for level in _LEVELS[:-1]:
        counts_df = level_stats[level].select(
            level, F.struct("n_pages", "n_bad").alias(f"of_{level}")
        )
        df = store(salted_join(df, counts_df, [level], "host", "left"))

    def exclusive_count(level: str, child_level: str | None, field: str) -> Column:
        """Return the count at ``level`` minus that at ``child_level``, to avoid double counting."""
        total = F.coalesce(F.col(f"of_{level}")[field], F.lit(0))
        return (
            total - exclusive_count(child_level, None, field) if child_level else total
        )

    mean = F.lit((n_bad + 0.5) / (n_pages + 1))
    for parent_level, level, child_level in zip(
        _LEVELS[::-1], _LEVELS[-2::-1], [*_LEVELS[-3::-1], None]
    ):
        prior_weight = _estimate_prior_weight(level_stats[parent_level])
        posterior_weight = prior_weight + exclusive_count(level, child_level, "n_pages")
        mean = (
            prior_weight * mean + exclusive_count(level, child_level, "n_bad")
        ) / posterior_weight
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        mean * (1 - mean) / (posterior_weight + 1)
    )
    lower_bound = F.greatest(mean - margin, F.lit(0.0))
    return df.select(
        "host", mean.alias("bad_share"), lower_bound.alias("bad_share_bound")
    )


def url_host() -> Column:
    """Extract the ASCII-lowercased ``url`` host, from the first ``://`` to a ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the ``url`` path: everything after the host, up to a ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty("url"), "://[^/?#]*([^?#]*)", 1)


def _with_domain_and_suffix(hosts_df: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and ``suffix``. An IP address is its own domain, with no suffix."""
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    last_two_labels = F.substring_index(hostname, ".", -2)
    is_ip = hostname.rlike(r"^(\[|[\d.]+\z)")
    has_two_label_suffix = last_two_labels.rlike(
        rf"^({'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
    )
    domain = F.when(is_ip, hostname).when(
        has_two_label_suffix, F.substring_index(hostname, ".", -3)
    )
    suffix = F.when(is_ip, "").when(has_two_label_suffix, last_two_labels)
    return hosts_df.withColumns(
        {
            "domain": domain.otherwise(last_two_labels),
            "suffix": suffix.otherwise(F.substring_index(hostname, ".", -1)),
            "corpus": F.lit(True),
        }
    )


def _aggregate_levels(outcomes_df: DataFrame) -> dict[str, DataFrame]:
    """Count pages per host and roll up each level, with the sums of squares for variance estimation."""
    labelled_df = outcomes_df.select(
        url_host().alias("host"), F.col("bad").cast("boolean")
    )
    host_counts_df = (
        labelled_df.filter("bad is not null and host != ''")
        .groupBy("host")
        .agg(F.count("*").alias("n_pages"), F.count_if("bad").alias("n_bad"))
    )
    level_stats = {"host": store(_with_domain_and_suffix(host_counts_df))}
    for child_level, level in pairwise(_LEVELS):
        grouped = level_stats[child_level].groupBy(_LEVELS[_LEVELS.index(level) :])
        level_stats[level] = store(
            grouped.agg(
                F.sum("n_pages").alias("n_pages"),
                F.sum("n_bad").alias("n_bad"),
                F.count("*").alias("n_members"),
                F.sum(F.pow("n_pages", 2)).alias("page_squares"),
                F.sum(F.pow("n_bad", 2) / F.col("n_pages")).alias("bad_squares"),
            )
        )
    return level_stats


def _estimate_prior_weight(group_stats_df: DataFrame) -> float:
    """Estimate alpha + beta of the group members' prior using the method of moments.

    If the members' bad-page rates are beta-distributed, their chi-square statistic exceeds its
    degrees of freedom by about ``dispersion_scale`` / (alpha + beta + 1).
    """
    n_pages = F.col("n_pages")
    n_bad = F.col("n_bad")
    dof = F.col("n_members") - 1
    bad_share = n_bad / n_pages
    chi_square = (F.col("bad_squares") - n_bad * bad_share) / (
        bad_share * (1 - bad_share)
    )
    mixed_label_df = group_stats_df.filter(
        "n_members > 1 and n_bad > 0 and n_bad < n_pages"
    )
    excess_chi_square, dispersion_scale = mixed_label_df.agg(
        F.sum(chi_square - dof), F.sum(n_pages - F.col("page_squares") / n_pages - dof)
    ).first()
    if dispersion_scale is None or dispersion_scale < 1:
        return _DEFAULT_PRIOR
    if excess_chi_square <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(dispersion_scale / excess_chi_square - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: Rule) -> Column:
        rule_host = rule.host.lower()
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        rule_text = F.lit(rule_host + rule.path)
        verdict = F.lit(rule.verdict)
        return F.when(
            is_match, F.struct(rule_text.alias("rule"), verdict.alias("verdict"))
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)
