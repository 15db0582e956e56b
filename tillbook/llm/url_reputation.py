"""Allow or block URLs using explicit rules, falling back to host reputation.

The model is hierarchical: a host's bad-page rate has a beta prior centred on the posterior mean of
its registered domain. Domains shrink towards their suffix, and suffixes towards the corpus rate.
Each level's prior weight is estimated from the variance between its members (empirical Bayes). A
few bad pages therefore do not block a host, and an unseen host inherits its domain's reputation.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingsError
from tillbook.llm.frames import attach, unique_column_name, with_struct_fields
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.stacking import create_local_table
from tillbook.storage.workspace import materialize, measure

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under country-code TLDs, as in co.uk or com.br.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")

# Minimum and maximum prior weight, as a pseudo-count of pages.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)

_LEVELS = ("suffix", "domain", "site")
_RULE_TYPE = "struct<length int, verdict string, rule string, path string>"
_HOST_RULES_SCHEMA = f"host string, rules array<{_RULE_TYPE}>"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text after the first :// up to /, ? or #; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query and fragment; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class HostReputation:
    """Fitted model with each level's prior weight and posteriors (name, bad, good)."""

    corpus_rate: float
    posteriors: dict[str, DataFrame]
    prior_pages: dict[str, float]

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        max_bad_rate: float = 0.5,
        confidence: float = 0.95,
    ) -> DataFrame:
        """Add host, path, rule, verdict, bad_rate and bad_rate_bound for each `url`.

        The longest matching rule applies, and blocking rules win ties. If no rule matches, a page
        is blocked when its host's bad-page rate exceeds `max_bad_rate` at the given `confidence`.
        A URL that is null or has no :// gets an empty host and path, and falls back to the corpus
        rate. Duplicate rows get the same verdict.
        """
        parts_col = unique_column_name(pages, "address")
        match_col = unique_column_name(pages, "found")
        posterior_col = unique_column_name(pages, "belief")
        df = _with_url_parts(pages, parts_col).withColumn(
            posterior_col, _beta_prior(F.lit(self.corpus_rate), 1.0)
        )
        for level in _LEVELS:
            df = attach(
                df, self.posteriors[level], match_col, {"name": F.col(parts_col)[level]}
            )
            prior = _beta_prior(
                _posterior_mean(F.col(posterior_col)), self.prior_pages[level]
            )
            posterior = F.col(match_col).dropFields("name")
            df = df.withColumn(posterior_col, F.coalesce(posterior, prior)).drop(
                match_col
            )

        rule = F.col(match_col)
        lower_bound = _wilson_lower_bound(F.col(posterior_col), confidence)
        reputation_verdict = F.when(lower_bound > max_bad_rate, BLOCK).otherwise(ALLOW)
        output_columns = {
            "host": F.col(parts_col)["host"],
            "path": F.col(parts_col)["path"],
            "rule": rule["rule"],
            "verdict": F.coalesce(rule["verdict"], reputation_verdict),
            "bad_rate": _posterior_mean(F.col(posterior_col)),
            "bad_rate_bound": lower_bound,
        }
        with_rules = _with_longest_matching_rule(df, F.col(parts_col), rules, match_col)
        return with_rules.withColumns(output_columns).drop(
            parts_col, posterior_col, match_col
        )


def fit_reputation(outcomes: DataFrame) -> HostReputation:
    """Fit on `outcomes` (url, bad), counting duplicates and skipping rows with no host or label."""
    labelled = _with_url_parts(
        outcomes.select("url", F.col("bad").cast("boolean")), "address"
    )
    valid_outcomes = with_struct_fields(labelled, F.col("address"), *_LEVELS).where(
        "bad IS NOT NULL AND site <> ''"
    )
    site_counts, totals = measure(
        valid_outcomes.groupBy(*_LEVELS).agg(
            F.count_if("bad").alias("bad"), F.count("*").alias("pages")
        ),
        bad=F.sum("bad"),
        pages=F.sum("pages"),
    )
    corpus_rate = ((totals["bad"] or 0) + 1) / ((totals["pages"] or 0) + 2)

    posteriors, prior_weights = {}, {}
    for depth, level in enumerate(_LEVELS):
        counts = site_counts.groupBy(*_LEVELS[: depth + 1]).agg(
            F.sum("bad").alias("bad"), F.sum("pages").alias("pages")
        )
        prior_mean = F.lit(corpus_rate)
        if depth:
            parent_level = _LEVELS[depth - 1]
            counts = attach(
                counts,
                posteriors[parent_level],
                "parent",
                {"name": F.col(parent_level)},
            )
            prior_mean = _posterior_mean(F.col("parent"))
        counts = materialize(counts.withColumn("expected", prior_mean))
        prior_weights[level] = _estimate_prior_weight(counts)
        prior = _beta_prior(F.col("expected"), prior_weights[level])
        posteriors[level] = materialize_for_join(
            counts.select(
                F.col(level).alias("name"),
                (prior["bad"] + F.col("bad")).alias("bad"),
                (prior["good"] + F.col("pages") - F.col("bad")).alias("good"),
            )
        )
    return HostReputation(corpus_rate, posteriors, prior_weights)


def _estimate_prior_weight(counts: DataFrame) -> float:
    """Estimate the beta-binomial concentration by the method of moments.

    For a group of n pages with intraclass correlation r, the expected squared z-score is
    1 + (n - 1) r. Per-group estimates of r are down-weighted for small groups and capped so that
    a single outlier cannot dominate.
    """
    z_squared = "pow(bad - pages * expected, 2) / (pages * expected * (1 - expected))"
    weight = "pow((pages - 1) / (pages + 10), 2)"
    estimate = (
        f"sum({weight} * least(({z_squared} - 1) / (pages - 1), 10)) / sum({weight})"
    )
    (correlation,) = counts.where("pages > 1").selectExpr(estimate).first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if correlation is None:
        return min_weight
    return (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def _beta_prior(mean: Column, weight: float) -> Column:
    return F.struct((mean * weight).alias("bad"), ((1 - mean) * weight).alias("good"))


def _posterior_mean(posterior: Column) -> Column:
    """Return the posterior mean, clamped away from 0 and 1 so it can be reused as a prior mean."""
    mean = posterior["bad"] / (posterior["bad"] + posterior["good"])
    return F.least(F.greatest(mean, F.lit(1e-9)), F.lit(1 - 1e-9))


def _wilson_lower_bound(posterior: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile using the Wilson score bound on the pseudo-counts."""
    z = NormalDist().inv_cdf(confidence)
    bad, good = posterior["bad"], posterior["good"]
    margin = z * F.sqrt(bad * good / (bad + good) + z * z / 4)
    return F.greatest((bad + z * z / 2 - margin) / (bad + good + z * z), F.lit(0.0))


def _with_url_parts(pages: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of host, path, site (the host without user and port), domain and suffix."""
    host = extract_host("url")
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    parts = F.struct(
        host.alias("host"), extract_path("url").alias("path"), hostname.alias("site")
    )

    site = F.col(output_col)["site"]
    is_ip_address = site.rlike(r"^([\d.]+|\[.*)$")
    has_long_suffix = site.rlike(rf"\.({'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}$")

    def last_labels(count: int) -> Column:
        default, extended = (
            F.substring_index(site, ".", -n) for n in (count, count + 1)
        )
        return (
            F.when(is_ip_address, site)
            .when(has_long_suffix, extended)
            .otherwise(default)
        )

    levels = (
        F.col(output_col)
        .withField("domain", last_labels(2))
        .withField("suffix", last_labels(1))
    )
    return pages.withColumn(output_col, parts).withColumn(output_col, levels)


def _with_longest_matching_rule(
    df: DataFrame, url_parts: Column, rules: Sequence[UrlRule], output_col: str
) -> DataFrame:
    """Add the longest matching rule, using one join per distinct label count of the rule hosts."""
    rules_by_label_count: dict[int, dict[str, list]] = defaultdict(
        lambda: defaultdict(list)
    )
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise SettingsError(
                f"The verdict of a rule is {ALLOW} or {BLOCK}, not {verdict}"
            )
        entry = (len(host + path), verdict, host.lower() + path, path)
        rules_by_label_count[host.count(".") + 1][host.lower()].append(entry)

    def matches_path(rule: Column) -> Column:
        return url_parts["path"].startswith(rule["path"])

    df = df.withColumn(output_col, F.lit(None).cast(_RULE_TYPE))
    host_rules_col = unique_column_name(df, "listed")
    for label_count, rules_by_host in rules_by_label_count.items():
        rules_df = create_local_table(
            df.sparkSession, rules_by_host.items(), _HOST_RULES_SCHEMA
        )
        host_suffix = F.substring_index(url_parts["host"], ".", -label_count)
        longest_match = F.array_max(
            F.filter(F.col(host_rules_col)["rules"], matches_path)
        )
        df = attach(
            df, materialize_for_join(rules_df), host_rules_col, {"host": host_suffix}
        )
        df = df.withColumn(output_col, F.greatest(output_col, longest_match)).drop(
            host_rules_col
        )
    return df
