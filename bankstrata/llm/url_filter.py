"""Classify URLs as allowed or blocked by rule, falling back to a model trained on the rule-labelled URLs.

One character-level Markov model is trained on the allowed URLs and another on the blocked URLs. Each interpolates
contexts of every length up to `context_size` using Witten-Bell smoothing. A URL's score is its per-character
log-likelihood ratio. A holdout set of rule-labelled URLs is used to calibrate the score into a probability.

Only built-in functions are used. The models are tables of n-gram counts over all training URLs, applied with joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import (
    first_matching_label,
    literal,
    named_columns,
    map_values,
)
from bankstrata.llm.calibration import fit_platt_scaling
from bankstrata.llm.corpus import read_table, checkpoint_and_release_shuffle
from bankstrata.llm.expressions import double, let
from bankstrata.operators.joins import join_dimension

ALLOW, BLOCK = "allow", "block"

CONTEXT_CHARS = 3
HOLDOUT_MODULUS = 5
# Blocking discards data, so require high confidence when no rule matches.
BLOCK_THRESHOLD = 0.95

# The alphabet is printable ASCII plus three control characters: start padding, end of URL and out-of-vocabulary.
_START, _END, _OTHER = "\x02", "\x03", "\x1a"
_ALPHABET_SIZE = 98
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Scores are mean log-likelihood ratios, so this precision yields at most a few thousand distinct values.
_SCORE_DECIMALS = 2


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = RULES,
    context_size: int = CONTEXT_CHARS,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return one row per page: `page_id`, `host`, `path`, `rule`, `verdict`, `score` and `block_probability`.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a page is blocked
    when its probability exceeds `block_threshold`. A null URL, or one without `://`, is scored with an empty host and
    path. Without rule-labelled URLs to train on, every probability is 0.5. URLs are never truncated.
    Duplicate rows and null ids are classified normally, but addresses are deduplicated before training.
    Other columns are ignored, and empty input produces empty output.
    """
    labelled_df = checkpoint_and_release_shuffle(_apply_rules(pages, rules)).read()
    distinct_df = labelled_df.select("address", "ruling").distinct()
    holdout_expr = f"pmod(xxhash64(address), {HOLDOUT_MODULUS}) = 0 AS held_out"
    with checkpoint_and_release_shuffle(
        distinct_df.selectExpr(
            "*", holdout_expr, "monotonically_increasing_id() AS number"
        )
    ) as addresses:
        ngrams_df = addresses.read().selectExpr(
            "number",
            "ruling",
            "held_out",
            f"explode({_char_ngrams(context_size)}) AS gram",
        )
        with checkpoint_and_release_shuffle(
            _compute_log_likelihood_ratios(ngrams_df, context_size)
        ) as model:
            log_ratios_df = join_dimension(
                ngrams_df.select("number", "gram"),
                model.read(),
                "gram",
                "inner",
                profile=ngrams_df,
            )
            # Summing decimals keeps the result independent of row order.
            mean_scores_df = log_ratios_df.groupBy("number").agg(
                *named_columns(score="double(sum(log_ratio)) / count(*)")
            )
            scored_df = checkpoint_and_release_shuffle(
                addresses.read().join(mean_scores_df, "number")
            ).read()

    slope, intercept = _fit_calibration(scored_df)
    probability_expr = f"1 / (1 + exp(-({double(slope)} * score + {double(intercept)}))) AS block_probability"
    verdict_expr = f"coalesce(ruling, if(block_probability > {double(block_threshold)}, '{BLOCK}', '{ALLOW}')) AS verdict"
    joined_df = join_dimension(
        labelled_df,
        scored_df.selectExpr("address", "score", probability_expr),
        "address",
        "inner",
        profile=labelled_df,
    )
    return joined_df.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr, "score", "block_probability"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule (if any) and allow/block verdict."""
    return classify_urls(read_table(spark, data_dir, "pages"))


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    if not rules:
        raise ValueError("The models learn from the rules, so give at least one.")
    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    rules_by_name = {}
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        rules_by_name.setdefault(rule.name, rule)
    matched_rule = first_matching_label(
        {name: rule.fits for name, rule in rules_by_name.items()}
    )
    rule_verdict = map_values(
        "rule", {name: rule.verdict for name, rule in rules_by_name.items()}
    )
    lowercase_host = f"translate({host}, '{_ASCII_UPPER}', '{_ASCII_UPPER.lower()}')"
    return (
        pages.select("page_id", *named_columns(host=lowercase_host, path=path))
        .select("*", *named_columns(address="host || path", rule=matched_rule))
        .select("*", *named_columns(ruling=rule_verdict))
    )


def _char_ngrams(context_size: int) -> str:
    """Build SQL for the character n-grams of `address` (n = `context_size` + 1), with all digits normalised to 0."""
    normalised = f"translate(regexp_replace(address, '[^ -~]', {literal(_OTHER)}), '123456789', '000000000')"
    # Cast to binary for random access: substring on a string has to scan from the start.
    padded = f"CAST({literal(_START * context_size)} || {normalised} || {literal(_END)} AS binary)"
    ngram = f"CAST(substring(padded, at, {context_size + 1}) AS string)"
    return let(
        f"transform(sequence(1, length(padded) - {context_size}), at -> {ngram})",
        padded=padded,
    )


def _compute_log_likelihood_ratios(
    ngrams_df: DataFrame, context_size: int
) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of each n-gram's last character, given its context."""
    counts_df = ngrams_df.groupBy("gram").agg(
        *named_columns(
            **{
                label: f"count_if(ruling = '{label}' AND NOT held_out)"
                for label in (ALLOW, BLOCK)
            }
        )
    )
    suffixes_df = counts_df.selectExpr(
        "*",
        f"explode(transform(sequence(1, {context_size + 1}), n -> right(gram, n))) AS ending",
    )
    # A context has one row per following character, so window partitions are bounded by the alphabet size.
    context_window = "OVER (PARTITION BY left(ending, length(ending) - 1))"
    count_structs = ", ".join(
        f"struct({label} AS own, sum({label}) {context_window} AS total, count_if({label} > 0) {context_window} AS kinds)"
        f" AS {label}"
        for label in (ALLOW, BLOCK)
    )
    suffix_stats_df = (
        suffixes_df.groupBy("ending")
        .agg(*named_columns(**{label: f"sum({label})" for label in (ALLOW, BLOCK)}))
        .selectExpr(
            "ending", f"struct(length(ending) AS width, {count_structs}) AS level"
        )
    )

    def build_likelihood_expr(label: str) -> str:
        interpolated = "if(seen.total = 0, shorter, (seen.own + seen.kinds * shorter) / (seen.total + seen.kinds))"
        return f"aggregate(levels.{label}, 1D / {_ALPHABET_SIZE}, (shorter, seen) -> {interpolated})"

    return (
        suffixes_df.select("gram", "ending")
        .join(suffix_stats_df, "ending")
        .groupBy("gram")
        .agg(*named_columns(levels="sort_array(collect_list(level))"))
        .selectExpr(
            "gram",
            f"CAST(ln({build_likelihood_expr(BLOCK)} / {build_likelihood_expr(ALLOW)}) AS decimal(8, 5)) AS log_ratio",
        )
    )


def _fit_calibration(scored_df: DataFrame) -> tuple[float, float]:
    histogram_df = (
        scored_df.filter("held_out AND ruling IS NOT NULL")
        .groupBy(*named_columns(score=f"round(score, {_SCORE_DECIMALS})"))
        .agg(
            *named_columns(
                blocked=f"count_if(ruling = '{BLOCK}')",
                allowed=f"count_if(ruling = '{ALLOW}')",
            )
        )
    )
    return fit_platt_scaling(
        *np.array(sorted(histogram_df.collect()), float).reshape(-1, 3).T
    )


MATCHING_RULES_SQL = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
