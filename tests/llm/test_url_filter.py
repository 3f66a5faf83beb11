from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bankstrata.llm.calibration import fit_platt_scaling
from bankstrata.llm.url_filter import (
    MATCHING_RULES_SQL,
    HOLDOUT_MODULUS,
    UrlRule,
    classify_urls,
    page_verdicts,
)
from tests.llm.support import query_duckdb, table, with_colliding_columns
from tests.support import assert_same_rows, records, to_sorted_tuples

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})

# All URLs in these tests are fictitious.
MATCHED_URL_CASES = {
    "https://WWW.Example.COM/en/a?x=/#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/\n://b#/fr/": ("net", "/es/\n://b", "net/es/", "block"),
    "://É.net/fr/" + "é" * 50_000: ("É.net", "/fr/" + "é" * 50_000, "net/fr/", "block"),
}
UNMATCHED_URL_CASES = {
    None: ("", ""),
    "example.com/en/": ("", ""),
    "http://example.com?/en/": ("example.com", ""),
    "http://example.com:80/": ("example.com:80", "/"),
    "http://planet/es/": ("planet", "/es/"),
}


def char_ngrams(url):
    padded = "\2\2\2" + re.sub("[0-9]", "0", url) + "\3"
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def fit_markov_model(urls):
    transition_counts = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in char_ngrams(url)):
        for start in range(4):
            transition_counts[ngram[start:3]][ngram[3]] += 1

    def log_likelihood(ngram):
        probability = 1 / 98
        for counts in filter(
            None, (transition_counts[ngram[start:3]] for start in (3, 2, 1, 0))
        ):
            probability = (counts[ngram[3]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    return lambda url: np.mean(list(map(log_likelihood, char_ngrams(url))))


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    pages_df = with_colliding_columns(
        table(
            spark,
            PAGE_SCHEMA,
            [
                *enumerate([*MATCHED_URL_CASES, *UNMATCHED_URL_CASES]),
                (None, None),
                (None, None),
            ],
        ),
        "host",
    )
    actual = to_sorted_tuples(
        classify_urls(pages_df), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual[0] == actual[1] and all(
        row[-1] in ("allow", "block") for row in actual
    )
    assert [row[1:] for row in actual[2 : 2 + len(MATCHED_URL_CASES)]] == list(
        MATCHED_URL_CASES.values()
    )
    assert [row[1:4] for row in actual[2 + len(MATCHED_URL_CASES) :]] == [
        (*parts, None) for parts in UNMATCHED_URL_CASES.values()
    ]


def test_scores_match_reference_markov_models_and_generalise_to_unmatched_hosts(
    spark, either_join
):
    rng = random.Random(1)
    vocabularies = {
        "block": "cheap pills casino win bonus".split(),
        "allow": "garden library news atlas".split(),
    }
    url_labels = {
        f"http://{'-'.join(rng.sample(vocabularies[label], 2))}.{tld}/{rng.choice(words)}/{i}": label
        for i in range(3000)
        for label, words in vocabularies.items()
        for tld in [rng.choice([label[0], "org"])]
    }
    rules = [UrlRule("allow", "a", "/"), UrlRule("block", "b", "/")]
    classified_df = classify_urls(
        table(spark, PAGE_SCHEMA, enumerate([*url_labels, *list(url_labels)[:50]])),
        rules,
    )
    training_rule_expr = (
        f"if(pmod(xxhash64(host || path), {HOLDOUT_MODULUS}) > 0, rule, NULL)"
    )
    rows = set(
        to_sorted_tuples(
            classified_df, "host || path", training_rule_expr, "score", "verdict"
        )
    )
    allow_model, block_model = (
        fit_markov_model(row[0] for row in rows if row[1] == rule.name)
        for rule in rules
    )
    for url, _, score, verdict in rows:
        assert score == pytest.approx(block_model(url) - allow_model(url), abs=1e-4)
        assert verdict == url_labels[f"http://{url}"]


def test_platt_scaling_recovers_logistic_parameters():
    scores = np.linspace(-3, 3, 25)
    positives = 10_000 / (1 + np.exp(-(2 * scores - 1)))
    assert fit_platt_scaling(scores, positives, 10_000 - positives) == pytest.approx(
        (2, -1), abs=0.01
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    columns = ["page_id", "host", "path", "rule"]
    assert_same_rows(
        records(page_verdicts(spark, sample_dir)),
        query_duckdb(sample_dir, MATCHING_RULES_SQL),
        columns,
    )


def test_defaults_to_allow_without_training_data(spark):
    assert classify_urls(table(spark, PAGE_SCHEMA, [])).collect() == []
    classified_df = classify_urls(table(spark, PAGE_SCHEMA, [(1, "http://a.org/")]))
    assert to_sorted_tuples(classified_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ]
