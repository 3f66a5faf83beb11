from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from bankstrata.llm.quality_rules import (
    BASE_COLUMNS,
    BASE_COUNTS_SQL,
    LabelModel,
    score_quality,
    filter_by_quality,
    quality_verdicts,
)
from tests.llm.support import (
    documents,
    generate_text,
    query_duckdb,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, sort_nulls_first, records, to_sorted_tuples


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def generate_low_quality_text(rng, variant):
    words = split_words(generate_text(rng, 150))
    noisy_variants = (
        [word + "$$$" for word in words],
        [word.upper() + "!!" for word in words],
        [" | ".join(words)],
    )
    return " ".join(noisy_variants[variant])


def test_edge_case_counts_match_brute_force(spark):
    rng = random.Random(1)
    repeated_text = "a b c d e f g h i " * 2
    texts = [None, "", " \n \n", "😀 é\u00a0x\x1cy <#>", "x\nx\r\nx\n\n\nx"]
    texts += ["a " * 8, "a " * 9, generate_text(rng, 60_000) * 2]
    texts += [
        repeated_text + " ".join(map(str, range(n_extra))) for n_extra in (1, 2, 41, 42)
    ]
    texts += [
        "".join(rng.choices(["a ", "b\t", "a\n", "|\x0b"], k=rng.randrange(400)))
        for _ in range(40)
    ]
    rows = [*enumerate(texts), (None, repeated_text), (None, repeated_text)]
    scored_df = score_quality(
        with_colliding_columns(documents(spark, rows), "n_words", "kept")
    )
    expected = sort_nulls_first((doc_id, *brute_force(text)) for doc_id, text in rows)
    assert (
        to_sorted_tuples(scored_df, "doc_id", *BASE_COLUMNS, "base_failed") == expected
    )
    assert scored_df.filter("kept AND base_failed").isEmpty()


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.6])
    accuracy_on_bad = np.array([0.6, 0.8, 0.9, 0.7, 0.4])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(Counter(map(tuple, votes)), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert abs(model.blame[-1]) < 0.05


@pytest.mark.parametrize("n_junk", [0, 30])
def test_filter_drops_low_quality_documents_and_preserves_columns(spark, n_junk):
    rng = random.Random(2)
    good_rows = [
        (doc_id, generate_text(rng, rng.randint(20, 400))) for doc_id in range(200)
    ]
    good_rows += [good_rows[0], (None, good_rows[1][1])]
    bad_rows = [
        (doc_id, generate_low_quality_text(rng, doc_id % 3)) for doc_id in range(n_junk)
    ] + [(None, None)]
    docs_df = with_colliding_columns(documents(spark, good_rows + bad_rows), "own_hash")
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == sort_nulls_first(
        good_rows
    )


def test_sample_matches_reference_sql_and_held_out_labels(spark, sample_dir):
    verdicts = records(quality_verdicts(spark, sample_dir))
    assert_same_rows(
        verdicts,
        query_duckdb(sample_dir, BASE_COUNTS_SQL),
        ["doc_id", *BASE_COLUMNS, "base_failed"],
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in query_duckdb(sample_dir, "SELECT * FROM labels")
    }
    eval_rows = [
        row for row in verdicts if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) > 0.99 * len(
        eval_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []
