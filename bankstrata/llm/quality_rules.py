"""Score text quality with weak supervision: a label model combines the votes of rules (Dawid and Skene, 1979).

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy on good and bad
documents without labelled data. A document is kept if its posterior probability of being good meets a threshold, so
a single unreliable rule cannot override the others.

Metrics are computed map-side, using only built-in functions. Fitting the model needs only the document count for each
vote pattern, and there are at most 3 ** n_rules patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.sql import literal, named_columns
from bankstrata.llm.corpus import read_table, checkpoint_and_release_shuffle
from bankstrata.llm.expressions import SPACES, WORD, double, let, regexp_matches
from bankstrata.llm.rows import pack_row, unpack_row

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
MAX_RULES = 12

# The priors assume that a rule rarely rejects a good text but misses many bad ones, because it checks for only one
# defect. `PRIOR_DOCUMENTS` is the weight of the priors, as a pseudo-count of documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.97
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_DOCUMENTS = 10
MAX_ITERATIONS = 500

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that for with "
    "de la le les des et un en que pour "
    "der die das und den von zu mit nicht ist "
    "el los las y del por con para una se"
).split()

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """SQL predicates over the columns of `compute_quality_metrics`. The rule abstains if neither matches."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"


RULES = (
    Rule("symbols", good="n_symbols < 0.05 * n_words", bad="n_symbols > 0.2 * n_words"),
    Rule(
        "letters",
        good="n_letters > 0.88 * word_chars",
        bad="n_letters < 0.75 * word_chars",
    ),
    Rule(
        "capitals",
        good="n_capitals < 0.15 * n_letters",
        bad="n_capitals > 0.5 * n_letters",
    ),
    Rule(
        "bare_marks",
        good="n_bare_marks < 0.05 * n_words",
        bad="n_bare_marks > 0.25 * n_words",
    ),
    Rule(
        "mark_runs",
        good="n_mark_runs < 0.05 * n_words",
        bad="n_mark_runs > 0.25 * n_words",
    ),
    Rule(
        "word_length",
        good="word_chars > 4 * n_words AND word_chars < 7 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    Rule(
        "function_words",
        good="n_function_words >= 4",
        bad="n_function_words <= 2 AND n_words >= 100",
    ),
    Rule(
        "vocabulary",
        good="n_distinct_words > pow(n_words, 0.8)",
        bad="n_distinct_words < pow(n_words, 0.65)",
    ),
    Rule(
        "repeated_words",
        good="n_repeat_words < 0.1 * n_words",
        bad="n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "repeated_lines",
        good="n_dup_lines < 0.1 * n_lines AND n_lines >= 3",
        bad="n_dup_lines > 0.5 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents when it votes."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given the document count for each vote pattern."""
        votes = np.array(list(pattern_counts), int).reshape(-1, n_rules)
        doc_counts = np.array(list(pattern_counts.values()), float)
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        has_vote = votes != ABSTAIN

        def estimate_rate(successes, trials, prior: float):
            return (successes + PRIOR_DOCUMENTS * prior) / (trials + PRIOR_DOCUMENTS)

        posterior = 0.5 ** voted_bad.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            expected_good = doc_counts * posterior
            expected_bad = doc_counts * (1 - posterior)
            model = cls(
                estimate_rate(expected_good.sum(), doc_counts.sum(), PRIOR_GOOD_SHARE),
                estimate_rate(
                    expected_good @ voted_good,
                    expected_good @ has_vote,
                    PRIOR_ACCURACY_ON_GOOD,
                ),
                estimate_rate(
                    expected_bad @ voted_bad,
                    expected_bad @ has_vote,
                    PRIOR_ACCURACY_ON_BAD,
                ),
            )
            log_odds = (
                model.prior_log_odds
                + voted_good @ model.praise
                + voted_bad @ model.blame
            )
            previous = posterior
            posterior = 1 / (1 + np.exp(-log_odds))
            if np.allclose(previous, posterior, rtol=0, atol=1e-9):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def praise(self) -> np.ndarray:
        """The log-odds weight of each rule's good vote. Rules that are worse than chance get zero weight."""
        return np.maximum(0, np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)))

    @property
    def blame(self) -> np.ndarray:
        return np.minimum(0, np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad))

    def probability(self, votes_col: str) -> str:
        """Build a SQL expression for the posterior probability that a document is good, given its array of votes."""
        weight_exprs = [
            f"CASE {votes_col}[{i}] WHEN {GOOD} THEN {double(good_weight)} WHEN {BAD} THEN {double(bad_weight)} ELSE 0D END"
            for i, (good_weight, bad_weight) in enumerate(zip(self.praise, self.blame))
        ]
        return f"1 / (1 + exp(-({' + '.join([double(self.prior_log_odds), *weight_exprs])})))"


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and the metrics used by the rules for each row. Null text is treated as empty."""
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "length(regexp_replace(marks, '[^#*$%&|<>]+', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count("words"),
        "n_distinct_words": "size(vocabulary)",
        "n_function_words": f"size(array_intersect(vocabulary, array({', '.join(map(literal, STOP_WORDS))})))",
        "n_letters": "length(text) - length(regexp_replace(marks, r'[\\p{L}\\p{M}]+', ''))",
        "n_capitals": "length(regexp_replace(marks, r'\\P{Lu}+', ''))",
        "n_bare_marks": f"regexp_count(marks, r'(?<![^{SPACES}])\\p{{Punct}}+(?![^{SPACES}])')",
        "n_mark_runs": "regexp_count(marks, '[!?#*$%&]{2,}')",
    }
    # `marks` collapses each run of lowercase letters to one character, so the other regexes scan far less text.
    return (
        docs.select(
            *named_columns(
                doc_id="doc_id", text_hash="xxhash64(text)", text="coalesce(text, '')"
            )
        )
        .selectExpr(
            "*",
            f"{regexp_matches('text', WORD)} AS words",
            f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD)}) AS lines",
            "regexp_replace(text, r'\\p{Ll}+', 'a') AS marks",
        )
        .selectExpr("*", "array_distinct(words) AS vocabulary")
        .selectExpr(
            "doc_id",
            "text_hash",
            *(
                f"CAST({expr} AS bigint) AS {name}"
                for name, expr in metric_exprs.items()
            ),
        )
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit a label model to the `votes` column, using all rows."""
    pattern_counts = votes_df.groupBy("votes").count().collect()
    return LabelModel.fit(
        dict(sorted((tuple(votes), count) for votes, count in pattern_counts)), n_rules
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the `compute_quality_metrics` columns, `votes`, `base_failed`, `quality_probability` and `kept` per row.

    A text fails the base checks, and is always rejected, if it has fewer than `MIN_WORDS` words (including null and
    empty texts) or if more than `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams. Texts are never
    truncated. Duplicate rows and rows with null ids are scored and used to fit the model like any other. Columns other
    than `doc_id` and `text` are ignored. Empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
    votes_expr = f"array({', '.join(rule.vote for rule in rules)}) AS votes"
    votes_df = (
        checkpoint_and_release_shuffle(compute_quality_metrics(docs))
        .read()
        .selectExpr("*", votes_expr, base_failed_expr)
    )
    model = fit_label_model(votes_df, len(rules))
    return votes_df.selectExpr(
        "*", f"{model.probability('votes')} AS quality_probability"
    ).selectExpr(
        "*",
        f"NOT base_failed AND quality_probability >= {double(min_probability)} AS kept",
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, preserving all columns."""
    rejected_df = (
        score_quality(docs, rules, min_probability)
        .filter("NOT kept")
        .select("doc_id", "text_hash")
        .distinct()
    )
    packed_df = pack_row(docs, own_hash="xxhash64(text)")
    return unpack_row(
        packed_df.join(
            rejected_df,
            F.expr("row.doc_id <=> doc_id AND own_hash = text_hash"),
            "left_anti",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, quality probability and filter result."""
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", *BASE_COLUMNS, "base_failed", "kept", "quality_probability"
    )


def _repeated_word_count(words_col: str) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams of length `WINDOW_WORDS`."""
    starts = f"sequence(1, size({words_col}) - {WINDOW_WORDS - 1})"
    ngram = f"named_struct('phrase', array_join(slice({words_col}, at, {WINDOW_WORDS}), ' '), 'at', at)"
    is_duplicate = "own.phrase = get(ordered, place - 1).phrase OR own.phrase = get(ordered, place + 1).phrase"
    # Count each repeated n-gram only up to the start of the next one; `least` ignores the null after the last.
    covered_lengths = f"transform(repeats, (at, place) -> least({WINDOW_WORDS}, get(repeats, place + 1) - at))"
    covered_count = let(
        f"aggregate({covered_lengths}, 0, (total, more) -> total + more)",
        ordered=f"sort_array(transform({starts}, at -> {ngram}))",
        repeats=f"sort_array(filter(ordered, (own, place) -> {is_duplicate}).at)",
    )
    return f"if(size({words_col}) <= {WINDOW_WORDS} OR {_has_distinct_window_hashes(words_col)}, 0, {covered_count})"


def _has_distinct_window_hashes(words_col: str) -> str:
    """Build a cheap predicate that rules out repeated n-grams in most texts. Each step doubles the hashed span."""
    hashes = f"transform({words_col}, word -> xxhash64(word))"
    span = 1
    while span < WINDOW_WORDS:
        step = min(span, WINDOW_WORDS - span)
        shifted = f"slice(spans, {step + 1}, size(spans))"
        hashes = let(
            f"zip_with(spans, {shifted}, (head, tail) -> shiftleft(head, {step}) ^ tail)",
            spans=hashes,
        )
        span += step
    # Positions too close to the end for a full n-gram all yield null, which adds one distinct value.
    return (
        f"size(array_distinct({hashes})) = size({words_col}) - {WINDOW_WORDS - 1} + 1"
    )


BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, array_to_string(words[place:place + 7], ' ') AS phrase
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
