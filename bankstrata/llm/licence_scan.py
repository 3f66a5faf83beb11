"""Detect licence notices per paragraph with a trained classifier, and confirm its predictions against templates.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a licence family or as
unknown. The probability of the unknown class is calibrated on held-out paragraphs. A prediction is confirmed if the
paragraph contains most of the n-grams in one of its family's templates.

The model is trained on a bounded number of labelled paragraphs and embedded in the query plan as a literal. The scan
is then a single projection of built-in functions, with no Python UDFs, joins or shuffles.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import literal, named_columns, is_in
from bankstrata.llm.calibration import fit_platt_scaling
from bankstrata.llm.corpus import read_table
from bankstrata.llm.expressions import double, double_array, let, regexp_matches
from bankstrata.llm.licence_templates import (
    TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from bankstrata.llm.rows import pack_row, unpack_row

EXAMPLES_PER_FAMILY = 60
HOLDOUT_MODULUS = 7
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

# Split on a blank line or on sentence-ending punctuation at the end of a line, so wrapped lines stay together.
_PARAGRAPH_BREAK = r"[.!?\n][ \t\r]*\n"
# Too common to be features by themselves.
_STOP_WORDS = "a all an and any are as at be by for in is it not of on or so the this to was with los you".split()
_WEIGHT_BUCKETS = 512
_TRAINING_STEPS = 200
_LEARNING_RATE = 3.0
_MOMENTUM = 0.9
_RIDGE = 2e-5


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier. A family's log odds against unknown are its `bias` plus the `weights` of matching n-grams."""

    families: Sequence[str]
    bias: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    calibration: tuple[float, float]
    template_grams: Sequence[Sequence[Sequence[str]]]

    @classmethod
    def train(
        cls,
        spark: SparkSession,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        per_family: int = EXAMPLES_PER_FAMILY,
    ) -> LicenceModel:
        """Train on a synthetic dataset of bounded size: about 2 * `per_family` paragraphs per family."""
        families = list(templates)
        label_names, paragraphs = zip(
            *generate_labelled_paragraphs(templates, per_family)
        )
        ngrams = _extract_ngrams(spark, paragraphs)
        vocabulary = {
            gram: i
            for i, gram in enumerate(
                sorted({gram for grams in ngrams.values() for gram in grams})
            )
        }
        features = np.zeros((len(paragraphs), len(vocabulary) + 1), np.float32)
        for row, paragraph in zip(features, paragraphs):
            row[[-1, *(vocabulary[gram] for gram in ngrams[paragraph])]] = 1
        labels = np.array([[*families, UNKNOWN].index(name) for name in label_names])

        is_holdout = np.arange(len(labels)) % HOLDOUT_MODULUS == 0
        raw_weights = _fit_softmax_regression(
            features[~is_holdout], labels[~is_holdout], len(families) + 1
        )
        relative_weights = (
            (raw_weights[:, :-1] - raw_weights[:, -1:]).astype(float).round(4)
        )
        margins = np.logaddexp.reduce(features[is_holdout] @ relative_weights, axis=1)
        is_notice = (labels[is_holdout] < len(families)).astype(float)
        return cls(
            families,
            relative_weights[-1].tolist(),
            dict(zip(vocabulary, relative_weights.tolist())),
            fit_platt_scaling(margins, is_notice, 1 - is_notice),
            [
                [ngrams[template] for template in templates[family]]
                for family in families
            ],
        )

    def prediction(self, paragraph: str) -> str:
        """Return SQL for the predicted `family`, its `probability` and template `similarity`, or null if unknown."""
        buckets = [{} for _ in range(_WEIGHT_BUCKETS)]
        for gram, weights in self.weights.items():
            buckets[zlib.crc32(gram.encode()) % _WEIGHT_BUCKETS][gram] = weights
        # Map lookups in Spark are linear scans, so hash the weights into many small maps.
        lookup_table = _json_literal(buckets, "array<map<string, array<double>>>")
        weights = f"{lookup_table}[int(crc32(gram) % {_WEIGHT_BUCKETS})][gram]"
        templates = (
            f"{_json_literal(self.template_grams, 'array<array<array<string>>>')}[best]"
        )
        best_match_expr = let(
            f"named_struct('family', {_json_literal(self.families, 'array<string>')}[best], "
            "'probability', is_notice / spread, "
            f"'similarity', array_max(transform({templates}, form -> size(array_intersect(form, grams)) / size(form))))",
            best="int(array_position(odds, highest)) - 1",
        )
        slope, intercept = map(double, self.calibration)
        prediction_expr = let(
            f"if(is_notice / spread > 1 - is_notice, {best_match_expr}, NULL)",
            grams=f"array_distinct(filter({_unigrams_and_bigrams('words')}, gram -> {is_in('gram', self.weights)}))",
            odds=f"aggregate(grams, {double_array(self.bias)}, (sums, gram) -> zip_with(sums, {weights}, (a, b) -> a + b))",
            highest="array_max(odds)",
            spread="aggregate(odds, 0D, (total, own) -> total + exp(own - highest))",
            is_notice=f"1 / (1 + exp(-({slope} * (highest + ln(spread)) + {intercept})))",
        )
        # Skip scoring if no unigram matches: every feature contains a unigram feature, and no features means unknown.
        is_feature = is_in("word", (gram for gram in self.weights if " " not in gram))
        return let(
            f"if(exists(words, word -> {is_feature}), {prediction_expr}, NULL)",
            words=_tokenize(paragraph),
        )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `notices` (paragraphs classified as licence notices) and `licences` (the distinct confirmed families).

    Each notice has a zero-based `paragraph` index, `family`, `probability`, template `similarity` and `is_confirmed`,
    which is true if both scores meet their thresholds. Each paragraph gets one family, with ties going to the first.
    Null or empty text has no notices, and text is never truncated. Only `text` is read, so duplicate rows and nulls in
    other columns have no effect. Existing columns with the output names are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    is_confirmed = f"found.probability >= {double(min_probability)} AND found.similarity >= {double(min_similarity)}"
    notice = (
        "named_struct('paragraph', number, 'family', found.family, 'probability', found.probability, "
        f"'similarity', found.similarity, 'is_confirmed', {is_confirmed})"
    )
    paragraphs = f"split(coalesce(text, ''), {literal(_PARAGRAPH_BREAK)})"
    predictions = (
        f"transform({paragraphs}, paragraph -> {model.prediction('paragraph')})"
    )
    notices = f"filter(transform({predictions}, (found, number) -> {notice}), notice -> notice.family IS NOT NULL)"
    # The explode blocks predicate pushdown, so the notices are computed once even if a caller filters on them.
    scanned_df = pack_row(docs, text="text").selectExpr(
        "row", f"explode(array({notices})) AS notices"
    )
    licences = "sort_array(array_distinct(filter(notices, notice -> notice.is_confirmed).family))"
    return unpack_row(scanned_df, notices="notices", licences=licences)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely confirmed licence family (or unknown), its scores and all families found."""
    scanned_df = scan_licences(
        read_table(spark, data_dir, "documents"), LicenceModel.train(spark)
    )
    candidates = "transform(filter(notices, n -> n.is_confirmed), n -> struct(n.probability, n.similarity, n.family))"
    summary_cols = named_columns(
        licence=f"coalesce(best.family, '{UNKNOWN}')",
        probability="best.probability",
        similarity="best.similarity",
        licences="licences",
        n_unconfirmed="size(filter(notices, notice -> NOT notice.is_confirmed))",
    )
    return scanned_df.selectExpr("*", f"array_max({candidates}) AS best").select(
        "doc_id", *summary_cols
    )


def _tokenize(paragraph: str) -> str:
    return regexp_matches(
        f"replace(lower({paragraph}), 'licenc', 'licens')", r"[\p{L}\p{N}]+"
    )


def _unigrams_and_bigrams(words: str) -> str:
    return f"concat({words}, transform({words}, (word, at) -> word || ' ' || get({words}, at + 1)))"


def _json_literal(value: Sequence, data_type: str) -> str:
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def _extract_ngrams(
    spark: SparkSession, paragraphs: Iterable[str]
) -> dict[str, list[str]]:
    """Extract n-gram features from training paragraphs, using the same SQL expression as at inference time."""
    df = spark.sql(
        f"SELECT explode({_json_literal(sorted(set(paragraphs)), 'array<string>')}) AS paragraph"
    )
    rows = df.selectExpr(
        "paragraph", let(_unigrams_and_bigrams("words"), words=_tokenize("paragraph"))
    ).collect()
    return {
        paragraph: sorted(
            {
                gram
                for gram in ngrams
                if gram and set(gram.split()).difference(_STOP_WORDS)
            }
        )
        for paragraph, ngrams in rows
    }


def _fit_softmax_regression(
    features: np.ndarray, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    """Fit one weight column per class by gradient descent with momentum on the L2-regularised cross-entropy."""
    one_hot_labels = np.eye(n_classes, dtype=np.float32)[labels]
    weights = np.zeros((features.shape[1], n_classes), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(_TRAINING_STEPS):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - one_hot_labels
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
            features.T @ errors / len(labels) + _RIDGE * weights
        )
        weights += velocity
    return weights
