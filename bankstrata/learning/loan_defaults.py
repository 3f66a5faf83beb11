"""Predict delinquency of disbursed loans using only application and borrower features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import literal, is_in
from bankstrata.learning.classifier import Classifier, Features
from bankstrata.model import codes
from bankstrata.model.sources import CUSTOMERS, LOANS
from bankstrata.operators.joins import join_dimension
from bankstrata.plans.quality_rules import SCORE_OUT_OF_RANGE
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import materialize

SCORING_START_DATE = date(2024, 7, 1)

_APPLICATION_COLUMNS = (
    "loan_type",
    "requested_amount",
    "interest_rate",
    "term_months",
    "monthly_payment",
    "collateral_value",
)
_BORROWER_COLUMNS = ("segment", "risk_band", "credit_score", "annual_income")


def _clipped_log_ratio(value: str, baseline: str) -> str:
    """Return the log ratio, soft-clipped so that outliers cannot dominate; null unless the ratio is positive."""
    return f"3 * tanh(ln(try_divide(CAST({value} AS double), {baseline})) / 3)"


FEATURES = Features(
    numbers={
        "credit_score": f"if({SCORE_OUT_OF_RANGE}, NULL, credit_score - 680)",
        "interest_rate": f"if(interest_rate BETWEEN 0 AND {codes.MAX_LOAN_RATE}, interest_rate - 8, NULL)",
        "term": _clipped_log_ratio("term_months", "60"),
        "loan_to_income": _clipped_log_ratio("requested_amount", "annual_income * 0.5"),
        "payment_to_income": _clipped_log_ratio(
            "monthly_payment", "annual_income * 0.01"
        ),
        "is_secured": "collateral_value > 0",
    },
    categories={
        name: f"lower(trim({name}))" for name in ("loan_type", "segment", "risk_band")
    },
)


def default_scores(
    spark: SparkSession,
    data_dir: str,
    scoring_start_date: date = SCORING_START_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on loans applied for before `scoring_start_date`, save the model, and score those from that date onwards."""
    archive = Archive(spark, data_dir)
    label_expr = f"{is_in('loan_status', codes.DELINQUENT_STATUSES)} AS is_bad"
    disbursed_df = (
        archive.latest(LOANS)
        .filter(is_in("loan_status", codes.DISBURSED_STATUSES))
        .selectExpr(
            "loan_id",
            "customer_id",
            "application_date",
            label_expr,
            *_APPLICATION_COLUMNS,
        )
    )
    borrowers_df = archive.latest(CUSTOMERS).select("customer_id", *_BORROWER_COLUMNS)
    loans_df = materialize(
        join_dimension(
            disbursed_df, borrowers_df, "customer_id", profile=archive.history(LOANS)
        )
    ).read()
    in_scoring_period = f"application_date >= {literal(scoring_start_date)}"
    output_dir = model_dir or new_scratch_path(spark, "loan-default-model")
    classifier = Classifier.train(
        loans_df.filter(f"NOT {in_scoring_period}"), FEATURES, "is_bad", output_dir
    )
    return classifier.score(
        loans_df.filter(in_scoring_period), "bad_probability"
    ).select("loan_id", "bad_probability", "is_bad")
