"""Train and apply a classifier that predicts which transactions are flagged for review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import literal
from bankstrata.learning.classifier import Classifier, Features
from bankstrata.model.sources import ACCOUNTS, TRANSACTIONS
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import materialize

SCORING_START_DATE = date(2025, 5, 1)

_INPUT_COLUMNS = (
    "amount",
    "transaction_date_time",
    "transaction_type",
    "channel",
    "merchant_category",
    "counterpart_account_id",
)
FEATURES = Features(
    numbers={
        "size": "log1p(abs(amount)) - log1p(200)",
        "at_night": "hour(transaction_date_time) < 5",
        "leaves_bank": f"NOT startswith(counterpart_account_id, {literal(ACCOUNTS.key_prefix)})",
    },
    categories={
        "type": "lower(trim(transaction_type))",
        "channel": "lower(trim(channel))",
        "merchant_category": "lower(trim(merchant_category))",
        "quarter_of_day": "hour(transaction_date_time) DIV 6",
    },
)


def flag_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = SCORING_START_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on transactions before `cutoff_date`, save the model, and score transactions on or after that date."""
    latest_df = Archive(spark, data_dir).latest(TRANSACTIONS)
    transactions_df = materialize(
        latest_df.select(
            "transaction_id", "transaction_date", "is_flagged", *_INPUT_COLUMNS
        )
    ).read()
    scoring_filter = f"transaction_date >= {literal(cutoff_date)}"
    model_path = model_folder or new_scratch_path(spark, "review-flag-model")
    classifier = Classifier.train(
        transactions_df.filter(f"NOT {scoring_filter}"),
        FEATURES,
        "is_flagged",
        model_path,
    )
    scored_df = classifier.score(
        transactions_df.filter(scoring_filter), "flag_probability"
    )
    return scored_df.select("transaction_id", "flag_probability", "is_flagged")
