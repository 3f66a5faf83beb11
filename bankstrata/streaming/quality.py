"""Monitor daily data quality metrics for incoming transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import named_columns, is_in
from bankstrata.functions.text import is_missing, lacks_prefix
from bankstrata.model.codes import KNOWN_CURRENCIES
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.plans.quality_rules import UNEXPECTED_COUNTERPART
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.table import Store
from bankstrata.streaming.job import StreamJob

_METRIC_CONDITIONS = {
    "records_checked": "true",
    "pk_null": "transaction_id IS NULL",
    "invalid_pk": lacks_prefix("transaction_id", TRANSACTIONS.key_prefix),
    "invalid_currency": is_missing("currency"),
    "new_currency": f"NOT {is_in('currency', KNOWN_CURRENCIES)}",
    "unexpected_counterpart": UNEXPECTED_COUNTERPART,
    "future_dated": "transaction_date > extracted_at OR created_at > extracted_at",
}

DAILY_QUALITY = TableSpec(
    "stream.daily_quality",
    {
        "window_day": "date",
        **dict.fromkeys(_METRIC_CONDITIONS, "bigint"),
        "is_alert": "boolean",
    },
    key=("window_day",),
)


class QualityMonitor(StreamJob):
    """Count quality violations by record creation date, and flag days with a null or malformed primary key.

    The streaming aggregation keeps only one state row per calendar day, so no watermark is needed to evict state.
    """

    source = TRANSACTIONS
    columns = (
        "transaction_id",
        "transaction_type",
        "currency",
        "counterpart_account_id",
        "transaction_date",
        "created_at",
        "extracted_at",
    )
    output = DAILY_QUALITY
    output_mode = "update"

    def select(self, records: DataFrame) -> DataFrame:
        return (
            records.groupBy(
                *named_columns(
                    window_day="CAST(coalesce(created_at, extracted_at) AS date)"
                )
            )
            .agg(
                *named_columns(
                    **{
                        name: f"count_if({condition})"
                        for name, condition in _METRIC_CONDITIONS.items()
                    }
                )
            )
            .selectExpr("*", "pk_null + invalid_pk > 0 AS is_alert")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Write the batch even if it is already published: Spark only commits state once the batch is fully evaluated.
        with self.store.draft(batch) as staged:
            self.store.table(DAILY_QUALITY).publish_once(batch_id, staged.path)


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived transactions through `QualityMonitor` and return the daily metrics."""
    return QualityMonitor(Store(spark, new_scratch_path(spark, "stream"))).replay(
        Archive(spark, data_dir)
    )
