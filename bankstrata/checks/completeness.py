"""Completeness checks that account for delivered rows that were skipped or rejected during loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks.reports import run_check_per_source
from bankstrata.functions.money import total
from bankstrata.functions.sql import first_matching_label, literal, named_columns
from bankstrata.functions.text import is_valid_key
from bankstrata.jobs.replay import replay
from bankstrata.model.sources import SOURCES, TRANSACTIONS, Source
from bankstrata.model.tables import BAD_KEY_TABLES, ORPHAN_TABLES, SILVER_TABLES
from bankstrata.operators.frames import explode_variants, union_all
from bankstrata.operators.joins import join_dimension, prune_by_keys
from bankstrata.plans.runner import resolve_required_loads
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.archive import Archive


def watermark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that bronze skips because their timestamp is null or not later than the previous delivery.

    A missed record is `covered` if a record with the same key that is at least as recent was ingested.
    """
    archive = Archive(spark, data_dir)
    incremental_sources = [source for source in SOURCES if not source.is_full_list]
    archive.deliveries(*incremental_sources)

    def find_missed_records(source: Source) -> DataFrame:
        time_columns = named_columns(
            stamp=source.stamp, watermark_at=archive.watermark(source)
        )
        records = archive.history(source).select(
            "record_no",
            *named_columns(business_id=source.key),
            "extracted_at",
            *time_columns,
        )
        missed = records.filter("stamp IS NULL OR stamp <= watermark_at")
        ingested = prune_by_keys(
            records.filter("stamp > watermark_at"), missed.select("business_id")
        )
        latest_ingested = ingested.groupBy("business_id").agg(
            *named_columns(taken="max(stamp)")
        )
        return join_dimension(
            missed.distinct(), latest_ingested, "business_id", profile=missed
        ).selectExpr(
            *records.columns,
            "if(stamp IS NULL, 'no_stamp', 'late') AS reason",
            "coalesce(taken >= stamp, taken IS NOT NULL) AS covered",
        )

    return run_check_per_source(find_missed_records, incremental_sources)


def reconcile_control_totals(archive: Archive, warehouse: Warehouse) -> DataFrame:
    """Reconcile delivered transaction counts and amounts against silver, by delivery, currency and load outcome.

    Each row has exactly one outcome in the `fate` column: 'watermark' (excluded by the watermark filter), 'bad_key',
    'loaded', 'duplicate' (of a loaded ID) or 'orphan'.
    """
    reject_reason = first_matching_label(
        {
            "watermark": f"created_at IS NULL OR created_at <= {archive.watermark(TRANSACTIONS)}",
            "bad_key": f"NOT {is_valid_key('transaction_id', TRANSACTIONS.key_prefix)}",
        }
    )
    delivered = archive.history(TRANSACTIONS).selectExpr(
        "transaction_id",
        "record_no",
        "extracted_at",
        "currency",
        "amount",
        f"{reject_reason} AS stopped",
    )
    silver = (
        warehouse.table(SILVER_TABLES[TRANSACTIONS])
        .read()
        .select("transaction_id", "_record_no")
    )
    joined = join_dimension(
        delivered.filter("stopped IS NULL").drop("stopped"), silver, "transaction_id"
    )
    # The join has already co-located duplicate records, unless a key had to be salted.
    record_counts = joined.groupBy(joined.columns).agg(
        *named_columns(copies="count(*)")
    )
    loaded_count = "if(record_no = _record_no, 1L, 0L)"
    outcomes = [
        {"fate": "'loaded'", "rows": loaded_count},
        {
            "fate": "if(_record_no IS NULL, 'orphan', 'duplicate')",
            "rows": f"copies - {loaded_count}",
        },
    ]
    common_columns = ["extracted_at", "currency", "amount"]
    rejected = delivered.filter("stopped IS NOT NULL").selectExpr(
        *common_columns, "stopped AS fate", "1L AS rows"
    )
    return (
        union_all([rejected, explode_variants(record_counts, common_columns, outcomes)])
        .filter("rows > 0")
        .groupBy("extracted_at", "currency", "fate")
        .agg(
            *named_columns(
                row_count="sum(rows)",
                total_amount=total("amount * CAST(rows AS decimal(18,0))"),
            )
        )
    )


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and reconcile transaction counts and amounts by load outcome."""
    return reconcile_control_totals(
        Archive(spark, data_dir),
        replay(spark, data_dir, resolve_required_loads([SILVER_TABLES[TRANSACTIONS]])),
    )


def quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return each record quarantined by a silver load, with the reason and whether its key also exists in silver."""

    def read_quarantined_records(source: Source) -> DataFrame:
        key = source.key
        key_issue = first_matching_label(
            {
                "null_key": f"{key} IS NULL",
                "repeated_key": is_valid_key(key, source.key_prefix),
            },
            "invalid_key",
        )
        reasons_by_table = {BAD_KEY_TABLES[source]: key_issue}
        if source in ORPHAN_TABLES:
            reasons_by_table[ORPHAN_TABLES[source]] = literal("orphan")
        quarantined = union_all(
            warehouse.table(spec)
            .read()
            .select(
                *named_columns(record_no="_record_no", business_id=key, reason=reason)
            )
            for spec, reason in reasons_by_table.items()
        )
        loaded_keys = warehouse.first_copies(SILVER_TABLES[source]).selectExpr(
            f"{key} AS business_id", "true AS found"
        )
        joined = join_dimension(
            quarantined, loaded_keys, "business_id", profile=quarantined
        )
        return joined.selectExpr(*quarantined.columns, "found IS NOT NULL AS is_loaded")

    return run_check_per_source(read_quarantined_records)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and report the records quarantined by the silver loads, with the reason for each."""
    return quarantined_rows(
        replay(spark, data_dir, resolve_required_loads(SILVER_TABLES.values()))
    )
