"""Row-level lineage for the star schema.

Every load propagates lineage columns with each record, so tracing only scans the gold tables. It needs no joins and
still works after bronze data has been replaced by a new full snapshot or removed by a retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.functions.sql import literal, named_columns
from bankstrata.model.columns import TableSpec
from bankstrata.model.tables import GOLD_TABLES, LAST_OVERWRITE_COLUMNS, business_id
from bankstrata.operators.frames import union_all
from bankstrata.plans.warehouse import Warehouse


def get_row_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the source record, extract and batches that inserted each gold row, and the record that last overwrote it.

    SCD2 expiry, key reconciliation and soft deletes do not count as overwrites. Backfilled rows have no bronze batch.
    """

    def get_table_lineage(spec: TableSpec) -> DataFrame:
        overwrite_exprs = {
            name.lstrip("_"): (
                name if name in spec.columns else f"CAST(NULL AS {data_type})"
            )
            for name, data_type in LAST_OVERWRITE_COLUMNS.items()
        }
        columns = named_columns(
            target_object=literal(spec.name),
            business_id=business_id(spec),
            inserted_at="_created_at",
            source_system="_source_system",
            inserted_record_no="_record_no",
            **overwrite_exprs,
            source_file="_source_file",
            bronze_batch_id="_bronze_batch_id",
            silver_batch_id="_silver_batch_id",
            gold_batch_id="_gold_batch_id",
        )
        return warehouse.table(spec).read().select(*columns)

    return union_all(map(get_table_lineage, GOLD_TABLES.values()))
