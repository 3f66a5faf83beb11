"""Run the loads for a delivery in order, with audit logging. Runs are idempotent and resumable."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import chain, groupby, pairwise

from pyspark.sql import SparkSession

from bankstrata.model.codes import STAFF_EMAIL_DOMAIN
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import Source
from bankstrata.model.tables import BRONZE_TABLES, DATA_TABLES, SILVER_TABLES
from bankstrata.operators.merge import RowCounts
from bankstrata.operators.quality import QualityGateError
from bankstrata.plans.bronze import BRONZE_LOADS, BronzeLoad
from bankstrata.plans.compaction import tidy
from bankstrata.plans.feeds import ArchiveFeed, BronzeFeed, Feed
from bankstrata.plans.gold import GOLD_LOADS
from bankstrata.plans.load import PreparedLoad, Load, LoadContext
from bankstrata.plans.preparations import PreparationScheduler
from bankstrata.plans.reconcile import INTERNAL, RECONCILIATIONS
from bankstrata.plans.silver import SILVER_LOADS
from bankstrata.plans.views import publish_views
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.archive import Archive
from bankstrata.sources.csv_extracts import CsvExtracts
from bankstrata.storage.audit import Batch

ALL_LOADS = (*BRONZE_LOADS, *SILVER_LOADS, *GOLD_LOADS, *RECONCILIATIONS)

ALL_SYSTEMS = "ALL"

# Step lifecycle events sent to the listener.
PREPARED, PUBLISHED = "prepared", "published"
Listener = Callable[[str, Load, PreparedLoad], None]


def load_warehouse(
    spark: SparkSession,
    extract_folder: str,
    warehouse_folder: str,
    load_time: datetime,
    strict: bool = False,
    listener: Listener | None = None,
    email_domain: str = STAFF_EMAIL_DOMAIN,
) -> Warehouse:
    """Load the CSV extracts delivered by `load_time` through bronze, silver and gold, then publish the views.

    The warehouse is created on first use. Rerunning after a failure skips completed steps and runs the rest;
    rerunning after a success leaves the tables unchanged. See `run_loads` for the options.
    """
    warehouse = Warehouse(spark, warehouse_folder, email_domain=email_domain)
    run_loads(
        warehouse,
        ALL_LOADS,
        load_time,
        CsvExtracts(spark, extract_folder),
        strict=strict,
        listener=listener,
    )
    publish_views(warehouse)
    return warehouse


def run_loads(
    warehouse: Warehouse,
    loads: Sequence[Load],
    load_time: datetime,
    extracts: CsvExtracts | None = None,
    feed: Feed | None = None,
    strict: bool = False,
    listener: Listener | None = None,
) -> None:
    """Run some or all of `ALL_LOADS`. Only bronze needs `extracts`; silver reads bronze unless given a `feed`.

    Deliveries missed by earlier runs are first ingested into bronze one at a time; silver and gold process them in one load.
    If a step fails the quality gate, the failing rows are quarantined and the step is retried, unless `strict` is
    set. Any other failure is logged and raised; completed steps stay committed and no later step is published.
    """
    if loads:
        _execute_runs(
            _runs(
                warehouse,
                loads,
                load_time,
                extracts,
                feed or BronzeFeed(warehouse),
                strict,
                listener,
            )
        )


def backfill(
    warehouse: Warehouse, archive: Archive, loads: Sequence[Load] = ALL_LOADS
) -> None:
    """Run the silver and gold `loads` for each archived delivery in order, reading from the archive instead of bronze.

    Bronze watermarks are also advanced, so that nightly runs resume from the end of the archive.
    """
    downstream = [load for load in loads if load not in BRONZE_LOADS]
    deliveries = archive.deliveries(*get_load_sources(downstream))
    feed = ArchiveFeed(archive)
    _execute_runs(
        run
        for delivered_at in deliveries
        for run in _runs(warehouse, downstream, delivered_at, None, feed)
    )
    for source in get_load_sources(downstream):
        watermark = warehouse.watermarks.of(SILVER_TABLES[source])
        if (
            watermark.last_loaded
            > warehouse.watermarks.of(BRONZE_TABLES[source]).last_loaded
        ):
            warehouse.watermarks.advance(
                BRONZE_TABLES[source],
                archive.path(source),
                watermark.batch,
                watermark.last_loaded,
            )


def get_load_sources(loads: Iterable[Load]) -> list[Source]:
    return list(
        dict.fromkeys(
            DATA_TABLES[load.target] for load in loads if load.target in DATA_TABLES
        )
    )


def select_loads(
    layers: Sequence[str] | None = None, systems: Sequence[str] | None = None
) -> list[Load]:
    """Return the loads for the given layers and source systems, in run order. None selects all."""
    layer_loads = [load for load in ALL_LOADS if layers is None or load.layer in layers]
    return [load for load in layer_loads if systems is None or load.system in systems]


def resolve_required_loads(targets: Iterable[TableSpec]) -> list[Load]:
    """Return the loads for the target tables and their transitive dependencies, in run order."""
    required_tables, required_loads = set(targets), []
    for load in reversed([load for load in ALL_LOADS if load not in RECONCILIATIONS]):
        if load.target in required_tables:
            required_tables.update(load.reads)
            required_loads.append(load)
    return required_loads[::-1]


def _runs(
    warehouse: Warehouse,
    loads: Sequence[Load],
    load_time: datetime,
    extracts: CsvExtracts | None,
    feed: Feed,
    strict: bool = False,
    listener: Listener | None = None,
) -> Iterator[_Run]:
    """Yield a bronze catch-up run for each missed delivery, followed by a run of all `loads`."""

    def create_run(selected_loads: Sequence[Load], delivered_at: datetime) -> _Run:
        context_factory = partial(
            LoadContext, warehouse, extracts, feed, delivered_at=delivered_at
        )
        return _Run(
            warehouse, selected_loads, load_time, context_factory, strict, listener
        )

    missed_deliveries = {
        load: load.missed(warehouse, extracts, load_time)
        for load in loads
        if isinstance(load, BronzeLoad)
    }
    for delivered_at in sorted(set().union(*missed_deliveries.values())):
        yield create_run(
            [
                load
                for load in missed_deliveries
                if delivered_at in missed_deliveries[load]
            ],
            delivered_at,
        )
    yield create_run(loads, load_time)


def _execute_runs(runs: Iterable[_Run]) -> None:
    """Publish runs sequentially, overlapping part of each run's preparation with the previous run."""
    for run, next_run in pairwise(chain(runs, [None])):
        run.execute(next_run)


class _Run:
    """A pipeline run, logged as nested batches: one spanning all layers, one per layer, and one per source system."""

    def __init__(
        self,
        warehouse: Warehouse,
        loads: Sequence[Load],
        load_time: datetime,
        context_factory: Callable[[Batch], LoadContext],
        strict: bool,
        listener: Listener | None,
    ):
        self._warehouse = warehouse
        self._strict = strict
        self._notify = listener or (lambda event, load, prepared: None)
        self._batches: list[Batch] = []
        self._contexts: dict[Load, LoadContext] = {}

        def create_batch(layer: str, system: str, parent: Batch | None) -> Batch:
            self._batches.append(
                warehouse.audit.new_batch(load_time, layer, system, parent)
            )
            return self._batches[-1]

        layers = list(dict.fromkeys(load.layer for load in loads))
        root_batch = (
            create_batch(" -> ".join(layers), ALL_SYSTEMS, None)
            if len(layers) > 1
            else None
        )
        for layer, layer_loads in groupby(loads, lambda load: load.layer):
            layer_batch = create_batch(layer, ALL_SYSTEMS, root_batch)
            for system, system_loads in groupby(layer_loads, lambda load: load.system):
                context = context_factory(create_batch(layer, system, layer_batch))
                self._contexts.update(dict.fromkeys(system_loads, context))
        self._preparations = PreparationScheduler(
            warehouse.spark, self._contexts, past_gates=not strict
        )

    def execute(self, next_run: _Run | None) -> None:
        if next_run:
            self._preparations.precede(next_run._preparations)
        with self._preparations:
            self._run_batch(self._batches[0])
            tidy(self._warehouse, {load.target for load in self._contexts})

    def _run_batch(self, batch: Batch) -> None:
        with self._warehouse.audit.running(batch):
            for load, context in self._contexts.items():
                if context.batch is batch:
                    self._run_load(load, context)
                    self._preparations.close(load)
            for child in self._batches:
                if child.parent_batch_id == batch.batch_id:
                    self._run_child(batch, child)

    def _run_child(self, parent: Batch, child: Batch) -> None:
        try:
            self._run_batch(child)
        finally:
            # Key reconciliation updates are not source rows, so exclude them from the parent's total.
            if child.source_system != INTERNAL:
                parent.total_rows_processed += child.total_rows_processed

    def _run_load(self, load: Load, context: LoadContext) -> None:
        future, prepare_seconds = self._preparations.wait(load)
        if future.exception() is None and future.result() is None:
            return
        try:
            counts = self._attempt(
                load, context, future.result, attempt=1, seconds_ahead=prepare_seconds
            )
        except QualityGateError:
            if self._strict:
                context.batch.total_rows_processed += future.result().counts.extracted
                raise
            counts = self._attempt(
                load,
                context,
                lambda: load.without_offenders(context, future.result()),
                attempt=2,
            )
        context.batch.total_rows_processed += counts.extracted

    def _attempt(
        self,
        load: Load,
        context: LoadContext,
        get_prepared: Callable[[], PreparedLoad],
        attempt: int,
        seconds_ahead: float = 0.0,
    ) -> RowCounts:
        warehouse = self._warehouse
        batch = context.batch
        source_object = load.source_object(context)
        with warehouse.audit.step(
            batch, source_object, load.target.name, load.load_type, attempt
        ) as step:
            step.seconds_ahead = seconds_ahead
            prepared = get_prepared()
            step.counts, step.delivery_at = (
                RowCounts(extracted=prepared.counts.extracted),
                prepared.loaded_at,
            )
            if prepared.checks:
                warehouse.audit.log_checks(
                    step, max(batch.run_at, prepared.loaded_at), prepared.checks
                )
            load.verify(prepared)
            self._notify(PREPARED, load, prepared)
            load.publish(context, prepared)
            self._notify(PUBLISHED, load, prepared)
            if load.moves_watermark:
                warehouse.watermarks.advance(
                    load.target, source_object, batch.batch_id, prepared.loaded_at
                )
            step.counts, step.rows_stored = prepared.counts, warehouse.row_count(
                load.target
            )
        return prepared.counts
