"""Fault injection for testing recovery from interrupted runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from bankstrata.model.columns import TableSpec
from bankstrata.plans.load import PreparedLoad, Load


class SimulatedOutage(BaseException):
    """Simulates a killed process by bypassing all error handling, leaving in-progress steps and batches open."""


class OutageInjector:
    """A listener that raises `SimulatedOutage` once for each configured (event, table, delivery time)."""

    def __init__(self, failure_points: Iterable[tuple[str, TableSpec, datetime]]):
        self._planned = set(failure_points)

    def __call__(self, event: str, load: Load, prepared: PreparedLoad) -> None:
        failure_point = (event, load.target, prepared.loaded_at)
        if failure_point in self._planned:
            self._planned.remove(failure_point)
            raise SimulatedOutage(
                f"{load.target.name} was {event} when the run was cut off."
            )
