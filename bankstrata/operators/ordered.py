"""Skew-tolerant window operations over the ordered rows of each key.

A plain window sends all rows of a key to one task. Here each hot key is range-partitioned into slices that are
windowed independently. The state a slice needs from the others (one boundary row or one count) is aggregated
separately and added to it. Other keys form a single slice and cost the same as with a plain window.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from bankstrata.functions.sql import literal, named_columns, is_in, map_values
from bankstrata.operators.frames import union_all
from bankstrata.operators.newest import newest_per_key, oldest_per_key
from bankstrata.operators.skew import MAX_SLICES, compute_hot_key_boundaries

_SLICE = "_slice"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by `key` and sorted by `order`, which must be non-null and unique within a key.

    `cuts` maps each hot key to its slice boundaries: the values of `order` at which a new slice starts.
    Boundaries affect only how evenly tasks are balanced, never the results.
    """

    key: str
    order: Sequence[str]
    cuts: Mapping[Any, Sequence[tuple]]

    @classmethod
    def sampled(cls, profile: DataFrame, key: str, order: Sequence[str]) -> Ordering:
        """Sample the boundaries from `profile`: the input itself, or a cheaper, similarly distributed DataFrame."""
        return cls(key, order, compute_hot_key_boundaries(profile, key, order))

    @property
    def slices(self) -> dict[Any, range]:
        """The slice IDs of each hot key. A row's ID is 1 plus the number of boundaries up to it, across all keys."""
        slice_ids, first_id = {}, 1
        for hot_key in sorted(self.cuts):
            slice_ids[hot_key] = range(first_id, first_id + len(self.cuts[hot_key]) + 1)
            first_id = slice_ids[hot_key][-1]
        return slice_ids

    @property
    def is_hot(self) -> str:
        return is_in(self.key, self.cuts)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, which is 0 unless its key is hot."""
        return df.withColumn(_SLICE, self._slice_number(df) if self.cuts else lit(0))

    def window(self, descending: bool = False) -> str:
        order = ", ".join(
            f"{column} DESC" if descending else column for column in self.order
        )
        return f"PARTITION BY {self.key}, {_SLICE} ORDER BY {order}"

    def _slice_number(self, df: DataFrame) -> Column:
        """Find the slice ID by binary search over the sorted boundaries, embedded in the plan as one constant."""
        columns = [self.key, *self.order]
        dtypes = dict(df.dtypes)
        bounds = sorted(
            (hot_key, *bound)
            for hot_key, key_bounds in self.cuts.items()
            for bound in key_bounds
        )
        bounds_json = json.dumps(
            [dict(zip(columns, bound)) for bound in bounds], default=str
        )
        fields = ", ".join(f"{column}: {dtypes[column]}" for column in columns)
        bounds_expr = f"from_json({literal(bounds_json)}, 'array<struct<{fields}>>')"
        strides = ", ".join(
            str(1 << power) for power in range(len(bounds).bit_length(), -1, -1)
        )
        can_advance = f"try_element_at({bounds_expr}, passed + stride) <= struct({', '.join(columns)})"
        search_expr = f"aggregate(array({strides}), 0, (passed, stride) -> if({can_advance}, passed + stride, passed))"
        return expr(f"if({self.is_hot}, 1 + {search_expr}, 0)")


def with_previous(
    df: DataFrame, ordering: Ordering, columns: Mapping[str, str]
) -> DataFrame:
    """Add columns from the key's preceding row, like `lag`. `columns` maps output names to input columns."""
    return _with_adjacent_row(df, ordering, columns, descending=False)


def with_next(
    df: DataFrame, ordering: Ordering, columns: Mapping[str, str]
) -> DataFrame:
    """Add columns from the key's following row, like `lead`."""
    return _with_adjacent_row(df, ordering, columns, descending=True)


def with_position(df: DataFrame, ordering: Ordering, output_column: str) -> DataFrame:
    """Number each key's rows from 1 without gaps, like `row_number` but as a bigint."""
    key = ordering.key
    sliced_df = ordering.sliced(df)
    slice_row_number = f"CAST(row_number() OVER ({ordering.window()}) AS bigint)"
    if not ordering.cuts:
        return sliced_df.selectExpr(
            *df.columns, f"{slice_row_number} AS {output_column}"
        )
    sizes_df = (
        sliced_df.filter(ordering.is_hot)
        .groupBy(key, _SLICE)
        .agg(*named_columns(_size="count(*)"))
    )
    offset_expr = (
        f"sum(_size) OVER (PARTITION BY {key} ORDER BY {_SLICE}) - _size AS _earlier"
    )
    # Safe to broadcast: there is one row per hot-key slice, so the number of boundaries limits the size.
    offsets_df = broadcast(sizes_df.selectExpr(key, _SLICE, offset_expr))
    return sliced_df.join(offsets_df, [key, _SLICE], "left").selectExpr(
        *df.columns, f"coalesce(_earlier, 0) + {slice_row_number} AS {output_column}"
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_column: str, profile: DataFrame
) -> DataFrame:
    """Join each event to the latest state for its `key` at or before its `time_column`, or to nulls if there is none.

    `states` must have one row per key and time. Both inputs are sorted together and the state is forward-filled,
    which avoids pairing each event with every state of its key. Hot keys are sampled from `profile`, whose keys and
    times should be distributed like those of both inputs.
    """
    # On equal timestamps the state sorts first. Events get an arbitrary tiebreaker, so one timestamp can span slices.
    profile_df = profile.selectExpr(
        key, time_column, "CAST(hash(monotonically_increasing_id()) AS bigint) AS _turn"
    )
    ordering = Ordering.sampled(profile_df, key, [time_column, "_turn"])
    hashed_events = events.selectExpr(
        "*", f"CAST(hash({', '.join(events.columns)}) AS bigint) AS _turn"
    )
    state_columns = ", ".join(
        column for column in states.columns if column not in (key, time_column)
    )
    has_key_and_time = f"{key} IS NOT NULL AND {time_column} IS NOT NULL"
    sliced_states = ordering.sliced(
        states.filter(has_key_and_time).selectExpr(
            key,
            time_column,
            f"{-(2**32)} AS _turn",
            f"struct({state_columns}) AS _state",
        )
    )
    # Events with a null key or time never match, so salt them across slices that contain no states.
    salted_slice = f"if({has_key_and_time}, {_SLICE}, -1 - pmod(_turn, {MAX_SLICES}))"
    timeline_dfs = [
        ordering.sliced(hashed_events).withColumn(_SLICE, expr(salted_slice)),
        sliced_states,
    ]
    if ordering.cuts:
        timeline_dfs.append(
            _get_boundary_rows(sliced_states, ordering, descending=False)
        )
    return (
        union_all(timeline_dfs)
        .selectExpr(
            "*",
            f"last(_state, true) OVER ({ordering.window()} ROWS UNBOUNDED PRECEDING) AS _in_force",
        )
        .filter("_state IS NULL")
        .selectExpr(*events.columns, "_in_force.*")
    )


def _with_adjacent_row(
    df: DataFrame, ordering: Ordering, columns: Mapping[str, str], descending: bool
) -> DataFrame:
    sliced_df = ordering.sliced(df)
    extended_df = sliced_df.withColumn("_is_own", lit(True))
    if ordering.cuts:
        extended_df = union_all(
            [extended_df, _get_boundary_rows(sliced_df, ordering, descending)]
        )
    lag_exprs = [
        f"lag({column}) OVER ({ordering.window(descending)}) AS {name}"
        for name, column in columns.items()
    ]
    return (
        extended_df.selectExpr("*", *lag_exprs)
        .filter("_is_own")
        .drop("_is_own", _SLICE)
    )


def _get_boundary_rows(
    sliced_df: DataFrame, ordering: Ordering, descending: bool
) -> DataFrame:
    """For each slice of a hot key, return a copy of the nearest row before it, or after it if `descending`."""
    key = ordering.key
    get_last_row, step, direction = (
        (oldest_per_key, -1, "DESC") if descending else (newest_per_key, 1, "ASC")
    )
    # Slices may be empty, so replicate each row up to the next non-empty slice, or the key's last slice.
    next_slice = (
        f"lead({_SLICE}) OVER (PARTITION BY {key} ORDER BY {_SLICE} {direction})"
    )
    last_slice = map_values(
        key,
        {
            hot_key: slice_ids[::step][-1]
            for hot_key, slice_ids in ordering.slices.items()
        },
    )
    end_slice_expr = f"coalesce({next_slice}, {last_slice}) AS _reach"
    return (
        get_last_row(sliced_df.filter(ordering.is_hot), [key, _SLICE], ordering.order)
        .selectExpr("*", end_slice_expr)
        .filter(f"_reach <> {_SLICE}")
        .selectExpr(
            f"* EXCEPT ({_SLICE}, _reach)",
            f"explode(sequence({_SLICE} + {step}, _reach)) AS {_SLICE}",
        )
    )
