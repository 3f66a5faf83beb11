"""Mix sources to target weights, in an order that follows a curriculum.

A source's weight determines how many words it contributes in total, and its schedule determines when. The schedule is
a piecewise linear sampling rate over training progress, from 0 to 1, and its integral is the source's cumulative
demand. The source's documents are concatenated in a seeded random order, once per epoch, and each copy is scheduled at
the position where the demand reaches its midpoint. Sorting all copies by position interleaves the sources at the
scheduled rates.

Sources are kept in a DataFrame and never collected to the driver, so this scales to one source per web host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import named_columns
from bankstrata.llm.corpus import read_table, checkpoint_and_release_shuffle
from bankstrata.llm.expressions import double, double_array, let, word_count
from bankstrata.llm.rows import pack_row, unpack_row, with_running_total
from bankstrata.operators.keys import assign_dense_keys

MAX_EPOCHS = 3

# (weight, schedule) pairs: low-weight sources ramp down, and high-weight sources ramp up towards the end of training.
TIERS = ((1, (1.5, 1.0, 0.5)), (2, (1.0, 1.0, 1.0)), (3, (0.5, 0.75, 2.0)))

# Null-safe join key that preserves the code point order of sources. Null is a separate source and sorts last.
_SOURCE_KEY = "coalesce('+' || source, '~')"


def build_tiered_recipe(docs: DataFrame) -> DataFrame:
    """Build a recipe that assigns `TIERS` to the sources round-robin, in code point order with null last."""
    sources = checkpoint_and_release_shuffle(
        docs.selectExpr("source", f"{_SOURCE_KEY} AS source_key").distinct()
    ).read()
    tiers = ", ".join(
        f"struct({double(weight)} AS weight, {double_array(rates)} AS schedule)"
        for weight, rates in TIERS
    )
    tier = f"array({tiers})[CAST((place - 1) % {len(TIERS)} AS int)] AS tier"
    return (
        assign_dense_keys(sources, "source_key", "place", 0)
        .selectExpr("source", tier)
        .select("source", "tier.*")
    )


def plan_mix(
    docs: DataFrame,
    recipe: DataFrame,
    size: str = word_count("text"),
    budget_ratio: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target` size, and the training `positions` of the sampled copies.

    `recipe` has one row per `source`, with a `weight` and a `schedule` of two or more evenly spaced rates, which must
    be non-negative and not all 0. The targets sum to `budget_ratio` times the total size. Each is capped at
    `max_epochs` times its source's size, and the excess is redistributed to the other sources by weight. Documents are
    never split, regardless of length, so a source deviates from its target by at most half a document.

    A null source is treated as a regular source. Sources without a weight and documents of size 0 (such as null or
    empty text) are not sampled. Duplicate rows and rows with null ids count as separate documents. Existing columns
    with the output names are overwritten and all others are preserved. Empty input produces empty output.
    """
    packed_df = pack_row(
        docs,
        source_key=_SOURCE_KEY,
        size=f"coalesce(CAST({size} AS bigint), 0)",
        turn=f"xxhash64({seed}L, doc_id)",
    )
    totals_df = packed_df.groupBy("source_key").agg(
        *named_columns(source_size="sum(size)")
    )
    weights_df = recipe.selectExpr(
        f"{_SOURCE_KEY} AS source_key",
        "weight",
        "CAST(schedule AS array<double>) AS schedule",
    )
    with checkpoint_and_release_shuffle(
        totals_df.join(weights_df, "source_key", "left"),
        size="coalesce(sum(source_size), 0)",
    ) as sources:
        caps_df = sources.read().selectExpr("*", f"{max_epochs} * source_size AS most")
        size_per_weight = _solve_size_per_weight(
            caps_df, budget_ratio * sources.metrics["size"]
        )
        target = f"if(weight > 0, least(double(most), weight * {double(size_per_weight)}), 0) AS target"
        demand = f"{_cumulative_integral('schedule')} AS demand"
        targets_df = checkpoint_and_release_shuffle(
            caps_df.selectExpr("source_key", "source_size", "schedule", target, demand)
        ).read()

    cumulative_df = with_running_total(
        packed_df, "source_key", "size", "row.doc_id, size", terms=targets_df
    )
    midpoints = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + earlier + size / 2)"
    sampled_midpoints = f"filter({midpoints}, middle -> size > 0 AND middle < target)"
    positions = f"transform({sampled_midpoints}, middle -> {_invert_cumulative_demand('middle / target')})"
    return unpack_row(
        cumulative_df,
        size="size",
        source_size="source_size",
        target="target",
        positions=positions,
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` to one row per sampled copy, with its `epoch`, globally sorted by `position`."""
    copies_df = pack_row(plan).selectExpr(
        "row", "posexplode(row.positions) AS (epoch, position)"
    )
    return (
        unpack_row(copies_df, epoch="epoch", position="position")
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the tiered mix samples from each document, ordered by first training position."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = checkpoint_and_release_shuffle(
        docs.select("doc_id", "source", *named_columns(size=word_count("text")))
    ).read()
    plan = plan_mix(sizes_df, build_tiered_recipe(sizes_df), size="size")
    summary_cols = named_columns(
        taken="size * size(positions)",
        first_position="array_min(positions)",
        last_position="array_max(positions)",
    )
    summary_df = plan.select("doc_id", "size", "source_size", "target", *summary_cols)
    return summary_df.orderBy(summary_df["first_position"].asc_nulls_last(), "doc_id")


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the size per unit of weight that uses up `budget`, by water-filling.

    Each iteration redistributes the excess from capped sources to the uncapped ones.
    """
    size_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_capped = f"most <= weight * {double(size_per_weight)}"
        capped_size, uncapped_weight, n_uncapped = (
            sources.filter("weight > 0")
            .selectExpr(
                f"sum(if({is_capped}, most, 0))",
                f"sum(if({is_capped}, 0D, weight))",
                f"count_if(NOT {is_capped})",
            )
            .first()
        )
        if n_uncapped in (0, prev_n_uncapped):
            return size_per_weight
        size_per_weight = max(size_per_weight, (budget - capped_size) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _cumulative_integral(rates: str) -> str:
    """Return SQL for the cumulative trapezoidal integral of `rates`, assuming unit spacing between points."""
    append_expr = (
        f"array_append(areas, areas[at - 1] + ({rates}[at - 1] + {rates}[at]) / 2)"
    )
    return f"aggregate(sequence(1, size({rates}) - 1), array(0D), (areas, at) -> {append_expr})"


def _invert_cumulative_demand(fraction: str) -> str:
    """Return SQL that inverts the cumulative `demand` by finding the `schedule` segment and solving its quadratic."""
    # This form of the quadratic formula stays exact when the slope is zero.
    segment_offset = (
        "2 * rest / (rate + sqrt(greatest(0, rate * rate + 2 * slope * rest)))"
    )
    return let(
        f"(piece + {segment_offset}) / (size(schedule) - 1)",
        area=f"{fraction} * element_at(demand, -1)",
        piece="size(filter(demand, reached -> reached < area)) - 1",
        rest="area - demand[piece]",
        rate="schedule[piece]",
        slope="schedule[piece + 1] - rate",
    )
