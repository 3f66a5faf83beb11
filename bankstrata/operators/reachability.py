"""Earliest-arrival search in a temporal graph, where each edge exists at a single timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.functions.sql import named_columns
from bankstrata.operators.frames import union_all
from bankstrata.operators.joins import join_dimension, prune_by_keys
from bankstrata.storage.drafts import StagedOutput, materialize

# Most searches converge within a few hops, so path shortcutting starts only after this many passes.
PASSES_BEFORE_SHORTCUTTING = 6


def find_earliest_arrivals(
    edges: DataFrame, shortcut_after: int = PASSES_BEFORE_SHORTCUTTING
) -> DataFrame:
    """Find all reachable nodes and their earliest arrival times.

    `edges` has `source`, `target`, `time` and `is_start`. A path begins with a starting edge and follows edges with
    strictly increasing times, for any number of hops. The result has one row per reachable `node`, with its
    earliest arrival time, `reached_at`, and `is_direct`, which is true if a starting edge leads to it.

    Each pass expands only the nodes whose arrival time improved in the previous pass; paths are never enumerated.
    """
    graph = materialize(
        edges.selectExpr(
            "source", "target", "time AS departs", "time AS arrives", "is_start"
        )
    )
    seeds = (
        graph.read()
        .filter("is_start")
        .groupBy(*named_columns(node="target"))
        .agg(*named_columns(reached_at="min(arrives)"))
    )
    reached = materialize(
        seeds.selectExpr("*", "true AS is_direct", "true AS is_improved"),
        improved="count(*)",
    )
    passes = 0
    while reached.metrics["improved"]:
        if passes >= shortcut_after:
            with graph as previous_graph:
                graph = _shortcut_edges(previous_graph.read(), reached.read())
        with reached as previous_reached:
            reached = materialize(
                _relax_edges(previous_reached.read(), graph.read()),
                improved="count_if(is_improved)",
            )
        passes += 1
    graph.discard()
    return reached.read().drop("is_improved")


def _relax_edges(reached: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = reached.filter("is_improved").selectExpr("node AS source", "reached_at")
    candidate_edges = prune_by_keys(edges, frontier.select("source"))
    traversable_edges = join_dimension(
        candidate_edges, frontier, "source", "inner", profile=edges
    ).filter("departs > reached_at")
    candidate_arrivals = union_all(
        [reached, traversable_edges.selectExpr("target AS node", "arrives")]
    )
    return candidate_arrivals.groupBy("node").agg(
        *named_columns(
            reached_at="least(min(reached_at), min(arrives))",
            is_direct="coalesce(bool_or(is_direct), false)",
            is_improved="coalesce(min(arrives) < min(reached_at), min(reached_at) IS NULL)",
        )
    )


def _shortcut_edges(edges: DataFrame, reached: DataFrame) -> StagedOutput:
    """Halve chain lengths by pointer jumping, without changing the result or increasing the edge count.

    Edges that cannot improve their target's arrival time are dropped. If an edge is not yet traversable and its
    source has only one remaining incoming edge, it is rerouted to start where that incoming edge starts.
    """
    joined_edges = join_dimension(
        edges,
        reached.selectExpr("node AS target", "reached_at"),
        "target",
        profile=edges,
    )
    improving_edges = joined_edges.filter(
        "reached_at IS NULL OR arrives < reached_at"
    ).select("source", "target", "departs", "arrives")
    with materialize(improving_edges.distinct()) as staged:
        active_edges = staged.read()
        incoming_edges = active_edges.selectExpr(
            "target AS node", "struct(source, departs, arrives) AS feeder"
        )
        sources = (
            union_all([incoming_edges, reached.select("node", "reached_at")])
            .groupBy(*named_columns(source="node"))
            .agg(
                *named_columns(
                    reached_at="min(reached_at)",
                    feeders="count(feeder)",
                    feeder="min(feeder)",
                )
            )
        )
        keep_source = "coalesce(departs > reached_at, false) OR feeders > 1"
        retained_edges = join_dimension(
            active_edges, sources, "source", "inner", profile=active_edges
        ).filter(f"{keep_source} OR departs > feeder.arrives")
        start_columns = named_columns(
            source=f"if({keep_source}, source, feeder.source)",
            departs=f"if({keep_source}, departs, feeder.departs)",
        )
        return materialize(retained_edges.select(*start_columns, "target", "arrives"))
