"""Resolve parent-child hierarchies of any depth using pointer doubling.

After k iterations every node points to the ancestor 2^k levels above it, so a hierarchy of depth d takes about log2(d)
iterations over one row per node. The transitive closure is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.functions.sql import named_columns
from bankstrata.operators.joins import join_dimension
from bankstrata.storage.drafts import StagedOutput, materialize


def resolve_hierarchy(nodes: DataFrame) -> DataFrame:
    """Resolve a hierarchy given as one row per `node` with its `parent`. Return, for each node:

    * `top` and `depth`: the topmost node of its chain and the distance to it; null if the chain reaches a cycle.
    * `is_rooted`: whether the top node's parent is null rather than a dangling reference; null for a cycle.
    * `children` and `descendants`: the number of direct children and of all descendants, excluding the node itself.
    """
    with materialize(nodes) as staged_nodes:
        state = materialize(
            _init_pointers(staged_nodes.read()),
            unresolved="count(jump)",
            targets="count(*)",
        )
    while state.metrics["unresolved"]:
        with state as previous_state:
            state = _double_pointers(previous_state.read())
        # The set of pointer targets shrinks with each iteration until only nodes on cycles remain.
        if (
            state.metrics["targets"] == previous_state.metrics["targets"]
            and not state.metrics["relabelled"]
        ):
            return _with_cycle_counts(state.read())
    return state.read().selectExpr(
        "node", "top", "depth", "is_rooted", "children", "below - 1 AS descendants"
    )


def _init_pointers(nodes: DataFrame) -> DataFrame:
    child_counts_df = (
        nodes.filter("parent <> node")
        .groupBy(*named_columns(node="parent"))
        .agg(*named_columns(children="count(*)"))
    )
    pointers_df = join_dimension(
        nodes,
        nodes.selectExpr("node AS parent", "node AS jump"),
        "parent",
        profile=nodes,
    )
    return pointers_df.join(child_counts_df, "node", "left").select(
        "node",
        "jump",
        *named_columns(
            top="if(jump IS NULL, node, NULL)",
            is_rooted="if(jump IS NULL, parent IS NULL, NULL)",
            depth="if(jump IS NULL, 0L, 1L)",
            children="coalesce(children, 0)",
            below="1L",
            lowest="node",
        ),
    )


def _double_pointers(state: DataFrame) -> StagedOutput:
    """Run one pointer-doubling iteration.

    `jump` becomes null once the top of the chain is resolved. `below` counts the nodes less than one jump distance
    below. `lowest` is the smallest node less than one jump distance above, and converges to an id for each cycle.
    """
    ancestors_df = state.selectExpr(
        "node", "struct(jump, top, is_rooted, depth, lowest)"
    ).toDF("jump", "ahead")
    descendant_counts_df = (
        state.filter("jump IS NOT NULL")
        .groupBy(*named_columns(node="jump"))
        .agg(*named_columns(landed="sum(below)"))
    )
    joined_df = join_dimension(state, ancestors_df, "jump", profile=state).join(
        descendant_counts_df, "node", "left"
    )
    next_state_df = joined_df.select(
        "node",
        "children",
        *named_columns(
            jump="ahead.jump",
            top="coalesce(top, ahead.top)",
            is_rooted="coalesce(is_rooted, ahead.is_rooted)",
            depth="depth + coalesce(ahead.depth, 0)",
            below="below + coalesce(landed, 0)",
            lowest="least(lowest, ahead.lowest)",
            cycle="ahead.lowest",
            is_target="landed IS NOT NULL",
            is_relabelled="landed IS NOT NULL AND ahead.lowest < lowest",
        ),
    )
    return materialize(
        next_state_df,
        unresolved="count(jump)",
        targets="count_if(is_target)",
        relabelled="count_if(is_relabelled)",
    )


def _with_cycle_counts(state: DataFrame) -> DataFrame:
    """Finalise descendant counts, treating every node that reaches a cycle as a descendant of each node on it."""
    cycle_counts_df = (
        state.filter("jump IS NOT NULL")
        .groupBy(*named_columns(own_cycle="cycle"))
        .agg(*named_columns(members="count(*)"))
    )
    labelled_df = state.selectExpr("*", "if(is_target, cycle, NULL) AS own_cycle")
    return join_dimension(
        labelled_df, cycle_counts_df, "own_cycle", profile=labelled_df
    ).selectExpr(
        "node",
        "top",
        "if(jump IS NULL, depth, NULL) AS depth",
        "is_rooted",
        "children",
        "coalesce(members, below) - 1 AS descendants",
    )
