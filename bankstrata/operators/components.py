"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the lowest hash. The graph shrinks by a constant factor in
expectation regardless of topology, so even a long chain takes O(log n) iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.functions.sql import named_columns
from bankstrata.operators.frames import explode_variants
from bankstrata.operators.joins import join_dimension
from bankstrata.storage.drafts import StagedOutput, materialize


def build_star_edges(tokens: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) connecting all `node`s that share a `token`, as a star per token rather than all pairs."""
    hubs_df = (
        tokens.groupBy("token")
        .agg(*named_columns(b="min(node)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges_df = join_dimension(
        tokens, hubs_df.drop("holders"), "token", "inner", profile=tokens
    )
    return edges_df.filter("node <> b").selectExpr("node AS a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another by an edge (`a`, `b`), with its component's `smallest` node and `size`."""
    graph = materialize(edges.filter("a <> b"), edges="count(*)")
    contractions: list[StagedOutput] = []
    while graph.metrics["edges"] or not contractions:
        with graph as current:
            contractions.append(
                materialize(
                    _choose_merge_targets(current.read(), seed=len(contractions))
                )
            )
            graph = materialize(
                _contract_edges(current.read(), contractions[-1].read()),
                edges="count(*)",
            )
    graph.discard()

    labels = contractions.pop()
    while contractions:
        with contractions.pop() as earlier_labels, labels as later_labels:
            labels = materialize(
                _compose_labels(earlier_labels.read(), later_labels.read())
            )

    members_df = labels.read()
    components_df = members_df.groupBy("label").agg(
        *named_columns(smallest="min(node)", size="count(*)")
    )
    return join_dimension(
        members_df, components_df, "label", "inner", profile=members_df
    ).drop("label")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_rank_struct(node: str) -> str:
        return f"named_struct('rank', xxhash64({seed}, {node}), 'node', {node})"

    endpoints_df = explode_variants(
        edges,
        [f"least({build_rank_struct('a')}, {build_rank_struct('b')}) AS lower"],
        [{"node": "a"}, {"node": "b"}],
    )
    return endpoints_df.groupBy("node").agg(*named_columns(label="min(lower).node"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled_df = edges
    for endpoint in ("a", "b"):
        relabelled_df = join_dimension(
            relabelled_df,
            labels.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            profile=edges,
        )
    non_loop_edges_df = relabelled_df.filter("new_a <> new_b")
    return non_loop_edges_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _compose_labels(earlier_labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    joined_df = join_dimension(
        earlier_labels,
        later_labels.toDF("label", "final"),
        "label",
        profile=earlier_labels,
    )
    return joined_df.selectExpr("node", "coalesce(final, label) AS label")
