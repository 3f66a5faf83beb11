"""An exact Jaccard self-join on word shingles, by partitioning their universe (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hashes shingles into its own number of segments. An inverted index
stores each segment's subset and its single-shingle deletions. Probing a segment takes one *step* to find exact matches,
and a second to find sets that differ by one shingle. A set missed by n steps differs by at least n shingles, so taking
one more step than the maximum allowed difference finds every similar set. Each set selects the steps with the shortest
posting lists, and candidate pairs are verified against their actual words.

Candidate pairs are never shuffled. Identical sets are deduplicated before the join. The index is split into
bounded-size shards that co-locate similar sets. A probe is routed only to shards containing one of its posting lists,
and returns one row per shard.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import named_columns
from bankstrata.llm.corpus import (
    limit_arrow_batches,
    read_table,
    checkpoint_and_release_shuffle,
)
from bankstrata.llm.jaccard_tasks import (
    LINKS_SCHEMA,
    PROFILE_SCHEMA,
    SEGMENTS_SCHEMA,
    compute_shingle_profiles,
    build_segment_rows,
    verify_candidate_pairs,
)
from bankstrata.llm.rows import pack_row, unpack_row
from bankstrata.llm.shingles import SizeBands
from bankstrata.operators.components import connected_components
from bankstrata.operators.frames import explode_variants, union_all
from bankstrata.operators.joins import join_dimension
from bankstrata.storage.drafts import StagedOutput

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

SHARD_SHINGLES = 250_000
MIN_SHARDS = 16
# A shard whose probes total more shingles than this is replicated into several lanes, each a separate task.
LANE_SHINGLES = 500_000
# Maximum number of shard ids collected into one row for a posting list.
SHARDS_PER_REGION = 1024


def cluster_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id`, `n_links`, `is_first` and `text_hash`.
    Two documents are linked if their sets of `width`-word shingles are at least `percent` percent similar.
    `component_id` is the smallest id in the connected component, and `is_first` flags the one row it comes from.

    A text with fewer than `width` words is a single shingle. Null texts and texts without words have no links. Texts
    are never truncated. Duplicate rows count as separate, linked documents, and null ids sort last. Columns other than
    `doc_id` and `text` are ignored. Empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is from 1 to 100 percent."
        )
    limit_arrow_batches(docs.sparkSession)
    bands = SizeBands(percent)
    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    profiles = texts.mapInArrow(
        lambda batches: compute_shingle_profiles(batches, width, bands), PROFILE_SCHEMA
    )
    with checkpoint_and_release_shuffle(
        profiles.selectExpr("*", "monotonically_increasing_id() AS number")
    ) as staged_profiles:
        flagged_docs = checkpoint_and_release_shuffle(
            _flag_candidates(staged_profiles.read())
        ).read()

    # Deduplicate identical shingle sets, using the first row of each as its representative `node`.
    first_row_expr = (
        "min(struct(doc_id IS NULL AS is_anonymous, doc_id, text_hash, number))"
    )
    dedup_aggs = named_columns(
        first=first_row_expr,
        copies="count(*)",
        size="max(size)",
        contends="bool_or(contends)",
    )
    with checkpoint_and_release_shuffle(
        flagged_docs.filter("size > 0")
        .groupBy("digest")
        .agg(*dedup_aggs)
        .selectExpr("*", "first.number AS node")
    ) as distinct_sets:
        with checkpoint_and_release_shuffle(
            _join_texts(distinct_sets.read().filter("contends"), texts),
            shingles="coalesce(sum(size), 0)",
        ) as candidates:
            n_shards = max(MIN_SHARDS, candidates.metrics["shingles"] // SHARD_SHINGLES)
            with _plan_shard_assignments(
                candidates.read(), width, bands, n_shards
            ) as assignments:
                lanes = (
                    assignments.read()
                    .join(candidates.read(), "node")
                    .groupBy("shard", "lane")
                )
                links = checkpoint_and_release_shuffle(
                    lanes.applyInArrow(
                        lambda lane: verify_candidate_pairs(lane, width, bands),
                        LINKS_SCHEMA,
                    )
                )
        with links:
            clusters = checkpoint_and_release_shuffle(
                _resolve_components(distinct_sets.read(), links.read())
            ).read()

    output_cols = named_columns(
        n_shingles="size",
        component_id="if(size = 0, doc_id, first.doc_id)",
        n_links="coalesce(n_links, 0)",
        is_first="size = 0 OR number = first.number",
    )
    return join_dimension(
        flagged_docs, clusters, "digest", profile=flagged_docs
    ).select("doc_id", *output_cols, "text_hash")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the first row of each cluster from `cluster_near_duplicates`, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    representatives = cluster_near_duplicates(docs, width, percent).filter("is_first")
    packed_docs = pack_row(
        docs,
        identity="struct(CAST(doc_id AS bigint) AS doc_id, xxhash64(text) AS text_hash)",
    )
    representative_keys = representatives.selectExpr(
        "struct(doc_id, text_hash) AS identity"
    )
    return unpack_row(
        packed_docs.dropDuplicates(["identity"]).join(
            representative_keys, "identity", "left_semi"
        )
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 90% Jaccard threshold on three-word shingles."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def _flag_candidates(profiles: DataFrame) -> DataFrame:
    """Replace `cuts` with the candidate flag `contends`, false if the set has enough zero-cost steps in every band.

    A subset unique to one row proves that it differs from every other row in that segment. Most sets have more unique
    segments than the maximum allowed difference, so they can skip both indexing and probing.
    """
    cuts = profiles.selectExpr("number", "posexplode(cuts) AS (place, cut)")
    unique_segments = (
        cuts.selectExpr(
            "explode(cut.signatures) AS signature", "2 * number + place AS holder"
        )
        .groupBy("signature")
        .agg(*named_columns(holder="min(holder)", holders="count(*)"))
        .filter("holders = 1")
        .selectExpr("holder", "-1L AS slack")
    )
    slack_terms = union_all(
        [cuts.selectExpr("2 * number + place AS holder", "cut.slack"), unique_segments]
    )
    candidates = (
        slack_terms.groupBy("holder")
        .agg(*named_columns(slack="sum(slack)"))
        .filter("slack >= 0")
    )
    candidate_flags = candidates.selectExpr(
        "holder DIV 2 AS number", "true AS contends"
    ).distinct()
    return (
        profiles.drop("cuts")
        .join(candidate_flags, "number", "left")
        .fillna({"contends": False})
    )


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    keyed_candidates = candidates.selectExpr(
        "node", "size", "copies", "struct(first.doc_id, first.text_hash) AS identity"
    )
    joined = texts.selectExpr("struct(doc_id, text_hash) AS identity", "text").join(
        keyed_candidates, "identity"
    )
    return joined.dropDuplicates(["identity"]).drop("identity")


def _plan_shard_assignments(
    candidates: DataFrame, width: int, bands: SizeBands, n_shards: int
) -> StagedOutput:
    """Stage the `shard` and `lane` assignments of each `node`, as an index member or as a probe with its `lists`."""
    segments = (
        candidates.mapInArrow(
            lambda batches: build_segment_rows(batches, width, bands), SEGMENTS_SCHEMA
        )
        .selectExpr("*", "2 * size(segments) - slack - 1 AS spare_steps")
        .selectExpr(
            "node",
            "band",
            "is_indexed",
            "spare_steps",
            "posexplode(segments) AS (segment, part)",
        )
    )
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(checkpoint_and_release_shuffle(df)).read()

        subsets = checkpoint(
            segments.selectExpr(
                "* EXCEPT (part)",
                "part.signature",
                "size(part.deletions) > 0 AS filled",
            )
        )
        # A deletion signature is only needed if it matches some set's subset signature.
        all_deletions = segments.selectExpr(
            "* EXCEPT (part)", "explode(part.deletions) AS signature"
        )
        deletions = checkpoint(
            all_deletions.join(
                subsets.select("signature").distinct(), "signature", "left_semi"
            )
        )

        postings = union_all(
            [
                subsets.filter("is_indexed").selectExpr("node", "signature AS list"),
                deletions.filter("is_indexed").selectExpr("node", "~signature AS list"),
            ]
        )
        costs = checkpoint(_compute_segment_costs(subsets, deletions, postings))
        members = checkpoint(_assign_index_shards(candidates, costs, n_shards))
        routes = _route_probes(
            _select_cheapest_posting_lists(costs), postings.join(members, "node")
        )
        probes = checkpoint(
            routes.join(candidates, "node").selectExpr(
                "node", "size", "lists", "explode(shards) AS shard"
            )
        )

        lane_counts = probes.groupBy("shard").agg(
            *named_columns(lanes=f"ceil(sum(size) / {LANE_SHINGLES})")
        )
        probes_with_lanes = join_dimension(
            probes, lane_counts, "shard", "inner", profile=probes
        )
        assignments = [
            probes_with_lanes.selectExpr(
                "node", "shard", "pmod(xxhash64(node), lanes) AS lane", "lists"
            ),
            members.join(lane_counts, "shard").selectExpr(
                "node", "shard", "explode(sequence(0, lanes - 1)) AS lane"
            ),
        ]
        return checkpoint_and_release_shuffle(union_all(assignments))


def _compute_segment_costs(
    subsets: DataFrame, deletions: DataFrame, postings: DataFrame
) -> DataFrame:
    """For each segment with matches, return each step's posting lists and entry count, excluding self-matches."""
    segment_keys = ["node", "band", "spare_steps", "segment"]
    steps = [
        {"step": "1", "list": "signature", "own_entries": "int(is_indexed)"},
        {"step": "2", "list": "~signature", "own_entries": "0"},
    ]
    lookups = union_all(
        [
            explode_variants(subsets, [*segment_keys, "filled"], steps),
            deletions.selectExpr(
                *segment_keys, "2 AS step", "signature AS list", "0 AS own_entries"
            ),
        ]
    )
    list_lengths = postings.groupBy("list").agg(*named_columns(length="count(*)"))
    aggs = {"kin": "max(if(step = 1 AND filled, struct(length, list), NULL))"}
    for step in (1, 2):
        aggs[f"cost_{step}"] = f"sum(if(step = {step}, length - own_entries, 0))"
        aggs[f"lists_{step}"] = f"collect_list(if(step = {step}, list, NULL))"
    matched_lookups = join_dimension(
        lookups, list_lengths, "list", "inner", profile=lookups
    ).filter("length > own_entries")
    return (
        matched_lookups.repartition("node")
        .groupBy(*segment_keys)
        .agg(*named_columns(**aggs))
    )


def _select_cheapest_posting_lists(costs: DataFrame) -> DataFrame:
    """Return the posting lists each `node` probes, skipping its `spare_steps` most expensive steps per band."""
    # Step 2 depends on step 1. When step 2 is cheaper, both are ranked at their mean cost.
    mean_cost_expr = "(cost_1 + cost_2) / 2"
    steps = [
        {"step": "1", "price": f"least(cost_1, {mean_cost_expr})", "lists": "lists_1"},
        {
            "step": "2",
            "price": f"greatest(cost_2, {mean_cost_expr})",
            "lists": "lists_2",
        },
    ]
    cost_rank_expr = "row_number() OVER (PARTITION BY node, band ORDER BY price DESC, segment, step DESC) AS dearness"
    ranked = explode_variants(
        costs, ["node", "band", "spare_steps", "segment"], steps
    ).selectExpr("*", cost_rank_expr)
    return ranked.filter("dearness > spare_steps").selectExpr(
        "node", "explode(lists) AS list"
    )


def _assign_index_shards(
    candidates: DataFrame, costs: DataFrame, n_shards: int
) -> DataFrame:
    """Shard sets by their longest posting list, salting lists that are too large for one shard."""
    longest_lists = costs.groupBy("node").agg(*named_columns(kin="max(kin)"))
    salt_expr = f"pmod(xxhash64(node), ceil(kin.length * size / {SHARD_SHINGLES}))"
    shard_expr = (
        f"pmod(xxhash64(coalesce(kin.list, node), {salt_expr}), {n_shards}) AS shard"
    )
    return (
        candidates.select("node", "size")
        .join(longest_lists, "node", "left")
        .selectExpr("node", shard_expr)
    )


def _route_probes(probe_lists: DataFrame, postings: DataFrame) -> DataFrame:
    """For each `node` and region, return the `shards` containing entries of the posting `lists` it probes."""
    by_region = postings.groupBy(
        "list", *named_columns(region=f"shard DIV {SHARDS_PER_REGION}")
    )
    matched_lists = probe_lists.join(
        by_region.agg(*named_columns(shards="collect_set(shard)")), "list"
    )
    aggs = named_columns(
        lists="collect_set(list)",
        shards="array_distinct(flatten(collect_list(shards)))",
    )
    return matched_lists.groupBy("node", "region").agg(*aggs)


def _resolve_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """For each `digest`, return the `first` row of its connected component and the link count per document."""
    components = connected_components(
        links.selectExpr("node AS a", "leader AS b")
    ).select("node", "smallest")
    link_counts = links.groupBy("node").agg(*named_columns(n_links="sum(n_links)"))
    component_cols = named_columns(
        component="coalesce(smallest, node)",
        n_links="copies - 1 + coalesce(n_links, 0)",
    )
    labeled_sets = (
        distinct_sets.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .select("digest", "first", *component_cols)
    )
    labeled_sets = checkpoint_and_release_shuffle(labeled_sets).read()
    representatives = labeled_sets.groupBy("component").agg(
        *named_columns(first="min(first)")
    )
    return join_dimension(
        labeled_sets.drop("first"),
        representatives,
        "component",
        "inner",
        profile=labeled_sets,
    ).drop("component")
