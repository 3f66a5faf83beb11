"""Segment accounts by their distribution of transaction types."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, broadcast, lit

from bankstrata.functions.sql import first_matching_label, named_columns, is_in
from bankstrata.model.codes import TRANSFER_TYPES
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.session import new_scratch_path, run_concurrently
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import materialize

NUM_CLUSTERS = 4
# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
NUM_INITIALISATIONS = 4
MAX_ITERATIONS = 100

_TRANSACTION_CATEGORIES = {
    "purchases": ("Purchase",),
    "payments": ("Payment",),
    "deposits": ("Deposit",),
    "withdrawals": ("Withdrawal",),
    "transfers": TRANSFER_TYPES,
}
SHARE_COLUMNS = (*_TRANSACTION_CATEGORIES, "others")

# Adds a `cluster_id` column to a DataFrame that contains the `SHARE_COLUMNS`.
ClusterAssigner = Callable[[DataFrame], DataFrame]


def compute_type_shares(transactions_df: DataFrame) -> DataFrame:
    """Return each account's completed transaction count and the share of those transactions in each category."""
    category_expr = first_matching_label(
        {
            name: is_in("transaction_type", types)
            for name, types in _TRANSACTION_CATEGORIES.items()
        },
        "others",
    )
    share_exprs = {
        name: f"count_if(kind = '{name}') / count(*)" for name in SHARE_COLUMNS
    }
    return (
        transactions_df.filter("status = 'Completed' AND account_id IS NOT NULL")
        .selectExpr("account_id", f"{category_expr} AS kind")
        .groupBy("account_id")
        .agg(*named_columns(transaction_count="count(*)", **share_exprs))
    )


def account_clusters(
    spark: SparkSession, data_dir: str, centroids_dir: str | None = None
) -> DataFrame:
    """Return each account's cluster and distance from its centroid. The centroids are saved as Parquet."""
    accounts_df = materialize(
        compute_type_shares(Archive(spark, data_dir).latest(TRANSACTIONS))
    ).read()
    output_dir = centroids_dir or new_scratch_path(spark, "behaviour-centres")
    # Many accounts have identical shares, so train on distinct points weighted by account count.
    with materialize(
        accounts_df.groupBy(*SHARE_COLUMNS).agg(*named_columns(weight="count(*)")),
        size="count(*)",
    ) as points:
        assign_clusters = (
            _fit_k_means(points.read())
            if points.metrics["size"] > NUM_CLUSTERS
            else _assign_singleton_clusters(points.read())
        )
        centroid_exprs = {
            f"mean_{name}": f"sum({name} * weight) / sum(weight)"
            for name in SHARE_COLUMNS
        }
        centroids_df = (
            assign_clusters(points.read())
            .groupBy("cluster_id")
            .agg(*named_columns(**centroid_exprs))
        )
        centroids_df.write.parquet(output_dir)

    broadcast_centroids_df = broadcast(
        spark.read.schema(centroids_df.schema).parquet(output_dir)
    )
    distance_expr = f"sqrt({' + '.join(f'pow({name} - mean_{name}, 2)' for name in SHARE_COLUMNS)}) AS centre_distance"
    clustered_df = assign_clusters(accounts_df).join(
        broadcast_centroids_df, "cluster_id"
    )
    return clustered_df.selectExpr(
        "account_id", "transaction_count", "cluster_id", distance_expr
    )


def _fit_k_means(points_df: DataFrame) -> ClusterAssigner:
    def assemble_features(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=NUM_CLUSTERS,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            weightCol="weight",
            predictionCol="cluster_id",
        )
        return estimator.fit(assemble_features(points_df))

    best_model = min(
        run_concurrently(points_df.sparkSession, fit, range(NUM_INITIALISATIONS)),
        key=lambda model: model.summary.trainingCost,
    )
    return lambda df: best_model.transform(assemble_features(df))


def _assign_singleton_clusters(points_df: DataFrame) -> ClusterAssigner:
    """Return an assigner that gives each distinct point its own cluster, for at most `NUM_CLUSTERS` points."""
    centroids = lit(
        [list(point) for point in points_df.select(*SHARE_COLUMNS).collect()]
    ).cast("array<array<double>>")
    return lambda df: df.withColumn(
        "cluster_id", (array_position(centroids, array(*SHARE_COLUMNS)) - 1).cast("int")
    )
