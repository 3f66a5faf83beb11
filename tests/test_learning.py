"""Evaluate classifiers on holdout data and clustering against a k-means baseline with random restarts."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from bankstrata.learning.behaviour import NUM_CLUSTERS, account_clusters
from bankstrata.learning.classifier import Classifier
from bankstrata.learning.loan_defaults import default_scores
from bankstrata.learning.review_flags import SCORING_START_DATE, flag_scores
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.sources.archive import Archive
from bankstrata.statements import build_statement
from tests.flawless import bank
from tests.support import records, run_sql, to_sorted_tuples, write_archive


def area_under_curve(scores_df) -> float:
    scores_pdf = pd.DataFrame(
        to_sorted_tuples(scores_df), columns=["id", "score", "label"]
    )
    assert scores_pdf.id.is_unique and scores_pdf.score.between(0, 1).all()
    scores_pdf = scores_pdf.dropna()
    is_positive = scores_pdf.label.astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        scores_pdf.score.rank()[is_positive].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize("archive", ["sample_dir", "damaged_dir"])
def test_flag_scores_meet_holdout_auc_threshold(spark, request, archive):
    assert (
        area_under_curve(flag_scores(spark, request.getfixturevalue(archive))) >= 0.75
    )


def test_default_scores_meet_holdout_auc_threshold(spark, data_dir):
    assert area_under_curve(default_scores(spark, str(data_dir / "sf0.1"))) >= 0.70


def test_saved_model_reproduces_scores_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = pq.read_table(f"{sample_dir}/cbs_transactions.parquet").to_pylist()
    for row in rows:
        if (row["transaction_date"] or date.min) >= SCORING_START_DATE:
            row["is_flagged"] = not row["is_flagged"]
    flipped_label_scores = dict(
        to_sorted_tuples(
            flag_scores(spark, write_archive(tmp_path, cbs_transactions=rows)).drop(
                "is_flagged"
            )
        )
    )

    flag_scores(spark, sample_dir, model_folder=f"{tmp_path}/model")
    holdout_df = (
        Archive(spark, sample_dir)
        .latest(TRANSACTIONS)
        .where(f"transaction_date >= '{SCORING_START_DATE}'")
    )
    rescored_df = Classifier.load(spark, f"{tmp_path}/model").score(holdout_df, "score")
    assert dict(
        to_sorted_tuples(rescored_df, "transaction_id", "score")
    ) == pytest.approx(flipped_label_scores, abs=1e-9)


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.0), ([False, None], 0.0), ([True, True], 1.0)]
)
def test_score_falls_back_to_base_rate_without_both_classes(
    spark, tmp_path, labels, rate
):
    training_rows = [
        {"transaction_id": f"TXN{i}", "is_flagged": label}
        for i, label in enumerate(labels)
    ]
    holdout_row = {"transaction_id": "later", "transaction_date": SCORING_START_DATE}
    undated_row = {
        "transaction_id": "undated",
        "transaction_date": None,
        "is_flagged": True,
    }
    archive_dir = write_archive(
        tmp_path, **bank(cbs_transactions=[*training_rows, holdout_row, undated_row])
    )
    assert to_sorted_tuples(flag_scores(spark, archive_dir)) == [("later", rate, None)]


def test_scores_loans_with_missing_or_out_of_range_features(spark, tmp_path):
    loans = [
        {"loan_id": "LN1", "loan_status": "Closed", "application_date": "2023-01-01"},
        {
            "loan_id": "LN2",
            "loan_status": "Defaulted",
            "application_date": "2023-01-01",
        },
        {
            "loan_id": "LN3",
            "loan_status": "In Arrears",
            "application_date": "2025-01-01",
            "term_months": -1,
        },
        {
            "loan_id": "LN4",
            "loan_status": "Closed",
            "application_date": "2025-01-01",
            "customer_id": "CUST1",
        },
        {"loan_id": "LN5", "loan_status": "Pending", "application_date": "2025-01-01"},
    ]
    customers = [{"customer_id": "CUST1", "annual_income": 0, "credit_score": 9999999}]
    scores_df = default_scores(
        spark,
        write_archive(tmp_path, los_loan_applications=loans, crm_customers=customers),
    )
    assert to_sorted_tuples(scores_df) == [
        ("LN3", pytest.approx(0.5), True),
        ("LN4", pytest.approx(0.5), False),
    ]


def build_account_features(archive_dir: str) -> pd.DataFrame:
    completed_sql = f"{build_statement('latest_transactions')} WHERE status = 'Completed' AND account_id IS NOT NULL"
    transactions_pdf = pd.DataFrame(run_sql(archive_dir, completed_sql))
    feature_indices = {
        "Purchase": 0,
        "Payment": 1,
        "Deposit": 2,
        "Withdrawal": 3,
        "Transfer": 4,
        "Wire Transfer": 4,
    }
    return pd.crosstab(
        transactions_pdf.account_id,
        transactions_pdf.transaction_type.map(feature_indices).fillna(5),
        normalize="index",
    )


def find_min_clustering_cost(points: np.ndarray, num_restarts: int = 100) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(num_restarts):
        centroids = rng.choice(
            unique_points, min(NUM_CLUSTERS, len(unique_points)), replace=False
        )
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clustering_converges_with_cost_near_baseline(spark, data_dir, tmp_path, scale):
    archive_dir = str(data_dir / scale)
    features_pdf = build_account_features(archive_dir)
    result_pdf = pd.DataFrame(
        records(account_clusters(spark, archive_dir, f"{tmp_path}/centres"))
    ).set_index("account_id")
    assert sorted(result_pdf.index) == sorted(features_pdf.index) and set(
        result_pdf.cluster_id
    ) <= set(range(NUM_CLUSTERS))

    result_pdf = result_pdf.loc[features_pdf.index]
    centroids_pdf = features_pdf.groupby(result_pdf.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        features_pdf.values - centroids_pdf.loc[result_pdf.cluster_id].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        features_pdf.values[:, None] - centroids_pdf.values, axis=2
    ).min(axis=1)
    assert result_pdf.centre_distance.values == pytest.approx(assigned_distances)
    assert (nearest_distances < assigned_distances - 1e-12).mean() <= 0.02
    assert (assigned_distances**2).sum() <= 1.25 * find_min_clustering_cost(
        features_pdf.values
    )
    assert spark.read.parquet(f"{tmp_path}/centres").count() == len(centroids_pdf)


@pytest.mark.parametrize("types", [[], ["Fee"], ["Fee", None, "Purchase", "Purchase"]])
def test_handles_fewer_distinct_feature_vectors_than_clusters(spark, tmp_path, types):
    transactions = [
        {
            "transaction_id": f"TXN{i}",
            "account_id": f"ACC{i}",
            "transaction_type": transaction_type,
        }
        for i, transaction_type in enumerate(types)
    ]
    clusters_df = account_clusters(
        spark, write_archive(tmp_path, **bank(cbs_transactions=transactions))
    )
    assert to_sorted_tuples(clusters_df, "transaction_count", "centre_distance") == [
        (1, 0.0)
    ] * len(types)
