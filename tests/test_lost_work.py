"""Tests that results stay correct when shuffle output is lost mid-job, simulating executor failure."""

from __future__ import annotations

import random
import threading
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError

from bankstrata.jobs.gold_tables import dim_accounts
from bankstrata.jobs.key_map import transaction_keys
from bankstrata.jobs.quality_logs import accounts as account_scores
from bankstrata.statements import build_statement
from tests.support import assert_same_rows, records, run_sql, setting


@contextmanager
def losing_shuffle_output(spark):
    """Unregister the map output of each new shuffle once, shortly after it completes."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    stop_event = threading.Event()

    def inject_shuffle_loss(next_shuffle_id: int) -> None:
        pending_shuffle_ids, rng = [], random.Random(0)
        while not stop_event.wait(0.002):
            while tracker.containsShuffle(next_shuffle_id):
                pending_shuffle_ids.append(next_shuffle_id)
                next_shuffle_id += 1
            for shuffle_id in list(pending_shuffle_ids):
                missing_partitions = tracker.findMissingPartitions(shuffle_id)
                if (
                    missing_partitions.isDefined()
                    and missing_partitions.get().isEmpty()
                    and not stop_event.wait(rng.uniform(0, 0.06))
                ):
                    pending_shuffle_ids.remove(shuffle_id)
                    # Spark may have cleaned the shuffle up in the meantime.
                    with suppress(Py4JJavaError):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)

    fault_injector = threading.Thread(
        target=inject_shuffle_loss, args=[jvm_context.newShuffleId() + 1]
    )
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def count_retried_stages(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return sum(stage.currentAttemptId > 0 for stage in stages)


def test_rows_keys_and_counts_are_correct_after_stage_retries(
    spark, sample_dir, without_broadcast
):
    jobs = {
        "account_versions": dim_accounts,
        "dq_log_accounts": account_scores,
        "surrogate_key_map": transaction_keys,
    }
    spark.sparkContext.setJobGroup("sabotaged", "with lost shuffle output")
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ), losing_shuffle_output(spark):
        results = {name: records(job(spark, sample_dir)) for name, job in jobs.items()}
    assert count_retried_stages(spark, "sabotaged") > 0

    for name, rows in results.items():
        expected = run_sql(sample_dir, build_statement(name))
        assert_same_rows(rows, expected, list(expected[0]))
    keys = [row["account_key"] for row in results["account_versions"]]
    assert len(set(keys)) == len(keys)
