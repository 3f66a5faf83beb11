"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

CONCURRENT_JOBS = 6

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark rebuilds the plan description at every stage; the verbose format costs more than a small load itself.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One warehouse run generates more classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A load writes at most five output partitions; one open writer for each avoids sorting rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Every sort and aggregate in a task first zeroes a memory page (up to 64 MB by default), regardless of row count.
    "spark.buffer.pageSize": "2m",
    # No jars or classes are added to the session. With isolation, executors would still query it for every class
    # lookup while compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("bankstrata").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where files outlive any executor.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bankstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession):
        super().__init__(CONCURRENT_JOBS)
        self._spark = spark

    def submit(self, func: Callable[..., R], /, *args, **kwargs) -> Future[R]:
        return super().submit(
            inheritable_thread_target(self._spark)(func), *args, **kwargs
        )


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with JobPool(spark) as pool:
        return list(pool.map(func, items))
