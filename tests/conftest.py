from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bankstrata.model.sources import SOURCES
from bankstrata.session import build_session
from bankstrata.storage.table import Store
from tests.extremes import generate_edge_case_tables
from tests.flawless import bank
from tests.support import setting, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample with injected defects: nulls in every column, duplicate rows and a skewed key."""
    rng = random.Random(7)
    tables = {
        "cbs_csv_lines": pq.read_table(
            f"{sample_dir}/cbs_csv_lines.parquet"
        ).to_pylist()
    }
    for source in SOURCES:
        raw_rows = pq.read_table(f"{sample_dir}/{source.name}.parquet").to_pylist()
        records = list({row["record_no"]: row for row in raw_rows}.values())
        hot_key = records[0][source.key]
        for record in records:
            if rng.random() < 0.15:
                record[source.key] = hot_key
            record.update(
                {column: None for column in source.columns if rng.random() < 0.03}
            )
        tables[source.name] = records + rng.sample(records, len(records) // 20)
    return write_archive(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("extreme"), **generate_edge_case_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the valid baseline dataset with optional overrides."""
    return lambda job, **overrides: job(
        spark, write_archive(tmp_path, **bank(**overrides))
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to simulate production-sized tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield
