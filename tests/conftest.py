from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pollhouse.session import CHECKPOINT_SETTING, build_session
from pollhouse.sinks.warehouse import Warehouse
from tests import odd_data
from tests.support import INPUT_TABLES, Dataset, append_to_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session with a DST time zone and ASCII as the JVM's default encoding. Results must not depend on either."""
    spark_conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def sample_tables() -> Dataset:
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def odd_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    """Edge-case tables, each split across three files so that only a shuffle co-locates duplicate and adjacent rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    tables = odd_data.generate_tables(seed=1)
    for part in range(3):
        append_to_tables(
            data_dir, **{name: rows[part::3] for name, rows in tables.items()}
        )
    return Dataset(str(data_dir))


@pytest.fixture(scope="session")
def empty_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    return Dataset(
        append_to_tables(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
        )
    )


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def dataset(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)
