from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import ranges
from shelfmark.session import open_session
from shelfmark.sources.inputs import create_small_dataframe
from tests.awkward import EdgeCaseCatalogue, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = open_session(
        "tests",
        {
            # Allow two attempts per task so that tests can inject a failure into the first.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-UTC zone to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # viewfs://cluster/shared resolves only through the Hadoop FileSystem API.
            "spark.hadoop.fs.viewfs.mounttable.cluster.link./shared": tmp_path_factory.mktemp(
                "mounted"
            ).as_uri(),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Builds a DataFrame: frame("k int, v string", (1, "a"), (2, None))."""
    return lambda ddl, *rows: create_small_dataframe(spark, rows, ddl)


@pytest.fixture
def tiny_ranges(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the row limit per range so that a few hundred rows produce as many ranges as a large table."""
    monkeypatch.setattr(ranges, "MAX_ROWS_PER_RANGE", 20)


@pytest.fixture(scope="session")
def like_a_cluster(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Return the path to a realistic catalogue of about 2,000 assets."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseCatalogue(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data(request: pytest.FixtureRequest) -> str:
    """Return the input directory from the fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return a nonexistent output path containing spaces and a percent sign to catch URL-encoding bugs."""
    return str(tmp_path / "new folder" / "100% output")
