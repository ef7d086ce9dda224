"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from keelmoss.plans.fleet import Fleet
from keelmoss.session import build_session
from keelmoss.sources.inputs import InputTables
from keelmoss.sources.models import ModelStore
from keelmoss.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_inputs
from tests.builders import write_input


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that has a large UTC offset and splits even small datasets into eight partitions."""
    overrides = {
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample input tables, which cover a few hundred vessels."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def sample_fleet(spark: SparkSession, sample_dir: str) -> Fleet:
    return Fleet.at(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small input tables with many ties, nulls and boundary values, and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_inputs(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_fleet(spark: SparkSession, awkward_dir: str) -> Fleet:
    return Fleet.at(spark, awkward_dir)


@pytest.fixture(params=["awkward_fleet", "sample_fleet"])
def any_fleet(request: pytest.FixtureRequest) -> Fleet:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def store(warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse, "model")


@pytest.fixture
def deliver(spark: SparkSession, tmp_path) -> Callable[..., DataFrame]:
    """Provide a function that writes events to a landing directory and returns a streaming DataFrame over it."""

    def write_events(rows, inbox="inbox"):
        events_dir = tmp_path / inbox / "vessel_events.parquet"
        write_input(
            events_dir / f"{len(list(events_dir.glob('*')))}.parquet",
            "vessel_events",
            rows,
        )
        return InputTables(spark, str(events_dir.parent)).stream("vessel_events")

    return write_events
