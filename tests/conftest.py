from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gelsieve.models.fitted import ScreeningModel
from gelsieve.models.learners import FOREST_CLASSIFIER, FOREST_REGRESSOR
from gelsieve.models.training import fit_screen
from gelsieve.queries.folder import DataFolder
from gelsieve.session import build_session
from gelsieve.settings import QUICK
from gelsieve.sources.scratch import staged
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small(spark, small_data) -> DataFolder:
    return DataFolder(spark, small_data)


@pytest.fixture(scope="session")
def libraries(small):
    return {material: staged(df, "library") for material, df in small.libraries.items()}


@pytest.fixture(scope="session")
def small_table(small):
    return staged(small.experiment_table, "ml-table")


@pytest.fixture(scope="session")
def screen(small_table) -> ScreeningModel:
    """Fit random forests with the quick settings, targeting two of the twelve properties."""
    return fit_screen(
        small_table, FOREST_CLASSIFIER, FOREST_REGRESSOR, QUICK, ["vth", "toughness"]
    )


@pytest.fixture(scope="session")
def saved_models(spark, screen, tmp_path_factory) -> tuple[str, str]:
    return screen.save(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small shuffles span several partitions, as they would on a large input."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def query_options() -> dict:
    """Return extra keyword arguments for a module's queries."""
    return {}


@pytest.fixture(scope="module")
def query_results(request, spark, query_options) -> Iterator[dict[tuple, Future]]:
    """Concurrently run each distinct (``query``, ``data``) pair from a module's selected tests."""

    def run_query(query, data_dir):
        return query(spark, data_dir, **query_options).toArrow()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (
        item.callspec.params for item in module_items if "result" in item.fixturenames
    )
    unique_cases = dict.fromkeys((case["query"], case["data"]) for case in cases)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (q, data): pool.submit(run_query, q, request.getfixturevalue(data))
        for q, data in unique_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query_results, query, data):
    """Return the result of the test's ``query`` on the dataset named by ``data`` as an Arrow table."""
    return query_results[query, data].result()


@pytest.fixture
def data_dir(request, data) -> str:
    return request.getfixturevalue(data)
