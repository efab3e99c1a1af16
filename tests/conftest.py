from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from fareweather.session import build_session
from fareweather.sources.warehouse import Warehouse
from tests.builders import write_inputs
from tests.odd_rows import EDGE_CASE_INPUTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session whose time zone has a half-hour offset and DST, neither of which may affect results."""
    session = build_session(
        master="local[4]",
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city() -> str:
    """Path to a dataset with two years of a city's trips and weather (about 45,000 trips)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **EDGE_CASE_INPUTS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(tmp_path) -> Callable[..., str]:
    """A factory that writes the given rows to a new data directory and returns its path."""
    counter = itertools.count()
    return lambda **rows: write_inputs(tmp_path / f"data{next(counter)}", **rows)


@pytest.fixture
def collected_files(spark, monkeypatch) -> list[str]:
    """The input files of every DataFrame that has been collected in the test so far."""
    dataframe_cls, files = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return files


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    return Warehouse(spark, output)
