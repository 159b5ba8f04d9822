import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casework.session import changed_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session configured to expose bugs, with an unusual time zone and very small partitions."""
    python_path = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, python_path))
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """A context manager that temporarily overrides the session config."""
    return partial(changed_settings, spark)


@pytest.fixture(scope="session")
def city_dir():
    """An input directory with one year of synthetic city data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """An input directory with a few hundred rows of ties, nulls, duplicates and malformed bodies."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """An input directory in which every table is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(tmp_path):
    """A factory that writes the given rows to an input directory, leaving other tables empty."""
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path / "input", rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
