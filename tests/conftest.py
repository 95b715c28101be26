import os
from pathlib import Path

import pytest

from isobeat.plans.rebuild import warehouse_rebuild
from isobeat.session import build_session
from tests.support import ExpectedResults
from tests.toy_country import make_toy_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to realistic raw tables: 40,000 incidents, 40 feeds and 400 authorities."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample(sample_dir):
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def built(spark, sample_dir, tmp_path_factory):
    """Build a warehouse from the sample data and return the arguments to run a job against it."""
    output_dir = str(tmp_path_factory.mktemp("sample_warehouse"))
    warehouse_rebuild(spark, sample_dir, output_dir)
    return spark, sample_dir, output_dir


@pytest.fixture(scope="session")
def toy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("toy"), make_toy_tables())


@pytest.fixture(scope="session")
def toy(toy_dir):
    return ExpectedResults(toy_dir)
