"""Shared pytest fixtures."""

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from rotorwear.session import build_session
from tests.odd_fleet import generate_edge_case_tables
from tests.support import FORCE_SHUFFLE_CONF, get_sample_data_dir, write_tables

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "rotorwear tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    """Return the path to a dataset large enough to evaluate samples and models."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory) -> str:
    """Write a small dataset with missing data, duplicates, ties and boundary values, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("odd_fleet"), **generate_edge_case_tables()
    )


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Force shuffles so that a test's queries are planned as if its tables were large."""
    configure(FORCE_SHUFFLE_CONF)
