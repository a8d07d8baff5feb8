import os
from pathlib import Path

import pytest

from coldcount.plans.load import Outputs
from coldcount.schemas import CAPACITY_SCHEMA
from coldcount.session import build_session
from tests.support.odd_tables import make_edge_case_tables
from tests.support.rows import make_chamber, make_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "coldcount tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # DST skips midnight once a year in this zone, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs.under(spark, str(tmp_path / "site"))


@pytest.fixture(scope="session")
def capacity(spark):
    return make_df(
        spark,
        CAPACITY_SCHEMA,
        [make_chamber(1, 2, 2, 3), make_chamber(4, 1, 1, 2, operational=0)],
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
