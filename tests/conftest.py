import os
from pathlib import Path

import pytest

from paytally.schemas import DELIVERY_SCHEMA, MESSAGE_SCHEMA
from paytally.session import build_session
from paytally.sources.bucket import Bucket
from paytally.storage.warehouse import Warehouse
from paytally.streaming.runner import StreamRunner
from tests.support.feeds import ParquetStreamSource
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support.records import DataFrameFactory


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Allow one retry per task, as would be needed after losing an executor.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to verify that timestamps are never shifted.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        # Disable the C2 JIT compiler: the suite's many tiny jobs finish before it pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def make(spark):
    return DataFrameFactory(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def bucket(spark, tmp_path):
    bucket_dir = tmp_path / "the [bucket]"
    bucket_dir.mkdir()
    return Bucket(spark, str(bucket_dir))


@pytest.fixture
def messages(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "messages", MESSAGE_SCHEMA)


@pytest.fixture
def loads(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "loads", DELIVERY_SCHEMA)


@pytest.fixture
def runner(tmp_path):
    """Return a runner that processes available data and stops; reruns resume from its checkpoint."""
    return StreamRunner(str(tmp_path / "checkpoint"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
