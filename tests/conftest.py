from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from logweir.schemas import TABLE_SCHEMAS
from logweir.session import local_session
from logweir.sources.kafka import BROKER_ENV_VARS
from tests import awkward
from tests.support import get_sample_tables_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # AQE would otherwise coalesce small tables into one partition, hiding cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = local_session(4, "4g", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_broker(monkeypatch) -> None:
    for env_var in BROKER_ENV_VARS:
        monkeypatch.delenv(env_var, raising=False)


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "not" / "yet")


@pytest.fixture(scope="session")
def typical_tables() -> str:
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["typical", "awkward", "empty"])
def tables(request) -> str:
    """Return the input directory, parametrized over the typical, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")
