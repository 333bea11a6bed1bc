"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.session import session_builder
from footfall.sources.database import Database
from tests.odd_dataset import make_edge_case_tables, write_dataset
from tests.support import IP_RANGES, make_df

# On small inputs, compiling generated code takes longer than running it, so limit JIT work and reuse the codegen cache.
SMALL_DATA_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a DST time zone far from the site's; results must not depend on it."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("footfall tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(map=SMALL_DATA_SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write a small dataset of mostly edge-case rows and return its path."""
    return write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(params=["odd", "realistic"])
def data_dir(request: pytest.FixtureRequest, odd_dataset: Path, datasets: Path) -> Path:
    """Parametrize a test over the edge-case and realistic datasets."""
    return odd_dataset if request.param == "odd" else datasets / "sf0.01"


@pytest.fixture
def ip_ranges(spark: SparkSession) -> DataFrame:
    return make_df(spark, IP_RANGES, schemas.IP_RANGES)


@pytest.fixture
def database_url(tmp_path: Path) -> str:
    """Return the JDBC URL of an empty in-memory database in the driver JVM. Derby is bundled with Spark."""
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture
def database(spark: SparkSession, database_url: str) -> Database:
    return Database(spark, database_url)
