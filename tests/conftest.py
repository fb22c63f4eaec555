import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewash.operators.group_lookup import BROADCAST_SETTING
from tablewash.session import build_session
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        # Allow two attempts per task so that tests can inject a task failure.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Far from UTC, so that an accidental time zone conversion changes the date.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("tablewash-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def nothing_fits_a_broadcast(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the non-broadcast code paths used for large inputs."""
    settings = {
        BROADCAST_SETTING: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
