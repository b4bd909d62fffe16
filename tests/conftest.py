import os

import pytest

from piptide.session import build_session
from tests.builders import TableFactory


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one that is far from UTC and has daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Tests run many short-lived code paths, so the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=400m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def tables(spark, tmp_path) -> TableFactory:
    return TableFactory(spark, tmp_path)
