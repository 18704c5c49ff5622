"""Shared fixtures for the Spark session and test data directories."""

import pytest
from hypothesis import HealthCheck, Phase, settings

from starforge.session import build_session
from tests.support import sample_data_dir, write_tables, write_dirty_copy

# The suite runs thousands of tiny jobs, so favor fast JIT compilation over optimized code.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starforge-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory):
    """Return paths to the sample data, a dirty copy of the smallest sample, and empty tables."""
    return {
        "supplied": sample_data_dir("sf0.01"),
        "untidy": write_dirty_copy(
            sample_data_dir("sf0.001"), tmp_path_factory.mktemp("untidy")
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["supplied", "untidy", "empty"])
def data_dir(request, data_folders):
    return data_folders[request.param]
