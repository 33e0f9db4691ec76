import os
from dataclasses import replace
from pathlib import Path

import pytest

from jotflow.plans import AS_OF_CAPTURE
from jotflow.session import build_session, session_setting
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The JVM's optimizing JIT compiler is not worth its overhead for hundreds of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual offset (UTC+05:45).
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def settings(tmp_path):
    return replace(AS_OF_CAPTURE, output=str(tmp_path / "output"), retries=0)


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths by disabling broadcast joins and single-partition sorts."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.jotflow.minSliceRows", "1"),
    ):
        yield
