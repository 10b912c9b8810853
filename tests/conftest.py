import os
import uuid
from pathlib import Path

import pytest

from tests import awkward
from wardline.session import build_session
from wardline.sources import catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wardline-tests",
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: two generated scale factors, one with edge cases and one with empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": awkward.write_tables(tmp_path_factory.mktemp("awkward")),
        "empty": awkward.write_tables(
            tmp_path_factory.mktemp("empty"), with_rows=False
        ),
    }


@pytest.fixture
def table(spark, tmp_path) -> str:
    """Create an isolated namespace and return the qualified name of a table that does not exist yet."""
    namespace = f"test_{uuid.uuid4().hex}"
    catalog.ensure_namespace(spark, namespace, str(tmp_path / "warehouse"))
    return f"{namespace}.admissions"
