"""Shared Spark session and dataset fixtures."""

import os

import pytest

from plumbline.session import build_session
from plumbline.sources.workspace import CHECKPOINT_SETTING
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "20",
        # Use a non-UTC zone to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset that is empty except for saved models, model runs and one header-only CSV file."""
    model_tables = ("model_runs", "saved_models")
    tables = {
        name: rows if name in model_tables else []
        for name, rows in awkward_data.generate_tables().items()
    }
    tables["export_lines"] = [
        {"file_id": 1, "line_no": 0, "line_text": awkward_data.EXPORT_HEADER}
    ]
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
