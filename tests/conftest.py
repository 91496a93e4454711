import os
from contextlib import contextmanager

import pytest

from gatetake.session import build_session
from gatetake.sources.trees import open_tree
from tests.support.tables import (
    write_folder,
    write_fuzzed_tables,
    write_packed,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Dummy token for tests.
        "spark.executorEnv.MADE_UP_TOKEN": "not-a-secret",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, fuzzed and empty datasets, keyed by name."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "hostile": write_fuzzed_tables(tmp_path_factory.mktemp("hostile"), seed=1),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def sample(folders) -> str:
    return folders["sample"]


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark configuration."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(params=[write_packed, write_folder], ids=["packed", "folder"])
def make_tree(request, spark, tmp_path):
    """Return a file tree factory, parametrized to write either a packed table or a real directory."""
    return lambda files: open_tree(spark, request.param(tmp_path / "tree", files))
