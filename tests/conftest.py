"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sf0.001, sf0.01 and sf0.1 tables."""

import os

import pytest

from cohortvalue.models.learners import BoostedTrees, RandomForest
from cohortvalue.models.proceeds import ModelSettings
from cohortvalue.runtime import local_session
from cohortvalue.sources.readers import Inputs
from cohortvalue.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        settings={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def few_trees():
    """Return lightweight model settings for job workflow tests, where model accuracy is irrelevant."""
    return ModelSettings(
        trial_learner=BoostedTrees(2, 2), lag_learner=RandomForest(3, 2)
    )
