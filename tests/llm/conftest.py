import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def package_for_workers(spark):
    """Python workers import the package from where the tests run."""
    spark.sparkContext.environment["PYTHONPATH"] = os.getcwd()


@pytest.fixture()
def texts(spark):
    """A table of documents with further columns whose names clash with results.
    The texts are made up for the tests."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", True, 7) for i, t in enumerate(rows)], "doc_id long, text string, component_id string, kept boolean, n long")

    return make
