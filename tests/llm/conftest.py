"""Prevent session config set by the corpus operators from leaking into other tests."""

import pytest


@pytest.fixture(scope="module", autouse=True)
def default_batch_size_afterwards(spark):
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
