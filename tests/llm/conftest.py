import pytest


@pytest.fixture
def documents(spark):
    """Builds documents; texts in these tests are made up."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
