import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table with a column that operators must ignore."""
    def make(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    return make
