import pytest

from ledgerlake.llm.workers import ship_library


@pytest.fixture(scope="session")
def corpus(spark):
    """A function that makes a documents table from ids and texts, with a column that clashes with inner names."""
    ship_library(spark)

    def make(texts, schema="doc_id long, text string, chunk string"):
        return spark.createDataFrame([(i, t, "own") for i, t in texts], schema)

    return make
