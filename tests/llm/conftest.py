import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds made-up documents with a column whose name clashes with the operators' own."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "x") for i, t in rows],
                                     "doc_id long, text string, lang string, component string")
    return build
