import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts; ids count from 0."""

    def build(*texts, **columns):
        rows = [(i, text, f"src{i % 3}") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return build
