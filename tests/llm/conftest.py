import pytest

SCHEMA = "doc_id long, text string, lang string, digest int, gone_id int, ids string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; its last columns are named like columns that operators make."""
    def make(texts, first=1):
        return spark.createDataFrame([(k, t, "en", 1, 2, "x") for k, t in enumerate(texts, first)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, repeated rows and a very long text."""
    return [None, "", " \n\t ", "word", "word", "same text here", "same text here", "long text " * 20_000, "é ñ 漢字 \x85\u2028"]
