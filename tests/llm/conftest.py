"""Small made-up documents shared by the corpus tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, counts string"


@pytest.fixture()
def documents(spark):
    """Build documents from (doc_id, text) pairs, with extra columns of common names."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", None, "r", "c") for i, t in rows], SCHEMA).coalesce(2)
    return build


@pytest.fixture()
def odd_rows():
    """NULL, empty, blank, very short, very long and repeated texts; a NULL and a repeated id."""
    return [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "ab  c ▁ dé \U0001f600\n\nx"),
            (6, "a long line of text " * 3000), (7, "a long line of text " * 3000),
            (None, "no id"), (8, "same"), (8, "same")]
