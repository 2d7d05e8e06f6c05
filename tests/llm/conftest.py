import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A function that makes a table of documents from (doc_id, text) or (doc_id, text, lang, source)."""

    def make(rows, extra=""):
        full = [(i, text, *(rest or ("en", "s")), None if text is None else len(text)) for i, text, *rest in rows]
        if extra:
            return spark.createDataFrame([(*row, "x") for row in full], f"{DOCUMENT}, {extra} string")
        return spark.createDataFrame(full, DOCUMENT)

    return make
