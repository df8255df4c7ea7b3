import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (id, text) or (id, text, lang, source) rows."""

    def make(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "a")), None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
