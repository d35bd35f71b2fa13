import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs."""

    def build(texts, partitions=3):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", f"src{(i or 0) % 3}", None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(partitions)

    return build
