import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], DOCUMENT)
    return build


@pytest.fixture
def odd_documents(documents):
    """Made-up rows with nulls in every column, empty and long texts, ties and repeated rows."""
    rows = [(1, "one two three four five six", "en", "a"), (1, "one two three four five six", "en", "a"),
            (2, None, "en", "a"), (3, "", None, None), (None, "one two three four five six", "de", "b"),
            (None, None, None, None), (4, " \n\t ", "de", "b"), (5, "word " * 30_000, "en", "a"),
            (6, "é¡ ß ñ\r\nünd 1 2 3", "de", "ü"), (7, "x", "en", "")]
    return documents(rows)


@pytest.fixture
def clashing(odd_documents):
    """The same rows with extra columns that carry the names operators work with."""
    from pyspark.sql import functions as F
    names = ["key", "row", "size", "bucket", "rank", "stratum", "draw", "copies", "shard", "slot", "mix", "leaks",
             "failures", "n_words", "fingerprint", "first", "label", "host", "value", "hash", "words"]
    return odd_documents.withColumns({name: F.lit("kept") for name in names})
