"""Small corpora that the tests of this folder share. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def corpus(spark: SparkSession, texts, first_id: int = 0):
    """A table of documents from texts or (text, lang) pairs, with a column named like a result."""
    pairs = [t if isinstance(t, tuple) else (t, "en") for t in texts]
    return spark.createDataFrame([(first_id + i, t, lang, None, None, 0.5)
                                  for i, (t, lang) in enumerate(pairs)], SCHEMA)


#: Nulls, empty texts, white space, symbols only, characters beyond ASCII, a very long text.
ODD_TEXTS = [None, "", " \n\t ", "#", "a", "!!! ???", "É ß 東京   x", "one two",
             "long " * 70_000, "same text here", "same text here"]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts, a null language, one row twice and one row without a doc_id."""
    docs = corpus(spark, ODD_TEXTS)
    extra = [(0, None, "en", None, None, 0.5), (None, "a text without number", None, "s", 3, 0.1)]
    return docs.union(spark.createDataFrame(extra, SCHEMA)).repartition(3)
