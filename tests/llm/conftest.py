import datetime

import pytest

#: Made-up documents with nulls, empty, tied, repeated and very long texts, and a column name used by the operators.
WORDS = "the quick brown fox jumps over a lazy dog while seven grey geese watch from their pond and say nothing".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [
        (1, "Hello, World!\nHello  again\t and again.", "en", "b"),
        (2, None, None, None),
        (3, "", "en", "a"),
        (4, " ".join(WORDS * 400), "en", "a"),
        (5, "Été à Köln — 日本語 ٣ <|endoftext|> x", "fr", "b"),
        (6, "   \n\n\n  ", "en", "b"),
        (7, " ".join(WORDS), None, "a"),
        (8, " ".join(WORDS), "en", "c"),
        (9, "x\u0000y it's 's \r\n\r\n end  ", "en", None),
        (10, "one", "en", "c"),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_tokens date, score string"
    return spark.createDataFrame([(*r, datetime.date(2020, 1, 1), "kept") for r in rows], schema)
