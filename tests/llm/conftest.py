"""Small tables for the corpus operators. Texts, secrets and pages are made up for the tests."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id int, hash binary, _text string"

WORDS = "river stone window garden letter winter bridge market candle forest harbour meadow silver ladder basket copper".split()


def prose(start: int, n: int) -> str:
    """``n`` words in an order that depends on ``start`` and rarely repeats."""
    return " ".join(WORDS[(start * 7 + k * k + k // 3 * start) % len(WORDS)] + str((start * 31 + k * 17) % 97) for k in range(n))


def table(spark, texts):
    """A documents table, with columns whose names operators might use themselves."""
    rows = [(k, t, "en", f"s{k % 3}" if k else None, None, "r", 1, b"h", "other") for k, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """NULL ids and texts, empty and blank texts, repeated rows, a very long text, other scripts."""
    long = prose(3, 30_000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two  words"), (6, prose(1, 80)), (6, prose(1, 80)),
        (7, prose(1, 80)), (None, prose(2, 60)), (None, None), (8, long), (9, "Über Ärger #1 | * déjà vu\r\n" * 30),
        (10, "\U0001f600 emoji \U0001f600"), (11, prose(5, 70) + "\n" + prose(1, 80)), (-12, "a b c " * 50),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return table(spark, odd_texts)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
