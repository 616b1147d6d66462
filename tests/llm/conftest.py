import pytest

from tests.conftest import spark

# Made-up rows with NULLs, empty text, repeated rows and columns whose names the operators use themselves.
ODD = [
    (1, "Plain words about rivers and hills, nothing else.", "en", "a"),
    (1, "Plain words about rivers and hills, nothing else.", "en", "a"),
    (2, None, None, None),
    (None, "", "de", "b"),
    (3, " \t\n", "en", None),
    (4, "word " * 30_000, None, "a"),
]


@pytest.fixture(scope="session")
def odd(spark):
    df = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    return df.selectExpr("*", "1 as score", "2 as features", "3 as row", "4 as shard", "5 as n_words", "6 as key")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
