import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows for the tests: nulls in every column, blanks, repeats, a very long text
    and columns whose names the operators use themselves."""
    long = " ".join(f"word{i % 700}" for i in range(30_000))
    rows = [(1, "The cat sat on the mat and looked at the grey bird in the tree.", "en", "a", 1, "x"),
            (2, "the cat sat on the mat  and looked at the grey bird in the tree.", "en", "a", 2, None),
            (3, None, None, None, None, None), (4, "", "en", "b", 0, "x"), (5, " \n\t", "en", None, 3, "x"),
            (6, long, "en", "b", 6, "x"), (7, long + " end", "en", "b", 7, "x"), (8, "one", "de", "c", 8, "x"),
            (9, "ONE", "de", "c", 8, "x"), (9, "ONE", "de", "c", 8, "x"), (None, "no id here", "en", "a", 9, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, digest long, kept string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
