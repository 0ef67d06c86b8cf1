import pytest


@pytest.fixture
def documents(spark):
    """Rows made up for the tests: ordinary, null, empty, repeated and odd texts."""
    texts = ["Hello, wörld! It's 2 o'clock.", None, "", " \t\n", "Hello, wörld! It's 2 o'clock.",
             "a <|endoftext|> b ΣΑΣ é  x\x1cy", "word " * 5000, "😀 ab12cd ½ DON'T '", "x" * 3000]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
