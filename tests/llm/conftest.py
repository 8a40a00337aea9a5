import pytest

DOCS = "doc_id long, text string, lang string"


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts, numbered from 1."""
    return lambda *texts: spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts, 1)], DOCS)


@pytest.fixture
def sentence():
    """Invented words, different for every seed."""
    import random

    def make(seed, n=40):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(n))
    return make
