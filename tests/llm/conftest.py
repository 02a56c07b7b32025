import random

import pytest


def prose(rng: random.Random, words: int) -> str:
    """Made-up words, so that two texts share none but by chance."""
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null and empty texts, a long one, copies, and columns that clash."""
    rng = random.Random(1)
    base = prose(rng, 60)
    texts = [None, "", " \n ", "one", base, base, base + " more", prose(rng, 60), prose(rng, 9000),
             "é中文 😀 " + prose(rng, 30), "a " * 400]
    rows = [(i, t, None, None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n long, token string")
