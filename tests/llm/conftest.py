import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, empty texts, ties, repeated rows, a long text, and columns named like the operators' own."""
    story = " ".join(f"word{i % 97} and{i % 89} then" for i in range(300))
    rows = [
        (1, story, "x"), (2, story.replace("word5 ", "other "), "x"), (3, story, "y"), (3, story, "y"), (4, None, None),
        (5, "", "z"), (None, "short text", "z"), (6, "short text", "z"), (7, "  \n\t ", "z"), (8, "été déjà " * 20_000, "z"),
    ]
    return spark.createDataFrame([(*r, "c", 1) for r in rows], "doc_id long, text string, lang string, key string, n long").repartition(3)
