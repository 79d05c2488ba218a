import pytest

# Made up for the tests: repeats, blanks, a null text, and a long text of one word.
PASSAGE = " ".join(f"word{k}" for k in range(60))
TEXTS = [
    (1, PASSAGE), (2, f"Start here\n{PASSAGE}\nand end"), (3, None), (4, ""), (5, " \t\n"), (6, PASSAGE),
    (7, "a " * 500), (8, "çé über\nA line that many share\nx"), (9, "other\n  a LINE that many share \ny"),
    (10, "short"), (11, "Straße " * 30 + PASSAGE.upper()), (12, None),
]


@pytest.fixture()
def docs(spark):
    """Small documents with odd rows and columns whose names clash with those that operators add."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", i) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int")


@pytest.fixture()
def texts():
    return {i: t or "" for i, t in TEXTS}
