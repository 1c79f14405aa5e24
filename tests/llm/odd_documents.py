import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row_number int"


def passage(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Documents made up for the tests: copies, near copies, shared passages, nulls, empty and long texts, clashing columns."""
    base, shared = passage(1, 300), passage(2, 70)
    words = base.split()
    texts = [base, base, base.replace(" ", "\n"), base.upper(), " ".join(words[:140] + ["edited"] + words[141:])]
    texts += [f"{passage(i, 40)} {shared} {passage(i + 50, 30)}" for i in range(10, 16)]
    texts += [passage(3, 3), passage(3, 3), passage(4, 20_000), None, None, "", " \t\n", "?!", "é 東京 ß " * 30]
    # A chain: neighbours are similar enough, the ends are not.
    texts += [" ".join(words[i : i + 200]) for i in (0, 20, 40, 60)]
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", "c", None)[i % 4], len(t or ""), "x", i) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[11], (None, base, "en", "a", 1, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
