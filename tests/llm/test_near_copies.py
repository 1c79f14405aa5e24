"""Near copies around the similarity limit, where many candidates aren't links."""

import random

import numpy as np

from strata.llm import near_duplicates as join
from strata.llm.near_duplicates import PERCENT, WIDTH, near_duplicates


def _copies() -> dict[int, str]:
    """Made-up word sequences: copies of one text with few to many words changed, and texts that share a passage."""
    draw = random.Random(5)
    original = [f"w{draw.randrange(5000)}" for _ in range(150)]
    texts = {}
    for i in range(90):
        copy = original[: draw.choice((120, 140, 150))]
        for _ in range(i % 10):
            copy[draw.randrange(len(copy))] = draw.choice((f"own{i}", "shared"))
        texts[i] = " ".join(copy)
    for i in range(90, 130):
        own = [f"x{draw.randrange(5000)}" for _ in range(draw.randrange(2, 30))]
        texts[i] = " ".join(own + original[:40])
    return texts


def _components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.split()
        sets[i] = {tuple(words[j : j + WIDTH]) for j in range(len(words) - WIDTH + 1)}
    found = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if found[b] < found[a] and 100 * len(sets[a] & sets[b]) >= PERCENT * len(sets[a] | sets[b]):
                    found[a], changed = found[b], True
    return found


def test_copies_around_the_limit_equal_brute_force(spark):
    texts = _copies()
    expected = _components(texts)
    assert 5 < len(set(expected.values())) < 125
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == expected


def test_copies_below_the_limit_do_not_meet_at_every_common_shingle(spark):
    # Made-up copies of one text: ten are similar, all others have too many words of their own.
    draw = random.Random(7)
    original = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(100):
        copy = list(original)
        for place in draw.sample(range(5, 145), 2 if i < 10 else 12):
            copy[place] = f"own{i}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame([(i, text) for i, text in texts.items()], "key long, text string")
    postings = join._postings(docs, np.ones(1 << 15, np.int64))
    rows = join._open_shingles(postings, spark.createDataFrame([], "node long, root long"))
    pairs = join._open_pairs(rows)
    common = rows.join(rows.selectExpr("token", "doc AS other"), "token").where("doc < other").count()
    assert common > 10 * len(texts) ** 2 / 2
    assert pairs.count() < common / 3

    # None of the links is lost.
    ids = {join._set_print(x): i for i, x in enumerate(join.shingle_sets(join.pa.array(texts.values())))}
    met = {tuple(sorted((ids[r.doc], ids[r.other_doc]))) for r in pairs.select("doc", "other_doc").distinct().collect()}
    sets = {i: {tuple(text.split()[j : j + WIDTH]) for j in range(146)} for i, text in texts.items()}
    links = {(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= PERCENT * len(sets[a] | sets[b])}
    assert links and links <= met
