"""Vector codes against a version that compares every part with every entry."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from data_folders import data_dir

from strata.llm.vector_codes import compress_vectors, compressed_embeddings, label_errors

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    kept = [(k, v, x) for k, v, x in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    cut = np.array([[math.floor(256 * c) for c in v] + [0] * (parts * width - len(v)) for _, v, _ in kept], np.int64).reshape(len(kept), parts, width)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0], kept[i][1]))[:entries]
    books = cut[first].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        own = np.stack([((cut[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
        for p in range(0 if last else parts):
            for e in np.unique(own[:, p]):
                members = cut[own[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)
    errors = ((cut - books[np.arange(parts), own]) ** 2).sum((1, 2)).tolist()
    labels = Counter()
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    return books, Counter((k, bytes(c.tolist()).hex(), e, labels[x]) for (k, _, x), c, e in zip(kept, own, errors))


@pytest.fixture()
def small_batches(spark):
    """Batches of a few rows, so that those with bounds for fewer and more entries mix."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("parts, entries, rounds", [(4, 20, 5), (3, 64, 2), (1, 1, 1), (2, 256, 0)])
def test_codes_match_full_comparison(spark, small_batches, parts, entries, rounds):
    rnd = random.Random(parts)
    rows = [(i, [rnd.choice((0.0, 0.5, 1.0)) * (i % 5) + rnd.gauss(0, 0.1) for _ in range(12)], i % 3 or None) for i in range(300)]
    # Made-up odd vectors: faulty components, empty, short, repeated, far off.
    odd = [None, [None] * 12, [1.0, float("nan")], [float("inf")] * 12, [], [0.25] * 5, rows[0][1], [8000.0] * 12, [-8000.0] * 12]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [rows[3], (None, rows[4][1], None)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    coded, books = compress_vectors(vectors, parts, entries, rounds)
    want_books, want = plain_codes(rows, parts, entries, rounds)
    assert np.array_equal(books, want_books)
    assert Counter((r.vec_id, r.code.hex(), r.error, r.label_error) for r in label_errors(coded).collect()) == want


def test_embeddings_are_coded_as_by_full_comparison(spark):
    folder = data_dir("odd")
    books, want = plain_codes([tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()], 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert Counter(tuple(r) for r in compressed_embeddings(spark, folder).collect()) == Counter({(*k, digest): n for k, n in want.items()})


def test_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert label_errors(coded).count() == 0 and books.size == 0
