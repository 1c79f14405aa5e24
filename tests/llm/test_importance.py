"""Importance resampling against a plain version, word runs against regular expressions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from data_folders import data_dir
from odd_documents import no_docs, odd_docs, passage

from strata.llm.grams import gram_table, xxhash64
from strata.llm.importance import documents_like_benchmark, importance_sample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text, shortest=1, longest=1):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def plain_sample(docs, target, percent=10, least=20, runs=(1, 1), buckets=10_000):
    place = lambda run: zlib.crc32(run.encode()) % buckets
    source, wanted = (Counter(place(x) for _, text in rows for x in plain_runs(text, *runs)) for rows in (docs, target))
    s, t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for key, text in docs:
        found = plain_runs(text, *runs)
        weight = sum(gain[place(x)] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(found), weight, score, None, len(plain_runs(text)) >= least])
    enough = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0], r[2], r[1]))
    for i, row in enumerate(enough[: percent * len(enough) // 100]):
        row[4] = i + 1
    return sorted(str(r[:5]) for r in rows)


def test_word_runs_match_regular_expressions():
    rnd = random.Random(5)
    texts = [None, "", "Hello hello, World! x", "é東京 É a-b_c " + "q" * 90 + " " + "q" * 90 + " " + "q" * 89 + "r"]
    texts += ["".join(rnd.choices("aAbB é0-", k=rnd.randint(0, 200))) for _ in range(200)]
    for lengths in ((1, 1), (1, 3), (2, 2)):
        table = gram_table(pa.array(texts), 1000, *lengths)
        for i, text in enumerate(texts):
            got = table.bucket[table.slots[table.firsts[i] : table.firsts[i + 1]]].tolist()
            assert sorted(got) == sorted(zlib.crc32(x.encode()) % 1000 for x in plain_runs(text, *lengths))
    assert table.count.sum() == len(table.slots)


def test_hashes_are_those_of_the_xxhash_library():
    data = np.frombuffer(random.Random(1).randbytes(3000) + bytes(8), np.uint8)
    starts = np.arange(2900)
    ends = starts + starts % 61
    want = [xxhash.xxh64_intdigest(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert xxhash64(data, starts, ends).tolist() == want


def test_samples_of_odd_rows_match_a_plain_version(spark, odd_docs):
    target = [(i, passage(i, 30)) for i in (2, 90)] + [(None, None)]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for settings in ({}, {"percent": 60, "runs": (1, 2), "buckets": 500}):
        got = importance_sample(odd_docs, spark.createDataFrame(target, "id int, text string"), **settings)
        assert sorted(str(list(r)) for r in got.collect()) == plain_sample(rows, target, **settings)


def test_documents_are_drawn_as_by_the_plain_version(spark):
    folder = data_dir("odd")
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    got = [str(list(r)) for r in documents_like_benchmark(spark, folder).collect()]
    assert sorted(got) == plain_sample(read("documents", "doc_id"), read("benchmark", "item_id"))


def test_empty_tables(spark, odd_docs, no_docs):
    assert importance_sample(no_docs, odd_docs).count() == 0
    assert importance_sample(odd_docs, no_docs).count() == odd_docs.count()
