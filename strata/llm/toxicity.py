"""Toxicity scores from a factorization machine over hashed words.

A word is known by the hash buckets of itself and of its beginnings, so that
unseen forms of a word are judged by those seen. Besides a weight, each bucket has a
short vector. The products of two words' vectors add what the words mean together,
as an insult does beside the mention of a group; additive weights can't tell that.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.language_id import held_out
from strata.llm.staging import free_name, staged
from strata.llm.words import small_batches

BUCKETS = 1 << 18
#: Lengths of the beginnings by which a word is known besides itself.
BEGINNINGS = (4, 5, 6)
#: Words in a worker's memory with their parameters.
MEMORY = 300_000
_WORDS = re.compile(r"[^\W_]+").findall


def word_buckets(word: str) -> list[int]:
    """The hash buckets of a word and of its beginnings."""
    return [zlib.crc32(x.encode("utf-8", "replace")) % BUCKETS for x in (word, *(f"{word[:n]}*" for n in BEGINNINGS))]


def distinct_words(text: str | None) -> list[str]:
    return sorted(set(_WORDS((text or "").lower())))


@dataclass
class ToxicityModel:
    """``bias``, and for every bucket a row of its weight and its vector."""

    bias: float
    parameters: np.ndarray

    def log_odds(self, words: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """Log odds of ``n`` texts from their distinct words: a row of parameters and the text's number for each."""
        return self.bias + _sums(words[:, 0], texts, n) + _pairs(words[:, 1:], texts, n)[0]


def _sums(values: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(texts, values, n)


def _pairs(vectors: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean product of two words' vectors per word of each text, and the sums of the vectors."""
    total = np.stack([_sums(x, texts, n) for x in vectors.T], 1)
    counts = np.maximum(np.bincount(texts, minlength=n), 1)
    return ((total**2).sum(1) - _sums((vectors**2).sum(1), texts, n)) / 2 / counts, total


def fit_machine(texts: list[np.ndarray], toxic: np.ndarray, factors: int = 4, passes: int = 8, rate: float = 0.1, least: int = 5, lasso: float = 1e-3, ridge: float = 1e-3, seed: int = 1) -> ToxicityModel:
    """Learn from texts, given as rows of ``word_buckets``, by adaptive gradient steps.

    Buckets that fewer than ``least`` texts hold stay at zero, and ``lasso`` brings weights that tell little back to it.
    The rarer class weighs more, by the root of the classes' ratio. With one class only, the bias tells it.
    """
    model = ToxicityModel(0.0, np.zeros((BUCKETS, 1 + factors)))
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        model.bias = 5.0 if share else -5.0
        return model
    seen = np.zeros(BUCKETS, np.int64)
    for x in texts:
        seen[np.unique(x)] += 1
    known = np.flatnonzero(seen >= least)
    place = np.full(BUCKETS, len(known))
    place[known] = np.arange(len(known))
    texts = [place[x].astype(np.int32) for x in texts]
    random = np.random.default_rng(seed)
    rows = np.zeros((len(known) + 1, 1 + factors))
    rows[:, 1:] = random.normal(0, 0.01, (len(rows), factors))
    rows[-1] = 0
    steep, bias, bias_steep = np.full(rows.shape, 1e-8), 0.0, 1e-8
    importance = np.where(toxic > 0, ((1 - share) / share) ** 0.5, 1.0)
    for _ in range(passes):
        for chosen in np.array_split(random.permutation(len(texts)), -(-len(texts) // 64)):
            n, words = len(chosen), np.concatenate([texts[i] for i in chosen]).astype(np.int64)
            of = np.repeat(np.arange(n), [len(texts[i]) for i in chosen])
            vectors = sum(rows[x] for x in words.T)
            pairs, total = _pairs(vectors[:, 1:], of, n)
            odds = np.clip(bias + _sums(vectors[:, 0], of, n) + pairs, -30, 30)
            error = (1 / (1 + np.exp(-odds)) - toxic[chosen]) * importance[chosen] / n
            counts = np.maximum(np.bincount(of, minlength=n), 1)
            slopes = np.column_stack([error[of], (error / counts)[of, None] * (total[of] - vectors[:, 1:])])
            flat = words.T.ravel()
            touched = np.flatnonzero(np.bincount(flat, minlength=len(rows)))
            slope = np.stack([np.bincount(flat, np.tile(x, words.shape[1]), len(rows))[touched] for x in slopes.T], 1) + ridge * rows[touched]
            steep[touched] += slope**2
            step = rate / np.sqrt(steep[touched])
            new = rows[touched] - step * slope
            new[:, 0] = np.sign(new[:, 0]) * np.maximum(np.abs(new[:, 0]) - lasso * step[:, 0], 0)
            rows[touched] = new
            rows[-1] = 0
            bias_steep += error.sum() ** 2
            bias -= rate * error.sum() / bias_steep**0.5
    model.bias, model.parameters[known] = bias, rows[:-1]
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = 12_000, words: int = 5_000_000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` has with a 0 or 1; others teach nothing.

    At most about ``documents`` texts with ``words`` distinct words in all are used, chosen by the hash of their keys.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("double").alias("toxic"))
    order = F.pmod(F.xxhash64("key"), F.lit(1 << 40))
    share = min(1.0, documents / max(known.count(), 1))
    chosen = known.withColumn("order", order).where(F.col("order") < share * (1 << 40))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [distinct_words(x) for x in batch.column("text").to_pylist()]
            buckets = [np.array([word_buckets(w) for w in x], np.int32).tobytes() for x in found]
            columns = [batch.column("toxic"), batch.column("order"), pa.array(map(len, found), pa.int64()), pa.array(buckets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "order", "n", "buckets"])

    # The sample has a bounded number of rows, so texts need no shuffle.
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna().join(F.broadcast(chosen), "key")
    sample = staged(sample.select("toxic", "order", "text").mapInArrow(read, "toxic double, order long, n long, buckets binary"), "toxicity-sample")
    last, left = -1, words
    for place, n in sorted(sample.select("order", "n").collect()):
        left -= n
        if left < 0:
            break
        last = place
    rows = sorted(sample.where(F.col("order") <= last).select("order", "toxic", "buckets").collect())
    texts = [np.frombuffer(r.buckets, np.int32).reshape(-1, 1 + len(BEGINNINGS)) for r in rows]
    return fit_machine(texts, np.array([r.toxic for r in rows]))


class _Known(dict):
    """Rows of word parameters by word, filled at the first look."""

    def __init__(self, parameters: np.ndarray):
        self.parameters, self.rows = parameters, np.zeros((1024, parameters.shape[1]))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.parameters[word_buckets(word)].sum(0)
        self[word] = row
        return row


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a whole text is toxic; a null text counts as empty. A column of that name is replaced."""
    kept = [c for c in docs.columns if c.lower() != score.lower()]
    text_name = free_name(docs, "text_to_judge")
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias(text_name))
    schema = T.StructType([f for f in rows.schema if f.name != text_name]).add(score, "double")
    arrow = to_arrow_schema(schema)
    # Most buckets are zero, and the others travel to the executors.
    full = np.flatnonzero(model.parameters.any(1))
    values, bias = model.parameters[full].astype(np.float32), model.bias

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = np.zeros((BUCKETS, values.shape[1]), np.float32)
        parameters[full] = values
        machine, known = ToxicityModel(bias, parameters), _Known(parameters)
        for batch in small_batches(batches, text_name, 1 << 20):
            if len(known) > MEMORY:
                known = _Known(parameters)
            texts = [distinct_words(x) for x in batch.column(text_name).to_pylist()]
            found = np.fromiter((known[w] for x in texts for w in x), np.int64)
            odds = machine.log_odds(known.rows[found], np.repeat(np.arange(len(texts)), [len(x) for x in texts]), len(texts))
            scores = pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield pa.RecordBatch.from_arrays([*[batch.column(i).cast(arrow[i].type) for i in range(len(kept))], scores], schema=arrow)

    return rows.mapInArrow(judge, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of the labelled ``documents`` and score all of them."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
