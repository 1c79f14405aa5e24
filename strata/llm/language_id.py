"""Language identification, word first.

A known word counts by its log frequency in each language. An unseen word is
judged by its character n-grams: the longest that the model knows, else shorter
ones. Word counts come from a bounded sample of labelled documents, so the model
fits into every worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.staging import free_name
from strata.llm.words import forget_kept, small_batches

UNKNOWN = "und"
LONGEST = 4
#: Words in a worker's memory with their scores.
MEMORY = 400_000
_LETTERS = re.compile(r"[^\W\d_]+").findall
#: An unseen word says this much less than a known one: its n-grams overlap, and many languages share them.
_GRAM_WEIGHT = 0.5
#: A text fits a language if it holds this part of the known words that the language's own texts hold.
LEAST_KNOWN = 0.5


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams, one column per language.

    ``totals`` has the words of each language's texts, with those that ``counts`` leaves out."""

    def __init__(self, counts: dict[tuple[str, str], int], totals: dict[str, int] | None = None):
        self.languages = sorted({language for language, _ in counts})
        column = {x: i for i, x in enumerate(self.languages)}
        tables = [{} for _ in range(LONGEST + 1)]
        for (language, word), n in counts.items():
            for table, grams in zip(tables, [[word], *(_grams(word, k) for k in range(1, LONGEST + 1))]):
                for gram in grams:
                    if gram not in table:
                        table[gram] = np.zeros(len(self.languages))
                    table[gram][column[language]] += n
        self.tables = [self._logs(table) for table in tables]
        self.words = {x: set() for x in self.languages}
        every, again = Counter(), Counter()
        for (language, word), n in counts.items():
            self.words[language].add(word)
            every[language] += n
            again[language] += n if n > 1 else 0
        # A word seen once would be unknown without that text, so it tells how many words of a new text are unknown.
        self.expected = {x: again[x] / (totals or every)[x] for x in self.languages}

    @staticmethod
    def _logs(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        if not table:
            return {}
        seen = np.array(list(table.values())) + 0.5
        return dict(zip(table, np.log(seen / seen.sum(0)).astype(np.float32)))

    def fits(self, words: list[str], language: str) -> bool:
        """Whether a text holds enough known words of a language; short texts may miss more of them."""
        known = sum(map(self.words[language].__contains__, words))
        return known + len(words) ** 0.5 >= LEAST_KNOWN * self.expected[language] * len(words)

    def score(self, word: str) -> np.ndarray:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in range(LONGEST, 0, -1):
            found = [x for x in map(self.tables[n].get, _grams(word, n)) if x is not None]
            if found:
                return np.mean(found, 0) * _GRAM_WEIGHT
        return np.zeros(len(self.languages), np.float32)


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", documents: int = 2000, words: int = 20_000) -> LanguageModel:
    """Learn from about ``documents`` texts per language, chosen by hash, and their ``words`` most frequent words each.

    Rows without text or language teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    share = F.lit(1.0)
    for name, n in rows.groupBy("language").count().collect():  # one row per language
        share = F.when(F.col("language") == name, documents / n).otherwise(share)
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    found = rows.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts = found.groupBy("language", "word").count()
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word"))
    total = F.sum("count").over(Window.partitionBy("language"))
    kept = counts.select("language", "word", "count", rank.alias("rank"), total.alias("total")).where(F.col("rank") <= words).collect()
    return LanguageModel({(r.language, r.word): r["count"] for r in kept}, {r.language: r.total for r in kept})


class _Scores(dict):
    """Rows of a score matrix by word, filled at the first look."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.model.score(word)
        self[word] = row
        return row


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, ...] = ("lang_pred", "score")) -> DataFrame:
    """Add the likeliest language of each whole text and its probability among the model's languages.

    Texts that are null or hold no letter are ``und`` with score 0, and so is every text if the model
    has learnt no language. A third name adds whether the text fits that language at all, by its known words;
    the probability can't tell, as it compares the languages only with each other. Columns of ``docs`` with these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in {n.lower() for n in names}]
    text_name = free_name(docs, "text_to_judge")
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias(text_name))
    schema = T.StructType([f for f in rows.schema if f.name != text_name]).add(names[0], "string").add(names[1], "double")
    if len(names) > 2:
        schema = schema.add(names[2], "boolean")
    arrow = to_arrow_schema(schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        scores = _Scores(model)
        for batch in small_batches(batches, text_name, 1 << 20):
            if len(scores) > MEMORY:
                scores = _Scores(model)
            languages, probabilities, fits = [], [], []
            for text in batch.column(text_name).to_pylist():
                words = _LETTERS((text or "").lower()) if model.languages else []
                if not any(c.isalpha() for word in words for c in word):  # such as "²", which is no letter
                    languages.append(UNKNOWN)
                    probabilities.append(0.0)
                    fits.append(False)
                    continue
                found = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                # Words of a text depend on each other, so the evidence grows with the root of their number.
                total = scores.rows[found].sum(0, dtype=float) / len(words) ** 0.5
                odds = np.exp(total - total.max())
                languages.append(model.languages[int(odds.argmax())])
                probabilities.append(float(odds.max() / odds.sum()))
                fits.append(len(names) > 2 and model.fits(words, languages[-1]))
            columns = [batch.column(i) for i in range(len(kept))] + [pa.array(languages, pa.string()), pa.array(probabilities, pa.float64()), pa.array(fits, pa.bool_())][: len(arrow) - len(kept)]
            yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(judge, schema)


def held_out(key: str = "doc_id"):
    """One document in five, by the CRC-32 of its key as text; null keys are not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of the labelled ``documents`` and predict the language of all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
