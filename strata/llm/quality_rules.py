"""Quality rules, line first.

Lines that are navigation, boilerplate or broken in punctuation are removed;
a document that loses too much of its text that way is rejected. Documents that
are too short or repeat themselves fail before that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.words import find_words, small_batches, window_prints, word_prints

FEWEST_WORDS = 50
#: Shares of the words: repeated ones, above which a document fails, and removed ones, above which it is rejected.
MOST_REPEATED, MOST_REMOVED = 0.5, 0.5

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD = re.compile(r"[^\x20\x09-\x0D]+").findall
_SENTENCE_END = re.compile(r"""[.!?…:;。！？][)\]}"'»”’*_]*\s*$""").search
_MARKED = re.compile(r"[!?]{2,}|[#*$%&<>|]{2,}|^[|>»›•·/\\-]+$").search
_BOILERPLATE = re.compile(
    r"\b(cookies?|javascript|all rights reserved|terms of (use|service)|privacy policy|sign (in|up)|log ?in|"
    r"subscribe|newsletter|click here|read more|share (this|on)|licen[sc]ed under|released under|lorem ipsum)\b",
    re.IGNORECASE,
).search


def line_fault(line: str) -> str | None:
    """Why a line should go: ``boilerplate``, ``navigation`` or ``punctuation``; None for a good line."""
    words = _WORD(line)
    if not words:
        return None
    if len(words) <= 30 and _BOILERPLATE(line):
        return "boilerplate"
    marked = sum(map(bool, map(_MARKED, words)))
    if "|" in line and 5 * marked >= len(words) or len(words) <= 4 and not _SENTENCE_END(line):
        return "navigation"
    if 3 * marked > len(words):
        return "punctuation"
    return None


def clean_lines(text: str | None) -> str:
    """The text without faulty lines; null counts as empty."""
    return "\n".join(x for x in (text or "").split("\n") if not line_fault(x))


def _repeated(prints: np.ndarray) -> int:
    """Words in 3-word windows that occur at least twice, given the windows of one text."""
    order = np.sort(prints)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    inside = np.zeros(len(prints) + 2, bool)
    at = np.flatnonzero(np.isin(prints, twice))
    for k in range(3):
        inside[at + k] = True
    return int(inside.sum())


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_words")


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", cleaned: bool = False) -> DataFrame:
    """Counts and verdict for every whole text; null texts have no words and fail.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated 3-word windows.
    ``kept``: not failed, and the line rules remove at most half of the words. ``cleaned`` adds
    ``cleaned_text``, the text without the removed lines.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *(T.StructField(c, T.LongType()) for c in _COUNTS)])
    schema = schema.add("cleaned_text", "string") if cleaned else schema
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            prints = window_prints(word_prints(words), 3)
            n = np.diff(words.firsts)
            in_words = np.zeros(len(words.data) + 1, np.int64)
            np.cumsum((words.data & 0xC0) != 0x80, out=in_words[1:])
            chars = np.concatenate([[0], np.cumsum(in_words[words.ends] - in_words[words.starts])])[words.firsts]
            symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[words.data])])
            symbols = np.concatenate([[0], np.cumsum(symbols[words.ends] - symbols[words.starts])])[words.firsts]
            repeated = [_repeated(prints[a : max(a, b - 2)]) for a, b in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist())]
            copies, removed, texts = [], [], []
            for x in batch.column("text").to_pylist():
                lines = [(line, len(_WORD(line))) for line in (x or "").split("\n")]
                full = [line for line, k in lines if k]
                copies.append(len(full) - len(set(full)))
                removed.append(sum(k for line, k in lines if line_fault(line)))
                texts.append(clean_lines(x) if cleaned else None)
            columns = [batch.column("key"), n, np.diff(chars), np.diff(symbols), copies, repeated, removed] + [texts] * cleaned
            yield pa.RecordBatch.from_arrays([(x if isinstance(x, pa.Array) else pa.array(x)).cast(f.type) for x, f in zip(columns, arrow)], schema=arrow)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(count, schema)
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("n_removed_words") <= MOST_REMOVED * F.col("n_words")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all ``documents``."""
    report = quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words")
