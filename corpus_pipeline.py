"""From crawled documents to packed token sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all that its predecessor
kept, and returns the documents for the next one with their columns unchanged;
the last returns the places of all pieces in their sequences. ``run`` writes each
stage's result before the next one reads it, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_dedup import exact_duplicates
from strata.llm.language_id import UNKNOWN, learn_languages, predict_languages
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.staging import drop_rows, free_name, staged
from strata.llm.tokens import tokenizer_json

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAIN = 0.5
#: The id that ends each document in the packed sequences.
END_ID = 1


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without text or letters, and those that fit no language of the labelled ones.

    Without any labelled document nothing can be told, and all documents stay."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    language, score, fits = free_name(docs, "language"), free_name(docs, "certainty"), free_name(docs, "fits")
    judged = predict_languages(docs, model, names=(language, score, fits))
    return judged.where((F.col(language) != UNKNOWN) & (F.col(score) >= LEAST_CERTAIN) & F.col(fits)).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return drop_rows(docs, "exact-rows", lambda rows, row: exact_duplicates(rows, carry=[F.col(row)]), ~F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""

    def decide(rows: DataFrame, row: str) -> DataFrame:
        key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
        groups = near_duplicates(rows.select(key.alias("key"), "text"), "key")
        return groups.select(F.col("key.row").alias(row), F.col("component_id.row").alias("first_row"))

    row = free_name(docs, "row_number")
    return drop_rows(docs, "near-rows", decide, F.col(row) != F.col("first_row"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources hold their target shares of all words."""
    taken = mix_sources(docs, hashed=("doc_id", "text"), carry=True).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 ids."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
