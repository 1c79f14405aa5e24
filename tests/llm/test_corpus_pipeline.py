"""The stages of the corpus pipeline on odd rows, and its decisions on planted copies."""

from collections import Counter

from data_folders import data_dir
from odd_documents import no_docs, odd_docs
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.mixing import mix_sources


def test_stages_keep_columns_and_drop_copies(spark, odd_docs):
    docs, counts = odd_docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append({r.doc_id for r in docs.collect()})
    # Texts without letters go first, then exact copies, then the near copies of document 0 and the chain's later links.
    assert {14, 15, 16, 17, 18}.isdisjoint(counts[0]) and {0, 1, 4}.issubset(counts[0])
    assert len(counts[1] & {0, 1, 2}) == 1 and 12 not in counts[1]
    assert len(counts[2] & {0, 1, 2, 3, 4}) == 1 and counts[2] & {20, 21, 22, 23} == {20}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").toPandas()
    assert len(packed) >= docs.count() and packed.groupby("sequence_id").length.sum().max() <= 4096


def test_long_texts_in_unlabelled_languages_are_rejected(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("n_chars > 1000")
    labelled = docs.withColumn("truth", F.col("lang")).withColumn("lang", F.expr("if(lang = 'de', null, lang)"))
    kept = {r.truth: r.n for r in corpus_pipeline.keep_known_languages(spark, labelled, "").groupBy("truth").agg(F.count("*").alias("n")).collect()}
    for r in labelled.groupBy("truth").agg(F.count("*").alias("n")).collect():
        assert kept.get(r.truth, 0) <= 0.05 * r.n if r.truth == "de" else kept[r.truth] >= 0.98 * r.n


def test_stages_take_empty_tables(spark, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0


def test_mixing_sends_thresholds_to_the_documents(spark, odd_docs):
    mixed = corpus_pipeline.mix_to_targets(spark, odd_docs, "")
    joins = [line for line in mixed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and all("source" in line for line in joins)  # no join by document, which would shuffle all texts
    copies = Counter()
    for r in mix_sources(odd_docs).where("copies > 0").collect():
        copies[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == copies
