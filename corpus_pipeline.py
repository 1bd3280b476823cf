"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)``, works on all documents that the
stages before it kept, and returns a DataFrame; all but the last return the
columns of ``documents``.  Null and empty texts pass the filters, further columns
stay whatever their names, and rows that repeat a document are kept once from the
second stage on.  ``run`` writes every stage's result as Parquet and
reads it back for the next one, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontamination, near_duplicates, packing, private_data, toxicity
from adpulse.llm.common import stored
from adpulse.sources.tables import read_table

TOXIC_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score, learned from the labelled ones, stays below the threshold."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, source_dir, "labels"))
    return toxicity.without_toxic(docs, model, TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, source_dir, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the new text."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document, with its token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("private_data", redact_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``source_dir`` that pass the filters."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
