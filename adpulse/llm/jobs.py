"""The operators applied to the tables of a source folder.

Each function takes ``(spark, source_dir)`` and covers the whole of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import collocations, curriculum, decontamination, html_extract, near_duplicates, neighbours, packing, private_data, quality, repeated_text, toxicity, warc
from adpulse.llm.common import stored
from adpulse.sources.tables import read_table


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, one row per piece with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size, digest and record type."""
    return warc.archive_round_trip(spark, read_table(spark, source_dir, "pages")).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, forms, comments and other furniture."""
    return html_extract.extract_main_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontamination.contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def private_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = private_data.find_private_data(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", *map(number, private_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that also occur earlier."""
    kept = repeated_text.without_repeated_text(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words per language that hold together most."""
    return collocations.mine_collocations(read_table(spark, source_dir, "documents"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a training mix of all sources takes, repeats counted."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", curriculum.word_count("text").alias("size"))
    order = stored(curriculum.mixed_order(docs), "training-order")
    taken = order.groupBy("doc_number", "doc.doc_id", "doc.size", "source_size", "target").agg(F.sum("words").alias("taken"))
    return taken.drop("doc_number")
