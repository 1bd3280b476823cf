"""Benchmark passages in documents: a prefix-filtered join with exact verification.

An item's windows of consecutive words are the sets to find.  A document can
hold a whole window only if it holds the window's rarest word, so that word
alone (its prefix in rare-first order) is joined; word positions bound where
the window would lie, and the words there are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import fits_broadcast, join_back, keyed_rows, stored, with_row_key

#: Between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order, in their own case."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, start, window``: every run of ``size`` words (the whole item if it has fewer, but some)."""
    words = items.select("item_id", words_of(F.translate("text", UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", "start", F.slice("words", F.col("start") + 1, size).alias("window"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with ``anchor``, the place in the window of the word rarest in ``docs``, and ``key``, that word."""
    places = windows.select("window", F.posexplode("window").alias("anchor", "word")).withColumn("key", F.lower("word"))
    vocabulary = stored(places.select("key").distinct(), "window-words")
    if fits_broadcast(vocabulary, F.octet_length("key") + 16):
        vocabulary = F.broadcast(vocabulary)
    seen = docs.select(F.explode(words_of(F.col("text"))).alias("word")).select(F.lower("word").alias("key")).join(vocabulary, "key").groupBy("key").count()
    ranked = places.join(stored(seen, "word-counts"), "key", "left")
    rarest = ranked.groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "key", "anchor")).alias("rarest"))
    return windows.join(rarest, "window").select("item_id", "window", "rarest.key", "rarest.anchor")


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Where windows of ``items`` (``item_id, text``) occur in ``docs`` (``doc_id, text, text_key``).

    One row per document text, place and length: ``first_word`` (from 0), ``n_words`` and the sorted ``item_ids``.
    """
    windows = item_windows(items, size).groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("item_id"))
    anchors = stored(rarest_words(docs, stored(windows, "windows")).withColumnRenamed("item_id", "item_ids"), "anchors")
    at = docs.select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
    at = at.select("doc_id", "text_key", "words", F.posexplode("words").alias("place", "word")).withColumn("key", F.lower("word"))
    if fits_broadcast(anchors, F.octet_length(F.array_join("window", " ")) + 16 * F.size("item_ids") + 64):
        anchors, before = F.broadcast(anchors), F.lit(0)
    else:  # both sides are shuffled: each word then travels with its neighbourhood only
        before = F.greatest(F.col("place") - size + 1, F.lit(0))
        at = at.withColumn("words", F.slice("words", before + 1, 2 * size - 1))
    first = F.col("place") - F.col("anchor")
    found = at.join(anchors, "key").where(first >= 0).where(
        F.translate(F.array_join(F.slice("words", F.greatest(first - before, F.lit(0)) + 1, F.size("window")), " "), UPPER, LOWER) == F.array_join("window", " ")
    )
    return found.select("doc_id", "text_key", first.alias("first_word"), F.size("window").alias("n_words"), "item_ids")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs``.

    ``n_hit`` counts words inside any occurrence of a window of ``items``; ``item_ids`` are the items with
    occurring windows, sorted as strings.  Null and empty texts have no words; repeated rows get equal results;
    items without words, and a null text, match nothing.
    """
    keyed = with_row_key(docs)
    found = find_passages(keyed, items, size)
    spans = F.sort_array(F.collect_set(F.struct("first_word", (F.col("first_word") + F.col("n_words")).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["first_word"]), F.lit(0))).alias("n")),
        lambda a: a["n"],
    )
    ids = F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("item_ids"))), lambda x: x.cast("string")))
    hits = found.groupBy("doc_id", "text_key").agg(covered.alias("n_hit"), ids.alias("item_ids"))
    counted = keyed.select("doc_id", "text_key", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return join_back(counted, hits).select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def without_benchmark(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of ``items``, with all their columns.

    Null and empty texts stay; of repeated rows all stay or none.
    """
    hit = find_passages(with_row_key(docs), items, size).select("doc_id", "text_key").distinct()
    return join_back(keyed_rows(docs), stored(hit, "contaminated"), "left_anti").select("row.*")
