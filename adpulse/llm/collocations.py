"""Phrases whose words keep company more often than chance, mined in partitions.

A phrase that occurs ``min_count`` times in the corpus occurs at least
``min_count / SHARDS`` times in one of ``SHARDS`` parts of it.  The first pass mines each
part completely at that lower support.  The second counts every phrase that
some part found frequent over all texts, by its words, so the counts are exact.

What the first pass finds is kept as marks in a bit table of fixed size: a wrong
mark only means that a rare phrase is counted in vain.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import stored
from adpulse.llm.hashing import BASE, RangeHashes, mixed
from adpulse.llm.marks import PACKED, bucket_bits, mark_frequent, marked, packed

SHARDS = 3
CHUNK_CHARS = 4 << 20
#: Hashes that a task gathers before it combines equal ones.
GATHERED = 4 << 20
#: Characters a word takes with the space behind it, about.
WORD_CHARS = 6
#: A to Z become lower-case, tabs spaces, and whatever ends a piece a line feed.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class Phrases:
    """The phrases in ``texts``; none crosses the end of a piece or of a text."""

    def __init__(self, texts: list[str], lang: str):
        self.data = b"\n" + re.sub(rb"  +", b" ", "\n".join(texts).encode("utf-8", "surrogatepass").translate(LETTERS)) + b"\n"
        flat = np.frombuffer(self.data, dtype=np.uint8)
        gap = (flat == 32) | (flat == 10)
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(flat == 10, dtype=np.int32)[self.starts]
        self.words = RangeHashes(flat).of(self.starts, self.ends) ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass")))

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``size`` words."""
        n = max(0, len(self.words) - size + 1)
        value = self.words[:n]
        for k in range(1, size):
            value = mixed(value * np.uint64(BASE) + self.words[k : n + k])
        first = np.flatnonzero(self.piece[:n] == self.piece[size - 1 : size - 1 + n])
        return first, value[first]

    def text(self, first: int, size: int) -> str:
        return self.data[self.starts[first] : self.ends[first + size - 1]].decode("utf-8", "surrogatepass")


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    """The phrases of a task's texts, one language and a few megabytes at a time."""
    waiting: defaultdict[str, list[str]] = defaultdict(list)
    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if text:
                waiting[lang].append(text)
                held += len(text)
            if held >= CHUNK_CHARS:
                yield from ((k, Phrases(v, k)) for k, v in waiting.items())
                waiting.clear()
                held = 0
    yield from ((k, Phrases(v, k)) for k, v in waiting.items())


def frequent_somewhere(docs: DataFrame, max_words: int, min_count: int) -> np.ndarray:
    """Marks of the phrases that reach their share of ``min_count`` in one part of the corpus."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = bucket_bits(chars * max_words // WORD_CHARS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        parts, held = [], 0
        for _, phrases in by_language(batches):
            found = [phrases.of_size(size)[1] for size in range(1, max_words + 1)]
            parts += found
            held += sum(map(len, found))
            if held >= GATHERED:
                yield packed(np.concatenate(parts), bits, shard)
                parts, held = [], 0
        if held:
            yield packed(np.concatenate(parts), bits, shard)

    return mark_frequent(docs.mapInArrow(gather, PACKED), bits, -(-min_count // SHARDS))


def phrase_counts(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang, size, phrase, n``: exact counts of all phrases of at least ``min_count``; under size 0 all words of a language."""
    table = docs.sparkSession.sparkContext.broadcast(frequent_somewhere(docs, max_words, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases in by_language(batches):
            rows = [(0, "", len(phrases.words))]
            for size in range(1, max_words + 1):
                first, value = phrases.of_size(size)
                hit = marked(table.value, value)
                _, index, n = np.unique(value[hit], return_index=True, return_counts=True)
                rows += [(size, phrases.text(k, size), c) for k, c in zip(first[hit][index].tolist(), n.tolist(), strict=True)]
            sizes, texts, counts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(sizes, pa.int32()), pa.array(texts), pa.array(counts, pa.int64())], ["lang", "size", "phrase", "n"])

    counted = docs.mapInArrow(count, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where((F.col("n") >= min_count) | (F.col("size") == 0)), "phrase-counts")


#: The square of ``a`` over ``l`` times ``r`` in millionths, rounded down; decimals keep it exact.
SCORE = "(cast(a as decimal(18, 0)) * cast(a as decimal(18, 0)) * 1000000) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
#: Every run of two or more words within a phrase, but the phrase itself.
INNER = """flatten(transform(sequence(2, size - 1), m ->
    transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"""


def weakest_cut(counts: DataFrame) -> DataFrame:
    """``lang, size, phrase, a, l, r, score`` of every phrase of two or more words in ``counts``.

    A phrase can be cut after any of its words; ``l`` and ``r`` count the two parts at the cut with the lowest
    score, the first of equals.
    """
    parts = counts.select("lang", F.col("phrase").alias("part"), "n")
    cuts = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "n": name}), ["lang", side])
    scored = cuts.select("lang", "size", "phrase", "a", F.struct(F.expr(SCORE).alias("score"), "k", "l", "r").alias("cut"))
    return scored.groupBy("lang", "size", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "size", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, *, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to ``max_words`` words of each language.

    ``docs`` has ``lang`` (null: ``und``) and ``text``.  A phrase lies within a piece between stops, commas, colons,
    question and exclamation marks and line breaks, and occurs ``a`` times, ``min_count`` at least; ``n`` is the number
    of words in its language.  A phrase is left out if a longer one that holds it is at least ``covered_percent`` as
    frequent.  Null and empty texts have no phrases, repeated rows count each time; no rows give an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    counts = phrase_counts(texts, max_words, min_count)
    longer = counts.where("size > 2").select("lang", F.explode(F.expr(INNER)).alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = weakest_cut(counts).join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered_percent} * a")
    left = stored(left.drop("longer"), "collocations")
    # The best of each share of a language first, so that no task ranks a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = left.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    share = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(f"rank <= {top}")
    ranked = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(f"rank <= {top}")
    words = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
