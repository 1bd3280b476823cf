"""Long repeated passages across documents, found with sorted arrays of string hashes.

Strings are grouped by content: each string of ``length`` bytes has one anchor,
the least hash among its short substrings, and equal strings have equal anchors.
Neighbouring strings that share their anchor form a run.  Runs meet by anchor,
so every task holds an index of its own over a share of the anchors.

Most repeats are runs whose whole text recurs.  Only where runs with one anchor
differ are their texts compared: the strings of batches in document order are
hashed and sorted, looked up in the levels built so far, and small levels merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import fits_broadcast, stored
from adpulse.llm.hashing import RangeHashes

ANCHOR_BYTES = 32
PLACE_BITS = np.uint64(24)
RUNS = "anchor long, content long, doc_id long, start long, n long, repeated boolean"


def runs_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash of the whole content, first start and number of starts of each run in ``data``."""
    strings = len(data) - length + 1
    if strings <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    hashes = RangeHashes(data)
    short = hashes.of_length(ANCHOR_BYTES)
    window = length - ANCHOR_BYTES + 1
    # leftmost least value of each window: the place breaks ties between the high bits
    ranked = (short >> PLACE_BITS << PLACE_BITS) | (np.arange(len(short), dtype=np.uint64) & np.uint64((1 << int(PLACE_BITS)) - 1))
    padded = np.full(-(-len(short) // window) * window, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(short)] = ranked
    blocks = padded.reshape(-1, window)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[:strings], forward[window - 1 : window - 1 + strings])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(starts, append=strings)
    place = (least[starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    place += (starts - place + (1 << int(PLACE_BITS)) - 1) >> int(PLACE_BITS) << int(PLACE_BITS)  # texts longer than the place bits count
    return short[place], hashes.of(starts, starts + sizes + length - 1), starts, sizes


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def text_runs(docs: DataFrame, length: int) -> DataFrame:
    """``RUNS`` of all documents.  Of equal runs in a batch only the first still has to meet others; the rest are ``repeated``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = np.array(batch["doc_id"].to_pylist(), dtype=np.int64), batch["text"].to_pylist()
            order = np.argsort(ids, kind="stable")
            parts = [runs_of(utf8(texts[k]), length) for k in order]
            if not parts:
                continue
            anchor, content, start, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            doc = np.repeat(ids[order], [len(x[0]) for x in parts])
            by = np.argsort(content, kind="stable")  # stable: earlier places stay first
            fresh = np.ones(len(by), dtype=bool)
            fresh[1:] = content[by][1:] != content[by][:-1]
            first = by[np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))]
            repeated = np.zeros(len(by), dtype=bool)
            repeated[by] = (doc[by] != doc[first]) | (start[by] != start[first])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), doc, start, n, repeated)], [c.split()[0] for c in RUNS.split(", ")])

    return docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text").mapInArrow(build, RUNS)


class StringLevels:
    """Sorted hashes of the strings seen so far, each level at least twice the next one's size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def scan(self, strings: np.ndarray) -> np.ndarray:
        """Which of ``strings`` (hashes, in order of place) occurred before; then adds them."""
        order = np.argsort(strings, kind="stable")
        batch = strings[order]
        seen = np.concatenate([[False], batch[1:] == batch[:-1]])
        for level in self.levels:
            at = np.searchsorted(level, batch)
            seen |= level[np.minimum(at, len(level) - 1)] == batch
        out = np.zeros(len(strings), dtype=bool)
        out[order] = seen
        new = batch[~seen]
        while self.levels and len(self.levels[-1]) < 2 * len(new):
            new = np.concatenate([self.levels.pop(), new])
            new.sort(kind="stable")
        if len(new):
            self.levels.append(new)
        return out


def compared_runs(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, end``: repeated strings in ``runs``, found by comparing their texts."""
    wanted = stored(runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs")), "runs-to-compare")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                rows += [(r["anchor"], doc_id, r["start"], data[r["start"] : r["start"] + r["n"] + length - 1]) for r in runs]
            anchor, doc, start, text = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(text, pa.binary())], ["anchor", "doc_id", "start", "content"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = StringLevels()
        for batch in batches:
            texts = batch["content"].to_pylist()
            if not texts:
                continue
            strings = np.concatenate([RangeHashes(np.frombuffer(x, dtype=np.uint8)).of_length(length) for x in texts])
            sizes = np.array([len(x) - length + 1 for x in texts])
            doc, start = (np.repeat(np.array(batch[c]), sizes) for c in ("doc_id", "start"))
            start = start + np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(index.scan(strings))
            if len(hit):
                doc, start = doc[hit], start[hit]
                new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(hit)) - 1
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[first], start[first], start[last] + length)], ["doc_id", "start", "end"])

    texts = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    joined = texts.join(F.broadcast(wanted) if fits_broadcast(wanted, 32 * F.size("runs") + 32) else wanted, "doc_id")
    contents = joined.mapInArrow(cut, "anchor long, doc_id long, start long, content binary")
    return contents.repartition("anchor").sortWithinPartitions("doc_id", "start").mapInArrow(scan, "doc_id long, start long, end long")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, spans`` of documents with repeated text: maximal byte ranges ``(start, end)``, sorted.

    A byte is in a span if a string of ``length`` bytes around it also starts earlier: in a document with a
    smaller doc_id, or further up in the same one.  Matches do not cross documents.  A null doc_id counts as the smallest.
    """
    runs = text_runs(docs, length).repartition("anchor")
    place = F.struct("doc_id", "start")
    equal, anchored = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    judged = runs.select(
        "*", (F.col("repeated") | (place > F.min(place).over(equal))).alias("known"), (F.min("content").over(anchored) != F.max("content").over(anchored)).alias("mixed")
    ).where("known or mixed")
    judged = stored(judged.drop("content", "repeated"), "text-runs")
    known = judged.where("known").select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    compared = compared_runs(docs, judged.where("mixed and not known").dropDuplicates(["doc_id", "start"]), length)
    ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    return known.unionByName(compared).groupBy("doc_id").agg(ranges.alias("ranges")).mapInArrow(merge_ranges, "doc_id long, spans array<struct<start:long,end:long>>")


def merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Touching and overlapping ranges of each document joined."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        out = []
        for ranges in batch["ranges"].to_pylist():
            merged: list[dict] = []
            for r in ranges:
                if merged and r["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], r["end"])
                else:
                    merged.append(r)
            out.append(merged)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, kind)], ["doc_id", "spans"])


def without_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs``: its UTF-8 size, the repeated ranges and the bytes left.

    Null and empty texts have no bytes; rows repeated under one doc_id are judged as one document.  ``spans`` is empty without repeats.
    """
    spans = stored(repeated_spans(docs, length), "repeated-spans")
    spans = F.broadcast(spans) if fits_broadcast(spans, 24 * F.size("spans") + 32) else spans

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, size = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, at, parts = (text or "").encode("utf-8", "surrogatepass"), 0, []
                for s in spans or ():
                    parts.append(data[at : s["start"]])
                    at = s["end"]
                kept.append(b"".join([*parts, data[at:]]))
                size.append(len(data))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), batch["spans"], pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("key")).join(spans.withColumnRenamed("doc_id", "key"), "key", "left")
    cut_texts = texts.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return cut_texts.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")))
