"""Stretches of words that repeat with a period, found with string synchronising sets.

A synchronising set holds positions that depend only on the words right after
them, so the same words have their positions in the same places.  If a stretch
has period ``p``, two positions ``p`` apart see equal words; such pairs propose
the periods, and comparing hashes gives each stretch its full extent.  One set
per power of two serves the periods of its size.

Where the words already repeat with a far smaller period there is nothing to
hold on to, and the set has no positions.  Those regions are known from the
smaller scales.  Where two of them with the same content meet, they propose the
periods that the sets can't see.

The words of many texts lie in one array, a value of its own behind each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.hashing import RangeHashes

CHUNK_CHARS = 4 << 20
NOWHERE = np.iinfo(np.uint64).max


def sliding_min(values: np.ndarray, window: int) -> np.ndarray:
    """Least value of every ``window`` neighbours, by doubling."""
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (window - width)], values[window - width :])


class Sequence:
    """Finds all runs of ``values``: maximal ranges of at least two periods."""

    def __init__(self, values: np.ndarray, longest: int):
        self.values = values
        self.hashes = RangeHashes(values)
        self.steps = [1 << k for k in reversed(range(longest.bit_length()))]

    def same(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` values from ``a`` equal those from ``b``; False where either leaves the array."""
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + size < len(self.hashes.sums))
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        size = min(size, len(self.values))
        return inside & (self.hashes.of(a, a + size) == self.hashes.of(b, b + size))

    def extended(self, first: np.ndarray, period: np.ndarray) -> np.ndarray:
        """``start, end, period`` of the range around ``first`` in which values ``period`` apart are equal, if it is long enough."""
        after, before = np.zeros_like(first), np.zeros_like(first)
        for step in self.steps:
            after += step * self.same(first + after, first + period + after, step)
            before += step * self.same(first - before - step, first + period - before - step, step)
        start, end = first - before, first + period + after
        runs = np.stack([start, end, period], axis=1)[end - start >= 2 * period]
        return np.unique(runs, axis=0)

    def adjacent(self, period: int) -> np.ndarray:
        """Runs of one small ``period``, by comparing all values directly."""
        equal = np.concatenate([[False], self.values[period:] == self.values[:-period], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        start, end = edges[::2], edges[1::2] + period
        return np.stack([start, end, np.full(len(start), period)], axis=1)[end - start >= 2 * period]

    def synchronised(self, scale: int, reach: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``first, period`` of equal contexts 3 to 6 times ``scale`` apart within the first ``reach`` values."""
        sums, down = self.hashes.sums[: reach + 1], self.hashes.down
        windows = (sums[scale:] - sums[:-scale]) * down[: len(sums) - scale]
        periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 0] + scale <= reach)]
        cover = np.zeros(len(windows) + 1, dtype=np.int32)
        np.add.at(cover, periodic[:, 0], 1)
        np.add.at(cover, np.minimum(periodic[:, 1] - scale + 1, len(windows)), -1)
        windows *= np.uint64(0xD6E8FEB86659FD93)
        windows ^= windows >> np.uint64(32)
        windows[np.cumsum(cover[:-1]) > 0] = NOWHERE
        least = sliding_min(windows, scale + 1)
        at = np.flatnonzero((least != NOWHERE) & ((windows[: len(least)] == least) | (windows[scale:] == least)))
        context = self.hashes.of(at, at + 2 * scale)
        order = np.lexsort((at, context))
        at, context = at[order], context[order]
        first, period = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for k in range(1, len(at)):
            gap = at[k:] - at[:-k]
            near = (context[k:] == context[:-k]) & (gap < 6 * scale)
            if not near.any():
                break
            near &= gap >= 3 * scale
            first.append(at[:-k][near])
            period.append(gap[near])
        return np.concatenate(first), np.concatenate(period)

    def meeting(self, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``first, period`` where two highly periodic regions with the same content meet."""
        long = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= 3 * scale - 1)]
        long = long[np.lexsort((long[:, 0], long[:, 2]))]
        first, period = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        touching = (long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 1]) & (long[1:, 0] > long[:-1, 0])
        for (start, end, small), (other, other_end, _) in zip(long[:-1][touching].tolist(), long[1:][touching].tolist(), strict=True):
            places = np.arange(end - 2 * small + 1, end - small + 1)
            alike = places[self.same(places, np.full(small, other), small)]
            if len(alike):
                most = min(6 * scale - 1, other - start, min(end - start, other_end - other) + small)
                gap = np.arange(other - int(alike[0]), most + 1, small)
                gap = gap[gap >= 3 * scale]
                first.append(other - gap)
                period.append(gap)
        return np.concatenate(first), np.concatenate(period)

    def runs(self, reach_of: dict[int, int]) -> np.ndarray:
        """``start, end, period`` of all runs, with their smallest periods; ``reach_of`` has the values to search at each scale."""
        found = [self.adjacent(1), self.adjacent(2)]
        for scale, reach in reach_of.items():
            known = np.concatenate(found)
            pairs = [np.concatenate(x) for x in zip(self.synchronised(scale, reach, known), self.meeting(scale, known), strict=True)]
            found.append(self.extended(*pairs))
        out = np.concatenate(found)
        out = out[np.lexsort((out[:, 2], out[:, 1], out[:, 0]))]
        smallest = np.ones(len(out), dtype=bool)
        smallest[1:] = (out[1:, :2] != out[:-1, :2]).any(axis=1)
        return out[smallest]


def runs_of_texts(texts: list[list[bytes]], min_words: int) -> list[np.ndarray]:
    """``start, length, period`` of the runs in each of ``texts``, lists of words."""
    none = np.zeros((0, 3), dtype=np.int64)
    out = [none] * len(texts)
    # Longest first: what a scale needs to search is then always a first part of the array.
    order = [k for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])) if len(texts[k]) >= max(min_words, 2)]
    if not order:
        return out
    sizes = np.array([len(texts[k]) for k in order])
    data = np.frombuffer(b" ".join(b" ".join(texts[k]) for k in order), dtype=np.uint8)
    spaces = np.flatnonzero(data == 32)
    words = RangeHashes(data).of(np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]]))
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    values = np.random.default_rng(len(words)).integers(0, NOWHERE, begins[-1], dtype=np.uint64)
    values[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = words
    reach_of, scale = {}, 1
    while sizes[0] >= 6 * scale:
        reach_of[scale] = int(begins[np.searchsorted(-sizes, -6 * scale, side="right")])
        scale *= 2
    runs = Sequence(values, int(sizes[0])).runs(reach_of)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(min_words, 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    found = np.stack([runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    for place, part in zip(np.unique(text), np.split(found, np.flatnonzero(np.diff(text)) + 1), strict=False):
        out[order[place]] = part
    return out


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` without those that any run repeats after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def find_periodic_runs(docs: DataFrame, *, min_words: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` lists ``start, length, period`` of every stretch of at least ``min_words`` words and two periods in which words
    a period apart are the same, by start and period; a stretch is as long, and its period as small, as possible.
    ``collapsed`` is the text with each run cut to its first period, its words joined by one space.  Words lie between
    ASCII white space.  Null and empty texts have no runs and an empty ``collapsed``; repeated rows each get their own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held = 0, 0
            texts: list[list[bytes]] = []
            for k, text in enumerate(batch["text"].to_pylist(), 1):
                texts.append((text or "").encode("utf-8", "surrogatepass").split())
                held += len(text or "")
                if held < CHUNK_CHARS and k < batch.num_rows:
                    continue
                runs = runs_of_texts(texts, min_words)
                flat = np.concatenate(runs)
                fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(flat[:, c])) for c in range(3)], ["start", "length", "period"])
                offsets = pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32())
                kept = pa.array([collapsed(*x).decode("utf-8", "surrogatepass") for x in zip(texts, runs, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), pa.ListArray.from_arrays(offsets, fields), kept], ["doc_id", "runs", "collapsed"])
                start, held, texts = k, 0, []

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
