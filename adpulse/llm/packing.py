"""Packing of documents into training sequences by Karmarkar-Karp multiway differencing.

Every task tokenizes its own documents and packs them block by block, so nothing
is shuffled and memory is bounded by a block, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from adpulse.llm.tokens import encoder

#: A run of one document's tokens: (document number, first token, tokens).
Piece = tuple[int, int, int]


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of near-equal total size; groups of item numbers.

    Each item starts as a partial partition with one filled group.  The two partitions with the
    largest imbalance are merged again and again, the fullest groups of one with the emptiest of the
    other, until one partition is left.
    """
    left, right = [], []  # children of merged groups; groups below len(sizes) are single items
    # (minus imbalance, tie-break, sums of the filled groups from the fullest on, those groups)
    heap = [(-size, item, np.array([size]), np.array([item])) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, a, a_group = heapq.heappop(heap)
        _, _, b, b_group = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)  # filled groups that don't find an empty one
        keep_a, keep_b = len(a) - shared, len(b) - shared
        merged = a[keep_a:] + b[keep_b:][::-1]
        first = len(sizes) + len(left)
        left.extend(a_group[keep_a:].tolist())
        right.extend(b_group[keep_b:][::-1].tolist())
        sums = np.concatenate([a[:keep_a], b[:keep_b], merged])
        groups = np.concatenate([a_group[:keep_a], b_group[:keep_b], np.arange(first, first + shared)])
        order = np.argsort(-sums, kind="stable")
        sums, groups = sums[order], groups[order]
        least = int(sums[-1]) if len(sums) == windows else 0
        serial += 1
        heapq.heappush(heap, (least - int(sums[0]), serial, sums, groups))
    out = []
    for group in heap[0][3].tolist() if heap else []:
        items, stack = [], [group]
        while stack:
            g = stack.pop()
            if g < len(sizes):
                items.append(g)
            else:
                stack += [left[g - len(sizes)], right[g - len(sizes)]]
        out.append(items)
    return out


def pack_block(lengths: list[int], capacity: int, spare: float = 0.004) -> list[list[Piece]]:
    """Sequences of pieces, none over ``capacity`` tokens, that hold every token of a block once.

    Documents give their full windows first.  The rests are differenced into as many windows as their
    tokens need; while a window is over capacity the count rises, by a share of ``spare`` at most.  What
    then still exceeds a window is cut off and moved into the gaps of others.
    """
    packed: list[list[Piece]] = []
    items: list[list[Piece]] = []
    small: list[Piece] = []
    small_size = 0
    for doc, length in enumerate(lengths):
        full = length // capacity
        packed += [[(doc, k * capacity, capacity)] for k in range(full)]
        rest = length - full * capacity
        if rest >= capacity // 8:
            items.append([(doc, full * capacity, rest)])
        elif rest:  # very small ones travel together, so that their number doesn't matter
            small.append((doc, full * capacity, rest))
            small_size += rest
            if small_size >= capacity // 8:
                items.append(small)
                small, small_size = [], 0
    if small:
        items.append(small)
    if not items:
        return packed
    sizes = [sum(p[2] for p in item) for item in items]
    windows = -(-sum(sizes) // capacity)
    most = windows + int(spare * windows)
    while True:
        groups = difference(sizes, windows)
        if windows >= most or max(sum(sizes[i] for i in g) for g in groups) <= capacity:
            break
        windows += 1
    sequences: list[list[Piece]] = [[] for _ in range(windows)]
    room = [capacity] * windows
    overflow: list[Piece] = []
    for k, group in enumerate(groups):
        for piece in (p for i in group for p in items[i]):
            fits = min(room[k], piece[2])
            if fits:
                sequences[k].append((piece[0], piece[1], fits))
                room[k] -= fits
            if piece[2] > fits:
                overflow.append((piece[0], piece[1] + fits, piece[2] - fits))
    gap = 0
    for doc, start, length in overflow:
        while length:
            while not room[gap]:
                gap += 1
            fits = min(room[gap], length)
            sequences[gap].append((doc, start, fits))
            room[gap] -= fits
            start, length = start + fits, length - fits
    return packed + [s for s in sequences if s]


PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length long, token_ids binary"


def pack_documents(docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 1, block_windows: int = 256) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its text's ids and then ``end_id``; a null or empty text has that id alone.  ``start`` counts
    the document's ids before the piece, ``offset`` those before it in its sequence, where pieces follow without
    gaps.  ``token_ids`` are little-endian unsigned 32-bit numbers; ``sequence_length`` is the sequence's filled
    length.  Repeated rows are packed as often as they occur.  Each task numbers its sequences in a range of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        ids, tokens, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            rows: list[tuple] = []
            for pieces in pack_block([len(t) for t in tokens], capacity):
                offset, filled = 0, sum(p[2] for p in pieces)
                for doc, start, length in pieces:
                    rows.append((ids[doc], start, length, len(tokens[doc]), sequence, offset, filled, tokens[doc][start : start + length].tobytes()))
                    offset += length
                sequence += 1
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 7 else pa.int64()) for k, c in enumerate(columns)], [c.split()[0] for c in PACKED.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc_id)
                tokens.append(np.array([*(encode(text) if text else ()), end_id], dtype="<u4"))
                size += len(tokens[-1])
                if size >= block_windows * capacity:
                    yield flush()
                    ids, tokens, size = [], [], 0
        if tokens:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)
