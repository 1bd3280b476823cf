"""A bit table of fixed size that marks the hashes found often enough.

Tasks pack their hashes into sorted arrays, one per range of hash values; each
range is counted in one task.  A bit may stand for several hashes, so a mark can
be wrong, but a hash that was found often enough always has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLE_BITS = 27
PACKED = "bucket int, part int, hashes binary, counts binary"


def bucket_bits(hashes: int, most: int = 4 << 20) -> int:
    """How many leading bits deal ``hashes`` into ranges of about ``most``; there are 32 ranges at least."""
    return min(TABLE_BITS - 3, max(5, int(hashes // most).bit_length()))


def packed(values: np.ndarray, bits: int, part: int = 0) -> pa.RecordBatch:
    """``values`` as rows of ``PACKED``: per range, the distinct ones and how often each occurs."""
    values, counts = np.unique(values, return_counts=True)
    cuts = np.searchsorted(values, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    rows = [(k, v.tobytes(), n.astype(np.uint32).tobytes()) for k, (v, n) in enumerate(zip(np.split(values, cuts), np.split(counts, cuts), strict=True)) if len(v)]
    bucket, hashes, numbers = zip(*rows, strict=True) if rows else ((), (), ())
    columns = [pa.array(bucket, pa.int32()), pa.array([part] * len(rows), pa.int32()), pa.array(hashes, pa.binary()), pa.array(numbers, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "part", "hashes", "counts"])


def summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``values`` in order, with the sum of the ``counts`` of each."""
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[first], np.add.reduceat(counts[order], first)


def mark_frequent(rows: DataFrame, bits: int, support: int) -> np.ndarray:
    """The table that marks every hash with a count of at least ``support`` within one part; ``rows`` are ``PACKED``."""

    def mark(table: pa.Table) -> pa.Table:
        hit = np.zeros(1 << (TABLE_BITS - bits), dtype=bool)
        parts = table["part"].to_numpy()
        for part in np.unique(parts):
            of_part = table.filter(pa.array(parts == part))
            hashes, counts = (np.concatenate([np.frombuffer(x.as_buffer(), dtype=t) for x in of_part[c]]) for c, t in (("hashes", np.uint64), ("counts", np.uint32)))
            values, numbers = summed(hashes, counts.astype(np.int64))
            hit[(values[numbers >= support] >> np.uint64(64 - TABLE_BITS)).astype(np.int64) & (len(hit) - 1)] = True
        return pa.table({"bucket": table["bucket"][:1], "bits": pa.array([np.packbits(hit).tobytes()], pa.binary())})

    out = np.zeros((1 << bits, 1 << (TABLE_BITS - bits - 3)), dtype=np.uint8)
    for row in rows.groupBy("bucket").applyInArrow(mark, "bucket int, bits binary").toLocalIterator():
        out[row["bucket"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.ravel()


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` have a mark in ``table``."""
    place = values >> np.uint64(64 - TABLE_BITS)
    return (table[(place >> np.uint64(3)).astype(np.int64)] << (place & np.uint64(7)).astype(np.uint8)) & 128 > 0
