"""Approximate nearest neighbours by cosine on robust-pruned directed graphs, one per shard.

Greedy searches from a common entry point propose each vector's neighbours.
Pruning keeps the nearest and drops those that lie nearer to a kept one, by a
relaxed margin, so that the edges stay diverse.  A beam search then answers
queries on every shard, and the best answers of all shards are kept.  A shard no
larger than the beam is compared whole.  Each query visits every shard, so shards
should be as large as a task's memory and time allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import stored

DEGREE, BUILD_BEAM, SEARCH_BEAM, EXPAND, RELAXATION, BATCH = 24, 40, 96, 4, 1.2, 512


def beam_search(graph: np.ndarray, x: np.ndarray, queries: np.ndarray, entry: int, beam: int) -> np.ndarray:
    """Node numbers of the ``beam`` most similar nodes met for each query, nearest first (-1: none).

    ``x`` and ``queries`` are unit vectors; ``graph`` has a row of neighbours per node (-1: none).
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), dtype=bool)  # the last column stands for -1
    seen[:, [entry, -1]] = True
    pool = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    done = np.ones((len(queries), beam), dtype=bool)
    pool[:, 0], near[:, 0], done[:, 0] = entry, queries @ x[entry], False
    while not done.all():
        at = np.argsort(np.where(done, np.inf, -near), axis=1, kind="stable")[:, :EXPAND]
        node = np.where(done[rows, at], -1, pool[rows, at])
        done[rows, at] = True
        found = np.where(node[:, :, None] >= 0, graph[node], -1).reshape(len(queries), -1)
        found = np.sort(found, axis=1)
        fresh = ~seen[rows, found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        score = np.where(fresh, np.einsum("qnd,qd->qn", x[found], queries), -np.inf)
        pool, near = np.concatenate([pool, found], axis=1), np.concatenate([near, score], axis=1)
        done = np.concatenate([done, ~fresh], axis=1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        pool, near, done = pool[rows, best], near[rows, best], done[rows, best]
    return np.where(np.isfinite(near), pool, -1)


def robust_prune(x: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each node out of its row of candidates (-1: none)."""
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    usable = (candidates >= 0) & (candidates != nodes[:, None])
    usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    vectors = x[candidates]
    distance = 1 - np.einsum("ncd,nd->nc", vectors, x[nodes])
    between = 1 - np.einsum("ncd,ned->nce", vectors, vectors)
    out = np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        pick = np.where(usable, distance, np.inf).argmin(axis=1)
        alive = usable[rows, pick]
        if not alive.any():
            break
        out[:, k] = np.where(alive, candidates[rows, pick], -1)
        usable &= RELAXATION * between[rows, pick] > distance
        usable[rows, pick] = False
    return out


def build_graph(x: np.ndarray, passes: int = 2) -> tuple[np.ndarray, int]:
    """Neighbour lists of the unit vectors ``x`` and the entry point, the vector nearest to their mean."""
    if len(x) == 1:
        return np.full((1, DEGREE), -1), 0
    random = np.random.default_rng(len(x))
    graph = random.integers(0, len(x), (len(x), DEGREE))
    entry = int((x @ x.mean(axis=0)).argmax())
    for _ in range(passes):
        for nodes in np.array_split(random.permutation(len(x)), -(-len(x) // BATCH)):
            met = beam_search(graph, x, x[nodes], entry, BUILD_BEAM)
            graph[nodes] = robust_prune(x, nodes, np.concatenate([met, graph[nodes]], axis=1))
            # the new neighbours get an edge back; full lists are pruned anew
            to, back = graph[nodes].ravel(), np.repeat(nodes, DEGREE)
            to, back = to[to >= 0], back[to >= 0]
            order = np.argsort(to, kind="stable")
            to, back = to[order], back[order]
            heads, first, count = np.unique(to, return_index=True, return_counts=True)
            extra = np.full((len(heads), min(int(count.max()), 2 * DEGREE)), -1)
            slot = np.arange(len(to)) - np.repeat(first, count)
            fits = slot < extra.shape[1]
            extra[np.repeat(np.arange(len(heads)), count)[fits], slot[fits]] = back[fits]
            graph[heads] = robust_prune(x, heads, np.concatenate([graph[heads], extra], axis=1))
    return graph, entry


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def best_nodes(graph: np.ndarray, x: np.ndarray, queries: np.ndarray, entry: int, wanted: int) -> np.ndarray:
    """Node numbers of the ``wanted`` most similar nodes found for each query, nearest first (-1: none)."""
    beam = max(SEARCH_BEAM, wanted)
    if len(x) <= beam:
        return np.argsort(-(queries @ x.T), axis=1, kind="stable")[:, :wanted]
    return beam_search(graph, x, queries, entry, beam)[:, :wanted]


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 5, shard_rows: int = 16_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows found nearest to each query among all other rows.

    ``vectors`` has ``vec_id, embedding``.  ``score`` is the cosine of the original vectors in double precision;
    ties go to the smaller vec_id.  Null and zero vectors and those with null or non-finite components take no part,
    nor do rows without vec_id.  Equal vectors are one node of the graph, however many there are.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")).where(
        is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    ).dropDuplicates(["vec_id"])
    # k + 1 holders of a vector are enough for every query, itself one of them or not
    holder = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = usable.withColumn("holder", F.row_number().over(holder)).where(F.col("holder") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = stored(nodes, "distinct-vectors")
    shards = max(1, -(-nodes.count() // shard_rows))
    rows = nodes.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "ids", "embedding")
    asked = usable.where("is_query").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), F.array("vec_id").alias("ids"), "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, parts, graph, unit, short = None, [], [], None, None, None
        for batch in batches:
            numbers, kinds = np.array(batch["shard"]), np.array(batch["is_query"].to_pylist(), dtype=bool)
            edges = np.flatnonzero(np.concatenate([[True], (numbers[1:] != numbers[:-1]) | (kinds[1:] != kinds[:-1])])) if len(numbers) else []
            for a, b in zip(edges, [*edges[1:], len(numbers)], strict=True):
                values = np.array(batch["embedding"].slice(a, b - a).to_pylist(), dtype=np.float64)
                held = batch["ids"].slice(a, b - a).to_pylist()
                if numbers[a] != shard:
                    shard, ids, parts, graph = numbers[a], [], [], None
                if not kinds[a]:
                    ids += held
                    parts.append(values)
                    continue
                if not ids:
                    continue  # a shard without vectors
                if graph is None:
                    unit = unit_vectors(np.concatenate(parts))
                    short, parts = unit.astype(np.float32), []
                    graph = build_graph(short)
                for first in range(0, len(values), BATCH):
                    q, own = values[first : first + BATCH], held[first : first + BATCH]
                    q_unit = unit_vectors(q)
                    met = best_nodes(graph[0], short, q_unit.astype(np.float32), graph[1], 4 * k)
                    score = np.einsum("qnd,qd->qn", unit[met], q_unit)
                    out = [(o[0], v, s) for o, row, line in zip(own, met, score, strict=True) for n, s in zip(row, line, strict=True) if n >= 0 for v in ids[n] if v != o[0]]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    together = rows.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "is_query")
    answers = together.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def unit_vectors(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so that squares neither overflow nor vanish."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))
