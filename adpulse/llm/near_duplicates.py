"""Near-duplicate documents: an n-gram Jaccard join with rare-first prefix filtering.

Two sets with a Jaccard similarity of ``t`` share one of their first
``n - ceil(t n) + 1`` shingles in any common order.  With rare shingles first,
few sets meet there.  Meeting sets pass length and positional bounds and are
then compared exactly, piece by piece.  Only the components of the link graph are wanted, so
sets that are already connected aren't compared again: large groups of near
copies take a number of comparisons in proportion to their size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import discard, fits_broadcast, small_batches, stored
from adpulse.llm.components import connected_components
from adpulse.llm.hashing import RangeHashes
from adpulse.llm.marks import PACKED, bucket_bits, mark_frequent, marked, packed

#: Buckets in which shingles are counted for their order; any order gives right results.
COUNTER_BITS = 22
#: Sets are compared in pieces of at most about this many shingles, so that long texts need no more memory at once.
PIECE = 256
#: Ranges of hashes in which the sizes of two sets are compared before their shingles are.
OUTLINE_BITS = 4


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words; of the whole text, if it has fewer, but some.

    Words lie between ASCII white space; the letters A to Z count as lower-case.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not parts:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(b" ".join(parts), dtype=np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
    run = min(words, len(parts))
    starts, ends = starts[: len(parts) - run + 1], ends[run - 1 :]
    return np.unique(RangeHashes(data).of(starts, ends))


def prefix_length(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` must be joined to meet every set at least ``percent`` similar."""
    return n - -(-percent * n // 100) + 1


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles of all documents by hash bucket: a fixed number of counters, whatever the corpus size.

    Each task counts into a table of its own, whose counters stop at 65,535; the tables are added up in blocks.
    """
    block = 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
        waiting, held = [], 0
        for batch in small_batches(batches):
            for text in batch["text"].to_pylist():
                waiting.append((shingles(text, words) >> np.uint64(64 - COUNTER_BITS)).astype(np.int32))
                held += len(waiting[-1])
                if held >= 1 << 21:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total)).astype(np.int32)
                    waiting, held = [], 0
        if held:
            total += np.bincount(np.concatenate(waiting), minlength=len(total)).astype(np.int32)
        blocks = np.minimum(total, 65_535).astype(np.uint16).reshape(-1, block)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(block, dtype=np.uint32)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), dtype=np.uint16)
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((1 << COUNTER_BITS) // block * block, dtype=np.uint32).reshape(-1, block)
    for row in docs.select("text").mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(add, "block int, counts binary").toLocalIterator():
        out[row["block"]] = np.frombuffer(row["counts"], dtype=np.uint32)
    return out.ravel()


def with_unit(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_unit``, which names a text: its doc_id, or a hash where one doc_id has several texts; null without doc_id."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("_several"), key.alias("key")).groupBy("_several").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    several = stored(texts.where("low <> high").select("_several"), "ids-of-several-texts")
    joined = docs.join(F.broadcast(several) if fits_broadcast(several, 16) else several, F.col("doc_id") == F.col("_several"), "left")
    return joined.withColumn("_unit", F.when(F.col("_several").isNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", key))).drop("_several")


def shingle_sets(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, unit, set_key, n, prefix, outline`` per document, and ``set_key, node``: one unit for each distinct set.

    ``prefix`` has the set's rarest shingles, ``outline`` counts its shingles by their leading bits.  Within a task,
    repeats of a set have neither: one is enough.  Nor has a row without doc_id, which links nothing.  Documents without
    shingles have a null ``set_key``.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            keys, sizes, prefixes, outlines = [], [], [], []
            for unit, text in zip(batch["_unit"].to_pylist(), batch["text"].to_pylist(), strict=True):
                values = shingles(text, words)
                key = xxhash.xxh3_64_intdigest(values.tobytes()) - 2**63 if len(values) else None
                prefix = outline = None
                if unit is not None and key is not None and key not in seen:
                    seen.add(key)
                    order = np.lexsort((values, counts.value[(values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
                    prefix = values[order[: prefix_length(len(values), percent)]].view(np.int64)
                    outline = np.bincount((values >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64), minlength=1 << OUTLINE_BITS)
                keys.append(key)
                sizes.append(len(values))
                prefixes.append(prefix)
                outlines.append(outline)
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (prefixes, outlines)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["_unit"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "unit", "set_key", "n", "prefix", "outline"])

    built = stored(docs.select("doc_id", "_unit", "text").mapInArrow(build, "doc_id long, unit long, set_key long, n long, prefix array<long>, outline array<long>"), "shingle-sets")
    return built, stored(built.where("prefix is not null").groupBy("set_key").agg(F.min("unit").alias("node")), "set-heads")


def meeting_sets(heads: DataFrame) -> DataFrame:
    """``token, node, n, place`` of prefix shingles that two or more different sets have; ``node`` stands for a set.

    Most shingles occur once.  A first pass over packed shingles marks those that don't, so few others are shuffled as rows.
    """
    bits = bucket_bits(heads.agg(F.sum(F.size("prefix"))).first()[0] or 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield packed(batch["prefix"].flatten().to_numpy().view(np.uint64), bits)

    table = heads.sparkSession.sparkContext.broadcast(mark_frequent(heads.select("prefix").mapInArrow(pack, PACKED), bits, 2))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prefix = batch["prefix"]
            token, sizes = prefix.flatten().to_numpy(), prefix.value_lengths().to_numpy()
            kept = np.flatnonzero(marked(table.value, token.view(np.uint64)))
            row = np.repeat(np.arange(len(sizes)), sizes)[kept]
            place = kept - (np.cumsum(sizes) - sizes)[row]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (token[kept], batch["node"].to_numpy()[row], batch["n"].to_numpy()[row], place)], ["token", "node", "n", "place"])

    tokens = heads.select("node", "n", "prefix").mapInArrow(repeated, "token long, node long, n long, place long").repartition("token")
    shared = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("token")
    return stored(tokens.join(shared.hint("merge"), "token"), "meeting-sets")


def verified(pairs: DataFrame, heads: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a, b, n, m``: nodes and the sizes of their sets) that are at least ``percent`` similar.

    Suffix filter: within each range of hashes no more shingles can be common than the smaller side has.  Only the texts
    of pairs that pass are read.
    """
    outline_a, outline_b = (heads.select(F.col("node").alias(k), F.col("outline").alias(f"outline_{k}")) for k in "ab")
    most = F.aggregate(F.zip_with("outline_a", "outline_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda total, x: total + x)
    cuts = F.expr(f"if(greatest(n, m) <= {PIECE}, 0, length(bin((greatest(n, m) - 1) div {PIECE})))").alias("cuts")
    pairs = stored(pairs.join(outline_a, "a").join(outline_b, "b").where(most >= needed_overlap(percent)).select("a", "b", "n", "m", cuts), "pairs-to-compare")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("_unit"), "cuts").distinct(), "sets-to-compare")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, held = [], 0
            for k, (unit, text, cuts) in enumerate(zip(batch["_unit"].to_pylist(), batch["text"].to_pylist(), batch["cuts"].to_pylist(), strict=True), 1):
                values = shingles(text, words)
                edges = np.searchsorted(values, np.arange(1, 1 << cuts, dtype=np.uint64) << np.uint64(64 - cuts)) if cuts else []
                rows += [(unit, cuts, piece, part.tobytes()) for piece, part in enumerate(np.split(values, edges)) if len(part)]
                held += len(values)
                if rows and (held >= 1 << 20 or k == batch.num_rows):
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)], ["node", "cuts", "piece", "shingles"])
                    rows, held = [], 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            common = [
                len(np.intersect1d(np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64), assume_unique=True))
                for x, y in zip(batch["shingles_a"], batch["shingles_b"], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in "abnm"), pa.array(common, pa.int64())], [*"abnm", "common"])

    texts = docs.select("_unit", "text").join(F.broadcast(wanted) if fits_broadcast(wanted, 24) else wanted, "_unit")
    members = stored(texts.mapInArrow(build, "node long, cuts int, piece int, shingles binary"), "shingle-members")
    # The pairs go to the sets of ``a``, and those to the sets of ``b``: so the many copies of one text are shuffled once at most.
    hubs = pairs.select(F.col("b").alias("node"), "cuts").distinct()
    few = fits_broadcast(pairs, 48)
    of_a = members.join(F.broadcast(pairs) if few else pairs, (F.col("node") == F.col("a")) & (members["cuts"] == pairs["cuts"])).select(*"abnm", pairs["cuts"], "piece", F.col("shingles").alias("shingles_a"))
    of_b = members.join(F.broadcast(hubs) if few else hubs, ["node", "cuts"]).select(F.col("node").alias("b"), "cuts", "piece", F.col("shingles").alias("shingles_b"))
    both = of_a.join(of_b.hint("merge"), ["b", "cuts", "piece"])
    compared = both.select(*"abnm", "shingles_a", "shingles_b").mapInArrow(compare, "a long, b long, n long, m long, common long")
    similar = compared.groupBy(*"abnm").agg(F.sum("common").alias("common")).where(F.col("common") >= needed_overlap(percent)).select("a", "b")
    similar = stored(similar, "similar-pairs")
    discard(pairs, wanted, members)
    return similar


def needed_overlap(percent: int) -> Column:
    """Common shingles that sets of ``n`` and ``m`` need to be ``percent`` similar."""
    return F.expr(f"({percent} * (n + m) + {99 + percent}) div {100 + percent}")


def set_links(docs: DataFrame, heads: DataFrame, meeting: DataFrame, words: int, percent: int, rounds: int = 1) -> DataFrame:
    """``node, component``: which different sets are linked, directly or through others.

    In each of ``rounds`` rounds every set is compared with one other that it meets often.  Each shared shingle
    proposes one of its sets: first the one that meets most others, later one of a random component.  After that,
    all meeting pairs whose ends are still unconnected are compared, so no link that matters is missed.
    """
    similar_size = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    # A set that meets many others often is likely to be the text that its neighbours were copied from.
    crowd = stored(meeting.groupBy("token").agg(F.count("*").alias("sets")), "token-sizes")
    component = meeting.join(crowd, "token").groupBy("node").agg(F.sum("sets").alias("weight")).withColumn("component", F.col("node"))
    component = stored(component, "set-components")

    def with_component() -> DataFrame:
        return meeting.join(F.broadcast(component) if fits_broadcast(component, 32) else component, "node")

    def merge(links: DataFrame) -> DataFrame:
        """Components after further links between nodes."""
        of = component.select(F.col("node").alias("a"), F.col("component").alias("component_a"))
        to = component.select(F.col("node").alias("b"), F.col("component").alias("component_b"))
        found = connected_components(links.join(of, "a").join(to, "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
        roots = found.select(F.col("node").alias("component"), F.col("component").alias("root"))
        merged = stored(component.join(roots, "component", "left").select("node", "weight", F.coalesce("root", "component").alias("component")), "set-components")
        discard(links, found, component)
        return merged

    # Shingles outside the prefixes, at most: with the common ones inside they must reach the needed overlap.
    outside = F.expr(f"greatest(({percent} * n + 99) div 100, ({percent} * m + 99) div 100) - 1")
    for k in range(rounds):
        placed = with_component()
        preferred = F.col("weight") if k == 0 else F.xxhash64("component", F.lit(k))
        pivot = placed.groupBy("token").agg(
            F.max_by(F.struct(F.col("node").alias("pivot"), F.col("n").alias("m"), F.col("component").alias("other")), F.struct(preferred, "node")).alias("p"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low <> high").select("token", "p.*")
        pivots = stored(pivot, "pivots")
        pairs = placed.join(pivots, "token").where((F.col("component") != F.col("other")) & similar_size)
        pairs = pairs.groupBy("node", "pivot", "n", "m").count().where(F.col("count") + outside >= needed_overlap(percent))
        best = pairs.groupBy(F.col("node").alias("a"), "n").agg(F.max(F.struct("count", F.col("pivot").alias("b"), "m")).alias("best")).select("a", "best.b", "n", "best.m")
        component = merge(verified(best, heads, docs, words, percent))
        discard(pivots)

    placed = with_component()
    mixed = stored(placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token"), "mixed-tokens")
    open_sets = stored(placed.join(mixed, "token"), "open-sets")
    other = open_sets.select("token", F.col("node").alias("b"), F.col("n").alias("m"), F.col("place").alias("place_b"), F.col("component").alias("component_b"))
    need = needed_overlap(percent)
    # For a pair of known sizes, each side's prefix is as short as the overlap that the pair needs allows.
    early = (F.col("place") <= F.col("n") - need) & (F.col("place_b") <= F.col("m") - need)
    rest = open_sets.join(other, "token").where((F.col("component") < F.col("component_b")) & similar_size & early)
    linked = merge(verified(rest.select(F.col("node").alias("a"), "b", "n", "m").distinct(), heads, docs, words, percent))
    discard(meeting, crowd, mixed, open_sets)
    return linked


def grouped_units(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, unit, n, first`` for every row of ``docs`` (from ``with_unit``): ``first`` is its group's first ``(doc_id, unit)``, null if it stands alone."""
    with_prefix, set_heads = shingle_sets(docs, words, percent)
    sets = with_prefix.join(F.broadcast(set_heads) if fits_broadcast(set_heads, 24) else set_heads, "set_key", "left")
    head = F.expr("node = unit and prefix is not null")
    meeting = meeting_sets(sets.where(head).select("node", "n", "prefix"))
    sets = stored(sets.select("doc_id", "unit", "node", "n", F.when(head, F.col("outline")).alias("outline")), "sets")
    discard(with_prefix, set_heads)
    linked = set_links(docs, sets.where("outline is not null").select("node", "outline"), meeting, words, percent)
    placed = sets.select("doc_id", "unit", "node", "n").join(linked.select("node", "component"), "node", "left")
    placed = placed.withColumn("component", F.when(F.col("unit").isNotNull(), F.coalesce("component", "node")))
    first = placed.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "unit")).alias("first"), F.count("*").alias("size"))
    return placed.join(stored(first.where("size > 1").drop("size"), "component-heads"), "component", "left").select("doc_id", "unit", "n", "first")


def near_duplicate_groups(docs: DataFrame, *, words: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if their sets of distinct ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest doc_id reachable by links.  A text of fewer words is one
    shingle.  Texts without words, empty and null ones have no shingles and stand alone; so does a null doc_id's row.
    """
    groups = grouped_units(with_unit(docs.select("doc_id", "text")), words, percent)
    return groups.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; all columns stay.

    Of rows that repeat a doc_id and its text one stays.  Rows without doc_id all stay.
    """
    docs = with_unit(docs.select("doc_id", "text", F.struct("*").alias("row")))
    units = grouped_units(docs, words, percent).where("unit is not null").groupBy(F.col("unit").alias("_unit"))
    units = units.agg(F.max(F.coalesce(F.col("first.unit") != F.col("unit"), F.lit(False))).alias("_copy"), F.count("*").alias("rows"))
    gone = stored(units.where("_copy or rows > 1").drop("rows"), "near-copies")
    rows = docs.select("_unit", "row")
    once = rows.join(gone.where("not _copy").select("_unit"), "_unit", "left_semi").dropDuplicates(["_unit"])
    return rows.join(gone, "_unit", "left_anti").unionByName(once).select("row.*")
