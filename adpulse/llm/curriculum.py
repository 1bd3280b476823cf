"""Mix sources to target weights that change in the course of training.

Each source has a weight schedule.  Its integral says how many of the source's
words training has asked for by any moment.  The documents of a source stand in
a fixed random order; a document comes up when the demand reaches the words
before it, so inverting the integral gives its position.  Sorting all documents
by position yields the training order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import fits_broadcast, stored
from adpulse.operators.ordering import ranked_running_total


@dataclass(frozen=True)
class Schedule:
    """A source's ``weight`` in the whole mix, and its relative rates at equally spaced moments from start to end."""

    weight: int
    rates: tuple[float, ...]

    def moment(self, share: Column) -> Column:
        """When (0 to 1) the source has given ``share`` (0 to 1) of its words; rates change linearly between moments."""
        steps = len(self.rates) - 1
        areas = [(a + b) / 2 for a, b in zip(self.rates, self.rates[1:])]
        total, before = sum(areas), 0.0
        pieces = []
        for k, (low, high, area) in enumerate(zip(self.rates, self.rates[1:], areas)):
            # Solves low * x + (high - low) * x * x / 2 = y for the part x of the step.
            y = F.greatest(share * total - before, F.lit(0.0))
            root = F.sqrt(F.greatest(F.lit(low * low) + 2 * (high - low) * y, F.lit(0.0)))
            x = F.when(y > 0, 2 * y / (low + root)).otherwise(0.0)
            before += area
            pieces.append((share * total <= before, (k + F.least(x, F.lit(1.0))) / steps))
        out = F.lit(1.0)
        for condition, value in reversed(pieces):
            out = F.when(condition, value).otherwise(out)
        return out


#: Heavy sources open the training, the others come in as they recede.
SCHEDULES = (Schedule(5, (3.0, 1.0, 1.0)), Schedule(2, (1.0, 2.0, 1.0)), Schedule(1, (1.0, 1.0, 4.0)))


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, schedules: tuple[Schedule, ...], max_repeats: int) -> DataFrame:
    """``source, source_size, words_before, schedule, target`` of each source in ``docs`` (``source, size``).

    Sources take the ``schedules`` in turn, by code point, null last.  The targets share out all words by weight, but
    none exceeds ``max_repeats`` times its source; what that leaves over is shared out again among the others.
    """
    sizes = stored(docs.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ranked = ranked_running_total(sizes, [F.asc_nulls_last("source")], "source_size")
    schedule = (F.col("rank") - 1) % len(schedules)
    weight = F.element_at(F.array(*[F.lit(s.weight) for s in schedules]), (schedule + 1).cast("int"))
    most = F.col("source_size") * max_repeats
    sources = stored(ranked.select("source", "source_size", (F.col("running_total").cast("long") - F.col("source_size")).alias("words_before"), schedule.alias("schedule"), weight.alias("weight"), most.alias("most")), "sources")
    level = 0.0
    while True:  # each pass settles further sources at their most; the level of the others only rises
        full = F.col("weight") * F.lit(level) >= F.col("most")
        row = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, F.col("most"))).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        raised = ((row["words"] or 0) - (row["given"] or 0)) / row["weights"] if row["weights"] else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("most").cast("double"))).drop("weight", "most")


def mixed_order(docs: DataFrame, *, schedules: tuple[Schedule, ...] = SCHEDULES, max_repeats: int = 3) -> DataFrame:
    """``doc, doc_number, source_size, target, pass, words, position`` in training order.

    ``docs`` has ``source`` and ``size`` (its words) and any other columns, which come back in ``doc``.  A document has
    one row for each time it is read: ``words`` are taken at ``position``, a moment from 0 to 1.  The last one read of a
    source may be cut, so that the source gives its target to the word.  A document that isn't read has one row without a
    position, at the end.  ``doc_number`` tells repeated rows apart.  Null sizes count as 0; a null source is one of its
    own.  The order depends on the rows alone.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source", F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long").alias("size"))
    sources = stored(source_targets(rows, schedules, max_repeats), "source-targets")
    shuffled = rows.withColumn("key", F.xxhash64("doc"))
    placed = ranked_running_total(shuffled, [F.asc_nulls_last("source"), F.asc("key")], "size", "doc_number", "words_so_far").drop("key")
    small = fits_broadcast(sources, 64 + F.coalesce(F.length("source"), F.lit(0)))
    of = sources.withColumnRenamed("source", "of")
    placed = placed.join(F.broadcast(of) if small else of, F.col("source").eqNullSafe(F.col("of")))

    target = F.round("target").cast("long")
    before = F.col("words_so_far").cast("long") - F.col("size") - F.col("words_before")
    visits = F.expr(f"sequence(0, {max_repeats - 1})")
    placed = placed.withColumns({"wanted": target, "before": before}).withColumn("pass", F.explode(visits))
    start = F.col("pass") * F.col("source_size") + F.col("before")
    words = F.greatest(F.least(F.col("size"), F.col("wanted") - start), F.lit(0))
    read = placed.withColumns({"start": start, "words": words}).where("words > 0 or pass = 0")
    share = F.col("start") / F.col("target")
    position = None
    for k, schedule in enumerate(schedules):
        moment = schedule.moment(share)
        position = F.when(F.col("schedule") == k, moment) if position is None else position.when(F.col("schedule") == k, moment)
    read = read.withColumn("position", F.when(F.col("words") > 0, position))
    order = [F.asc_nulls_last("position"), F.asc("doc_number")]
    return read.select("doc", "doc_number", "source_size", "target", "pass", "words", "position").orderBy(*order)
