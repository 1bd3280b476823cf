"""Source mixing on small tables: targets, repeats, positions and odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm.curriculum import SCHEDULES, Schedule, mixed_order, word_count


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by raising all sources together in small exact steps: whoever is full drops out."""
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    given = dict.fromkeys(sizes, 0.0)
    left, active = float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while left > 1e-9 and active:
        step = min([left / sum(weight[s] for s in active)] + [(3 * sizes[s] - given[s]) / weight[s] for s in active])
        for s in active:
            given[s] += step * weight[s]
            left -= step * weight[s]
        active = {s for s in active if 3 * sizes[s] - given[s] > 1e-9}
    return given


def test_every_source_gives_its_target(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "b", "b", "b", "ä", "c", "d", None]), rng.choice([0, 1, 7, 40, 300]), "x") for k in range(400)]
    rows += [(400, "b", 9000, "x"), (401, "e", None, "x"), (7, "a", 40, "x"), (7, "a", 40, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, position string")
    found = mixed_order(docs).select("doc.*", "doc_number", "source_size", "target", "pass", "words", F.col("position").alias("moment")).collect()
    sizes: defaultdict = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    want, taken, number = shared_out(sizes), defaultdict(int), defaultdict(int)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        taken[r["source"]] += r["words"]
        number[r["doc_number"]] += r["words"]
        assert r["words"] <= (r["size"] or 0) and (r["moment"] is None) == (r["words"] == 0)
    assert len(number) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    moments = [r["moment"] for r in found if r["moment"] is not None]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    again = mixed_order(docs.repartition(5)).select("doc_number", "words", F.col("position").alias("moment")).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mixed_order(docs).select("doc_number", "words", F.col("position").alias("moment")).collect())


@pytest.mark.parametrize("schedule", [*SCHEDULES, Schedule(1, (1.0, 1.0)), Schedule(1, (0.0, 2.0, 0.0))])
def test_moments_invert_the_integrated_rates(spark, schedule):
    found = spark.range(101).select((F.col("id") / 100).alias("share")).select("share", schedule.moment(F.col("share")).alias("moment")).collect()
    steps = len(schedule.rates) - 1

    def given(until: float, cells: int = 20000) -> float:
        total = 0.0
        for k in range(cells):
            x = (k + 0.5) / cells * until * steps
            low = min(int(x), steps - 1)
            total += schedule.rates[low] + (schedule.rates[low + 1] - schedule.rates[low]) * (x - low)
        return total / cells * until

    for r in found[::10]:
        assert given(r["moment"]) / given(1.0) == pytest.approx(r["share"], abs=1e-4)


def test_word_counts_and_empty_tables(spark):
    texts = spark.createDataFrame([(" a  b\tc d\n",), ("",), (None,), ("x",)], "text string")
    assert [r[0] for r in texts.select(word_count("text")).collect()] == [3, 0, 0, 1]
    assert mixed_order(spark.createDataFrame([], "source string, size long")).collect() == []
