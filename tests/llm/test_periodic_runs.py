"""Periodic runs against a search of all periods, on texts built to be repetitive."""

from __future__ import annotations

import random

from adpulse.llm.periodic_runs import find_periodic_runs, runs_of_texts


def all_runs(words: list[bytes], min_words: int) -> list[tuple[int, int, int]]:
    """Every maximal run with its smallest period, by trying all periods from small to large."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(min_words, 2 * p))


def repetitive(rng: random.Random) -> list[bytes]:
    """Words from a small alphabet with repeated blocks inside repeated blocks."""
    out = rng.choices([b"a", b"b", b"c"][: rng.randrange(1, 4)], k=rng.randrange(0, 12))
    for _ in range(rng.randrange(0, 6)):
        cut = rng.randrange(len(out) + 1)
        block = out[cut : cut + rng.randrange(1, 40)]
        out = out[:cut] + block * rng.randrange(1, 9) + out[rng.choice([cut, cut + len(block)]) :]
        if rng.random() < 0.4:
            out.insert(rng.randrange(len(out) + 1), rng.choice([b"a", b"b", b"x"]))
    return out[:700]


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(11)
    for min_words in (2, 12):
        texts = [repetitive(rng) for _ in range(600)]
        # Highly periodic regions that meet with shifted content.
        texts += [[b"a", b"b"] * k + [b"a"] + [b"a", b"b"] * m for k in range(5, 40, 7) for m in range(5, 40, 6)]
        texts += [([b"a", b"a", b"b"] * k + [b"a", b"b"]) * 3 for k in range(2, 30, 3)]
        for text, runs in zip(texts, runs_of_texts(texts, min_words), strict=True):
            assert [tuple(r) for r in runs.tolist()] == all_runs(text, min_words), text


def test_texts_collapse_to_first_periods(spark):
    line = "one two three four five six seven"
    rows = [
        (1, f"start {line} {line}\t{line} end"), (2, None), (3, ""), (4, " \n"), (5, "no no"), (6, "go " * 5000),
        (7, "ends with " + "ä b " * 8), (7, "ends with " + "ä b " * 8), (None, line),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    found = sorted(((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_periodic_runs(docs).collect()), key=lambda r: r[0])
    assert found == [
        (0, [], line), (1, [(1, 21, 7)], f"start {line} end"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "no no"),
        (6, [(0, 5000, 1)], "go"), (7, [(2, 16, 2)], "ends with ä b"), (7, [(2, 16, 2)], "ends with ä b"),
    ]
    assert find_periodic_runs(docs.limit(0)).collect() == []
