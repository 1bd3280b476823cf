"""Collocations against a brute-force count over small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from adpulse.llm.collocations import mine_collocations


def brute_force(rows: list[tuple[str | None, str | None]], top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    total: Counter = Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < 10:
                continue
            longer = [b for other, b in f.items() if len(other) == 3 > len(phrase) and phrase in (other[:2], other[1:])]
            if any(100 * b >= 50 * a and b >= 10 for b in longer):
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_brute_force(spark, top):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "x|y", "42", "rare"] + [f"w{k}" for k in range(30)]
    gaps = [" ", " ", " ", " ", "  ", "\t", " \t ", ", ", ".", "\n", " ; "]
    rows: list[tuple[str | None, str | None]] = []
    for _ in range(60):
        picks = rng.choices(words, weights=[9, 3, 8, 5, 5, 4, 4, 3, 3, 1] + [1] * 30, k=rng.randrange(1, 60))
        text = "".join(w + rng.choice(gaps) for w in picks) + rng.choice(["", "new york city", "in new york"])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows += [("en", None), ("en", ""), (None, " . "), ("de", "only once")] + [("en", "copied line of words")] * 12
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, size int").repartition(7)
    found = mine_collocations(docs, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, top)


def test_no_texts_give_no_collocations(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
