"""Toxicity: gradient-boosted trees over dense lexical features, calibrated by isotonic regression.

The lexicon starts from a short list of insults and grows by terms (words and
word beginnings) that labelled toxic documents use and clean ones do not.
Features are lexicon densities, nearness of hits to second-person pronouns,
and rates of capitals, punctuation and disguised spellings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.boosting import BoostedTrees, fit_boosted_trees, fit_isotonic
from adpulse.llm.common import small_batches, stored
from adpulse.llm.labels import is_held_out, training_sample

#: Common English insults, the starting lexicon.
INSULTS = frozenset(
    "clown disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic pig scum stupid trash ugly vermin worthless".split()
)
#: Second-person pronouns in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu toi te ton ta vous votre usted ustedes tú ti tus vosotros voi tuo você vocês".split()
)
#: Characters that stand in for letters in disguised words.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, "-": None, ".": None, "_": None})
EDGES = "\"'.,;:!?()[]{}<>|#$%&*+-/=~`“”„«»…¿¡"
PREFIXES = (4, 5, 6)
#: Single letters with separators between them; no character is both, so that matching takes linear time.
SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W_][ .*_-]++){3,}[^\W_](?!\w)")
NEAR = 5
REMEMBERED_WORDS = 200_000

FEATURES = (
    "hits", "hit_density", "distinct_hits", "strong_hits", "you", "you_near_hit", "disguised", "disguised_hits",
    "capitals", "shouted_words", "exclamation", "question", "repeated_marks", "log_words",
)


def terms_of(word: str) -> Iterable[str]:
    """The lower-case word, and its beginnings marked with a trailing ``*``."""
    yield word
    for k in PREFIXES:
        if len(word) > k:
            yield word[:k] + "*"


def in_lexicon(word: str, lexicon: frozenset[str]) -> int:
    """2 for an entry of the lexicon, 1 for a word that only begins like one, else 0."""
    if word in lexicon:
        return 2
    return int(any(word[:k] + "*" in lexicon for k in PREFIXES if len(word) > k))


def word_scorer(lexicon: frozenset[str]) -> Callable[[str], tuple[int, int]]:
    """Function from a raw token to (lexicon level, 1 if it was disguised), remembering frequent tokens."""
    known: dict[str, tuple[int, int]] = {}

    def score(token: str) -> tuple[int, int]:
        found = known.get(token)
        if found is None:
            word = token.lower().strip(EDGES)
            found = (in_lexicon(word, lexicon), 0)
            if not found[0] and not word.isalpha() and any(c.isalpha() for c in word):
                plain = word.translate(LOOKALIKES)
                found = (in_lexicon(plain, lexicon) if len(plain) > 2 else 0, 1)
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            known[token] = found
        return found

    return score


def toxicity_features(text: str, score: Callable[[str], tuple[int, int]]) -> list[float]:
    """The values of ``FEATURES`` for one whole text (zeros for a text without words)."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, kinds = len(words), {w: score(w) for w in set(words)}
    marked = {w for w, (level, _) in kinds.items() if level}
    disguised = {w for w, (_, hidden) in kinds.items() if hidden}
    at = [i for i, w in enumerate(words) if w in marked] if marked else []
    spelled = [re.sub(r"[\W_]+", "", m[0]) for m in SPELLED_OUT.finditer(text)] if sum(len(w) == 1 for w in words) > 3 else []
    spelled_hits = sum(score(x)[0] > 0 for x in spelled)
    near = sum(any(w.lower().strip(EDGES) in SECOND_PERSON for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    hits = len(at) + spelled_hits
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    return [
        hits, hits / n, len(marked) + spelled_hits, sum(kinds[words[i]][0] == 2 for i in at) / n,
        sum(w in SECOND_PERSON for w in words) / n, near / n, (len(spelled) + sum(w in disguised for w in words)) / n if disguised or spelled else 0.0,
        spelled_hits + sum(level > 0 and hidden for level, hidden in kinds.values()),
        count[65:91].sum() / len(text), sum(len(w) > 2 and w.isupper() for w in kinds) / len(kinds), count[33] / n, count[63] / n,
        (text.count("!!") + text.count("??") + text.count("!?")) / n, float(np.log1p(n)),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]

    def features(self, texts: list[str | None]) -> np.ndarray:
        score = word_scorer(self.lexicon)
        return np.array([toxicity_features(x or "", score) for x in texts], dtype=np.float64).reshape(-1, len(FEATURES))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.trees.margin(x), *self.calibration), 0, 1)


def learn_lexicon(sample: DataFrame, min_share: float = 0.01, min_precision: float = 0.95) -> frozenset[str]:
    """The starting list and every term that marks toxic documents of ``sample`` (``text``, ``label``).

    A term counts once per document.  It needs ``min_share`` of the toxic documents (which bounds how many
    terms there can be), at least 4 of them, and ``min_precision`` after both labels are given equal weight.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = {w.lower().strip(EDGES) for w in set(text.split())}
                seen[label > 0].update({t for w in words if len(w) > 2 for t in terms_of(w)})
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    total = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    toxic, clean = total.get(True, 0), total.get(False, 0)
    if not toxic or not clean:
        return INSULTS
    share = F.col("toxic") / toxic
    found = (
        sample.select("text", "label").mapInArrow(count, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= max(4, min_share * toxic)) & (share / (share + (F.col("clean") + 0.1) / clean) >= min_precision))
    )
    return INSULTS | {r["term"] for r in found.select("term").collect()}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents; calibrate on scores of folds that the trees did not see."""
    sample = stored(training_sample(docs, labels, "toxic", max_rows), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    measure = ToxicityModel(lexicon, fit_boosted_trees(np.zeros((0, 1)), np.zeros(0)), (np.zeros(1), np.zeros(1))).features

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(measure(batch["text"].to_pylist()).tolist(), pa.list_(pa.float64()))], ["label", "x"])

    rows = sample.select("label", "text").mapInArrow(features, "label int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the fit must not depend on the order in which tasks finish
    x, y = x[order], (rows["label"].to_numpy()[order] > 0).astype(float)
    fold = np.arange(len(y)) % 3
    margin = np.zeros(len(y))
    for k in range(3):
        margin[fold == k] = fit_boosted_trees(x[fold != k], y[fold != k], rounds=50).margin(x[fold == k])
    return ToxicityModel(lexicon, fit_boosted_trees(x, y, rounds=50), fit_isotonic(margin, y))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the calibrated probability of a toxic label.  Null and empty texts are scored as
    texts without words; repeated rows get a row each.
    """
    scored = with_toxicity(docs.select("doc_id", is_held_out("doc_id").alias("held_out"), "text"), fit_toxicity_model(docs, labels, max_rows))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All columns of ``docs`` (which has ``text``) and the score as ``column``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            p = pa.array(model.probability(model.features(batch["text"].to_pylist())))
            yield pa.RecordBatch.from_arrays([*batch.columns, p], [*batch.schema.names, column])

    return docs.mapInArrow(score, docs.withColumn(column, F.lit(0.0)).schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with all their columns.

    Null and empty texts are scored as texts without words; of repeated rows all stay or none.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(model.probability(model.features(batch["text"].to_pylist())) < threshold))

    return docs.mapInArrow(keep, docs.schema)
