"""Document quality: histogram gradient-boosted trees over document statistics.

The statistics describe form, not topic: word and line lengths, repetition,
and shares of character classes.  The model is fitted on a bounded sample of
labelled rows; every document is then scored in one narrow pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.boosting import BoostedTrees, fit_boosted_trees
from adpulse.llm.common import stored
from adpulse.llm.labels import is_held_out, training_sample

FEATURES = (
    "log_words", "mean_word", "distinct_words", "repeated_next_word", "lone_symbol_words", "log_lines",
    "distinct_lines", "words_per_line", "upper", "digit", "space", "sentence_marks", "pipes", "shouts",
    "other_symbols", "long_words", "sentence_line_ends", "non_ascii",
)
SENTENCE_MARKS, SYMBOLS = b".,;:?", b"#$%&*+/<=>@[]\\^_`{}~|!"


def document_statistics(text: str) -> list[float]:
    """The values of ``FEATURES`` for one whole text (zeros for a text without words)."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "replace")
    count = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    lines = [x for x in text.split("\n") if x.strip()]
    n, size = len(words), len(data)
    lengths = [len(w) for w in words]
    marks, symbols = (int(count[list(x)].sum()) for x in (SENTENCE_MARKS, SYMBOLS))
    return [
        float(np.log1p(n)), sum(lengths) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        sum(1 for w, k in zip(words, lengths, strict=True) if k == 1 and not w.isalnum()) / n,
        float(np.log1p(len(lines))), len(set(lines)) / len(lines), n / len(lines),
        count[65:91].sum() / size, count[48:58].sum() / size, count[32] / size, marks / size,
        count[124] / n, count[33] / n, (symbols - count[124] - count[33]) / n, sum(k > 20 for k in lengths) / n,
        sum(x.rstrip().endswith((".", "?", "!", ":", '"')) for x in lines) / len(lines), count[128:].sum() / size,
    ]


def statistics_matrix(texts: list[str | None]) -> np.ndarray:
    return np.array([document_statistics(x or "") for x in texts], dtype=np.float64).reshape(-1, len(FEATURES))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents; only their statistics reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(statistics_matrix(batch["text"].to_pylist()).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["label"], x], ["label", "x"])

    sample = stored(training_sample(docs, labels, "quality", max_rows).mapInArrow(measure, "label int, x array<double>"), "quality")
    rows = sample.toPandas()
    x = np.array(rows["x"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the fit must not depend on the order in which tasks finish
    return fit_boosted_trees(x[order], rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the modelled probability of quality label 1.  Null and empty texts are scored
    as texts without words; repeated rows get a row each; without labels every score is 0.5.
    """
    model = fit_quality_model(docs, labels, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = pa.array(model.probability(statistics_matrix(batch["text"].to_pylist())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], p], ["doc_id", "held_out", "score"])

    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), "text").mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
