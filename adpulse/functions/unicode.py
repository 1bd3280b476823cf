"""Unicode normalization of names, the one text rule Spark has no built-in for."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def fold_name(text: str | None) -> str | None:
    """NFKC form, case-folded, white space stripped and inner runs made one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _SPACE_RUN.sub(" ", folded.strip())


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name` (Arrow batches, one call per batch)."""
    return names.map(lambda s: None if s is None or (isinstance(s, float) and pd.isna(s)) else fold_name(s))
