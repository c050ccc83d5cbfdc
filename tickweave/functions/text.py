"""Text normalisation and term matching for free-text headers.

Spark SQL has no Unicode normalisation, so the normaliser is a small
Arrow-batched pandas UDF; everything around it (joins, filters) stays in the
JVM. Normalising is NFKC, then case folding, underscores to spaces, runs of
white space collapsed to one space, and trimming. Case, spacing and
underscores stop mattering; accents still do.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def normalise_text(text: str | None) -> str | None:
    """NFKC, case-fold, underscores to spaces, collapse white space, trim."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold().replace("_", " ")
    return _SPACES.sub(" ", folded).strip()


def names_term(text: str | None, term: str | None) -> bool | None:
    """True when normalised ``term`` occurs in normalised ``text`` as a whole word run.

    Each side of the occurrence must be the start or end of the text or a
    character that is neither a letter nor a digit. NULL when either is NULL.
    """
    if text is None or term is None:
        return None
    hay, needle = normalise_text(text), normalise_text(term)
    start = hay.find(needle)
    while start >= 0:
        end = start + len(needle)
        left_ok = start == 0 or not hay[start - 1].isalnum()
        right_ok = end == len(hay) or not hay[end].isalnum()
        if left_ok and right_ok:
            return True
        start = hay.find(needle, start + 1)
    return False


@F.pandas_udf(T.BooleanType())
def _names_term_udf(text: pd.Series, term: pd.Series) -> pd.Series:
    return pd.Series([names_term(a, b) for a, b in zip(text, term)], dtype="object")


def text_names_term(text: Column, term: Column) -> Column:
    """Column form of ``names_term`` (vectorised over Arrow batches)."""
    return _names_term_udf(text, term)
