"""Texts in a form in which case, accents and punctuation make no difference."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(text: str | None) -> str | None:
    """The text without marks, in folded case, with a single space for all that is no letter or digit."""
    if text is None:
        return None
    if text.isascii():
        return " ".join(re.findall("[0-9a-z]+", text.lower()))
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] != "M").casefold()
    return " ".join("".join(c if c.isalnum() else " " for c in folded).split())


@F.pandas_udf(T.StringType())
def normalized_title(texts: pd.Series) -> pd.Series:
    """``normalize_text`` of each text."""
    return texts.map(normalize_text)
