"""Letter forms of keys, for matching spellings that differ in accents or punctuation.

Spark has no Unicode normalization function, so the canonical decomposition
runs in a vectorized pandas UDF: each task sends Arrow batches of keys to
Python and gets their letter forms back. The module is shipped to the
executors by value, so they need no installed copy of this package.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


def letter_form(text: str) -> str:
    """The letters of a text after canonical decomposition; accents and other marks drop."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if c.isalpha())


def word_forms(text: str) -> list[str]:
    """The letter form of each space-separated word."""
    return [letter_form(w) for w in text.split(" ")]


@pandas_udf(StringType())
def letter_form_udf(texts: pd.Series) -> pd.Series:
    return texts.map(letter_form)


@pandas_udf(ArrayType(StringType()))
def word_forms_udf(texts: pd.Series) -> pd.Series:
    return texts.map(word_forms)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
