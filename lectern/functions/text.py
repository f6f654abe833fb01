"""Text normalisation that Spark has no built-in for.

Unicode normal forms (NFC) are not among Spark's SQL functions, so these are vectorised
pandas UDFs. Callers apply them to distinct values, or only to texts that need them. The module registers itself to be pickled by value, so executors run
it without the package being installed on them.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal_tag(tags: pd.Series) -> pd.Series:
    return tags.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().lower())


normal_tag = F.pandas_udf(_normal_tag, T.StringType())
normal_tag.__doc__ = "NFC form, trimmed of white space at both ends, in Unicode lower case."


def _folded_text(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).lower())


folded_text = F.pandas_udf(_folded_text, T.StringType())
folded_text.__doc__ = "NFC form in Unicode lower case."


def _normal_tags(tags: pd.Series) -> pd.Series:
    def normal(values):
        known = [v for v in values if v is not None]
        return sorted({unicodedata.normalize("NFC", v).strip().lower() for v in known})

    return tags.map(lambda values: None if values is None else normal(values))


normal_tags = F.pandas_udf(_normal_tags, T.ArrayType(T.StringType()))
normal_tags.__doc__ = "The distinct normal forms (see ``normal_tag``) of an array of tags, sorted by code point."
