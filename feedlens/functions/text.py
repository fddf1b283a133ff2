"""Text folding that Spark SQL has no built-in for: Unicode NFC normalisation plus lower case."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold(text: str | None) -> str | None:
    """NFC form, then the Unicode default lower-case mapping ('Séravin' in NFC or NFD -> 'séravin')."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).lower()


@F.pandas_udf(T.StringType())
def fold_udf(values: pd.Series) -> pd.Series:
    """Vectorised ``fold`` over an Arrow batch; callers apply it to distinct keys, not to every line."""
    return values.map(fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_fully_udf(values: pd.Series) -> pd.Series:
    """``fold`` of folded texts: capitals that have no single lower-case character get the same form as small letters."""
    return values.map(lambda text: fold(fold(text)), na_action="ignore")


# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
