"""Double -> text in the JVM's ``Double.toString`` layout with the shortest round-tripping digits.

Used for text exports read by Java-era tools: plain notation with at least one fractional digit
when 0.001 <= |x| < 10,000,000 (and for zero), otherwise ``d.dddE[-]n``; NaN and infinities as
'NaN', 'Infinity', '-Infinity'. Python's ``repr`` supplies the shortest digits. Exports call it
only on aggregated rows, so it runs on a handful of values per task.
"""

from __future__ import annotations

import sys

import math
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double_text(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
    mantissa = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(digits) + exponent  # position of the decimal point after the first digit run
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{prefix}0.{'0' * -point}{mantissa}"
        if point >= len(mantissa):
            return f"{prefix}{mantissa}{'0' * (point - len(mantissa))}.0"
        return f"{prefix}{mantissa[:point]}.{mantissa[point:]}"
    return f"{prefix}{mantissa[0]}.{mantissa[1:] or '0'}E{point - 1}"


@F.pandas_udf(T.StringType())
def java_double_text_udf(values: pd.Series) -> pd.Series:
    """Arrow hands NULL doubles over as NaN; callers pass non-NULL totals only."""
    return values.astype("float64").map(java_double_text)


# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
