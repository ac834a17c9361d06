"""The one Euclidean distance expression used by every spatial operator.

Neighbour search, density clustering and the k-distance curve must agree to
the last bit: a radius proposed from the curve equals some pair's distance,
and that pair must then count as within the radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """sqrt of the summed squared coordinate differences, in a fixed order."""
    total = None
    for x, y in zip(a, b):
        diff = x - y
        total = diff * diff if total is None else total + diff * diff
    return F.sqrt(total)
