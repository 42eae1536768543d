"""Values that array functions use again and again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used.

    A column that a lambda refers to may be computed anew for each element of the array.
    """
    return F.transform(F.array(value), use)[0]
