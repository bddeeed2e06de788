"""Column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(as_column(col).isNotNull() for col in cols)
