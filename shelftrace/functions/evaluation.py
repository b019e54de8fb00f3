"""Helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters and projections reference it.

    Spark inlines a column's definition into every filter that references it, which would parse a document
    repeatedly. Generator output is not inlined.
    """
    return F.explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
