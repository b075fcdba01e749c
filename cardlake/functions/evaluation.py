"""Helpers for avoiding repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Use in a `select` list.

    Spark inlines a projected expression into every downstream filter that references it, so a
    filter on thirty parsed fields would parse thirty times. Generator output is never inlined.
    """
    return explode(array(expr))
