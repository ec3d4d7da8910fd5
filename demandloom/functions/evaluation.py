"""Helpers for controlling how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row. Use the result as the top-level ``withColumn`` expression.

    Catalyst inlines a regular column's expression into the filters and lambdas that reference it, so
    an expensive one would be recomputed for every array element. Generators are never inlined.
    """
    return explode(array(expr))
