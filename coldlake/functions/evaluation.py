"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap a select expression so it is evaluated once per row, however often it is referenced.

    Catalyst inlines an aliased expression into every filter that references it, which would parse
    the same text repeatedly. It does not inline through a generator.
    """
    return F.explode(F.array(expr))
