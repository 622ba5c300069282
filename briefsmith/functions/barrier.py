"""Optimizer barrier for isolating expensive expressions in a query plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimizer_barrier(expr: Column) -> Column:
    """Evaluate an expression in a separate plan node.

    This stops the optimizer from inlining it into downstream filters, or combining it with other
    large expressions into a generated method that is too large for the JVM to compile.
    """
    return F.explode(F.array(expr))
