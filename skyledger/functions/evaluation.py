"""Control over how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so it is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines a projection's expressions into the filter, but a generator acts as an
    optimization barrier.
    """
    return explode(array(expr))
