"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COLUMNS_PER_STEP = 6


def eval_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, however often it is referenced downstream.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    reparse a line for every field in the predicate. Filters on a generator's output are never pushed below it.
    """
    return F.explode(F.array(expr))


def with_columns_eval_once(rows: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add many expensive new columns like `withColumns`, evaluating each once per row (see `eval_once`).

    Columns are added in small batches. In a single step, the generated code would exceed the JVM's
    8,000-byte method limit for JIT compilation and run at a third of the speed.
    """
    aliased_cols = [expr.alias(name) for name, expr in exprs.items()]
    for start in range(0, len(aliased_cols), _COLUMNS_PER_STEP):
        rows = rows.select(
            "*",
            F.inline(
                F.array(F.struct(*aliased_cols[start : start + _COLUMNS_PER_STEP]))
            ),
        )
    return rows
