"""Sums over time spans without joining rows to the facts inside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minecart.operators.ranking import running_totals


def interval_sums(rows: DataFrame, facts: DataFrame, key: str, start: Column, end: Column, at: str, values: list[str],
                  by: list[str]) -> DataFrame:
    """Per group ``by`` of ``rows``: the sum of ``values`` over the facts in each row's span.

    A fact counts for a row if they share ``key`` and its ``at`` lies in
    [start, end).  The sum over a span is the running total at its end less
    that at its start, so the work grows with the rows and facts, not with
    their pairs, and a hot key is spread over tasks.  ``at``, ``start`` and
    ``end`` are whole numbers; use integer or decimal values for exact sums.
    """
    ends = F.explode(F.array(F.struct(start.alias("_at"), F.lit(False).alias("_ends")), F.struct(end.alias("_at"), F.lit(True).alias("_ends"))))
    marks = rows.select(F.col(key).alias("_key"), F.struct(*by).alias("_by"), ends.alias("_m")).select("_key", "_by", "_m.*", F.lit(0).alias("_fact"))
    points = facts.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_fact"), *values)
    # Marks sort before facts of the same time, which so belong to spans that start there.
    order = [F.col("_key"), F.col("_at"), F.col("_fact")]
    both = marks.unionByName(points, allowMissingColumns=True).fillna(0, values)
    totals = running_totals(both, order, values).filter("_fact = 0")
    sums = [F.sum(F.when(F.col("_ends"), F.col(f"cum_{v}")).otherwise(-F.col(f"cum_{v}"))).alias(v) for v in values]
    return totals.groupBy("_by").agg(*sums).select("_by.*", *values)
