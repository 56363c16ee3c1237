"""Ranking and totals without funnelling a whole table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_dense_rank(df: DataFrame, col: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Dense rank of ``col`` over the whole DataFrame.

    Only the distinct values of ``col`` pass through the single ordered
    window.  For counts that sum to N there are at most sqrt(2N) distinct
    values, so that step stays small however large the input grows; the rank
    is then joined back on the value.
    """
    order = F.col(col).desc() if descending else F.col(col).asc()
    values = df.select(col).distinct()
    ranked = values.withColumn(name, F.row_number().over(Window.orderBy(order)))
    return df.join(ranked, col)


def top_n_per_group(df: DataFrame, group: list[str] | str, order: list[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered 1..n.

    ``order`` must end in a unique tie-breaker so the ranking is repeatable.
    """
    groups = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    Each column becomes a scalar subquery; Spark merges the subqueries of one
    aggregate into a single computation and uses the result as a constant,
    so the large side is neither joined, shuffled nor collected.
    """
    for name in totals.columns:
        df = df.withColumn(name, totals.select(name).scalar())
    return df


def running_totals(df: DataFrame, order: list[Column], cols: list[str], prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><col>``: the sum of ``col`` over all rows up to and
    including this one in a total order, without a single-partition window.

    The frame is range-partitioned and sorted, each row is tagged with its
    partition index and the result is checkpointed to the shared checkpoint
    folder, so partition boundaries are fixed.  Per-partition sums (one row
    per partition, safe to broadcast) give each partition's offset, and each
    running total is that offset plus a running sum within the partition.
    ``order`` must be a total order (end with a unique key).
    """
    from minecart.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    parts = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_p_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *[F.coalesce(F.sum(f"_p_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                     for c in cols])
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), "_pid")
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.sum(c).over(within)).drop(f"_o_{c}")
    return out.drop("_pid")


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Number rows 1..N in a total order (see ``running_totals``)."""
    return (running_totals(df.withColumn("_one", F.lit(1)), order, ["_one"], prefix="_rn")
            .withColumnRenamed("_rn_one", name).drop("_one"))


def ntile_of(row_no: Column, total: Column, n: int) -> Column:
    """Group 1..n of the row numbered ``row_no`` (1-based) out of ``total`` rows.

    Groups differ in size by at most one and earlier groups take the extra
    rows, as SQL ``ntile`` does.
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(row_no <= big, F.floor((row_no - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((row_no - big - 1) / q) + 1).cast("int")
