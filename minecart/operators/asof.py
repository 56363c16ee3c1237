"""As-of join: for each row the latest fact of its key before the row's time.

One ordered pass over a key would put a hot key into one task.  Here rows and
facts of a key meet in short time buckets, and only one row per bucket takes
part in the pass that carries the latest fact over to later buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MINUTES = 10


def latest_before(rows: DataFrame, facts: DataFrame, key: str, time: str, fact_time: str, tie: str,
                  minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add ``fact`` to every row: the struct of the latest of ``facts`` with the row's ``key`` and an earlier time.

    A fact at the very time of a row is too late for it; of facts at one time
    the one with the highest ``tie`` counts.  ``fact`` is null where there is none.
    """
    def placed(df: DataFrame, at: str, is_fact: int) -> DataFrame:
        micros = F.unix_micros(at)
        own = F.struct(*df.columns)
        return df.select(F.col(key).alias("_key"), F.floor(micros / F.lit(minutes * 60_000_000)).alias("_bucket"), micros.alias("_at"),
                         F.lit(is_fact).alias("_is_fact"), (F.col(tie) if is_fact else F.lit(None)).alias("_tie"),
                         (F.lit(None) if is_fact else own).alias("_row"), (own if is_fact else F.lit(None)).alias("fact"))

    both = placed(rows, time, 0).union(placed(facts, fact_time, 1))
    # Rows sort before facts of the same time and so don't see them.
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy("_at", "_is_fact", "_tie")
    near = both.withColumn("fact", F.last("fact", ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by("fact", F.when(F.col("_is_fact") == 1, F.struct("_at", "_tie")))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_key", "_bucket").agg(last.alias("_last"))
               .select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    return (near.filter("_is_fact = 0").join(carried, ["_key", "_bucket"], "left")
            .select("_row.*", F.coalesce("fact", "_carried").alias("fact")))
