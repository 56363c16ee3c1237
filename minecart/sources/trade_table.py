"""A current-state trade table that change batches are upserted into.

Trades are spread over buckets by a hash of their id.  A batch reads and
rewrites only the buckets that it touches.  New files never replace old ones:
they form a new version of these buckets, which takes effect when one row per
bucket is added to a small index.  A crash before that leaves the table as it
was, and a reader never sees half a batch.

Deleted trades stay in the files with their last ``lsn``, so that an older
change that arrives later can't bring them back; readers leave them out.  One
writer at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.sources.tables import SCHEMAS
from minecart.sources.trades import STATE_COLUMNS, TRADE_COLUMNS, latest_changes

# Buckets of a new table; about a million trades in each are easy to rewrite.
BUCKETS = 256

_INDEX = "buckets int, bucket int, version string, number bigint"
_ROWS = ", ".join(["trade_id bigint", "op string", *[f"{c} {SCHEMAS['trades'][c].dataType.simpleString()}" for c in STATE_COLUMNS],
                   "last_lsn bigint"])


def _index(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_INDEX).parquet(f"{path}/index")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _INDEX)


def _current(index: DataFrame) -> DataFrame:
    """The newest version of each bucket."""
    return index.groupBy("bucket").agg(F.max_by(F.struct("version", "buckets"), "number").alias("v"),
                                       F.max("number").alias("number")).select("bucket", "v.*", "number")


def _rows(spark: SparkSession, path: str, places: list) -> DataFrame:
    """All rows of the given bucket versions, deleted trades included."""
    if not places:
        return spark.createDataFrame([], _ROWS)
    return spark.read.schema(_ROWS).parquet(*[f"{path}/data/{p.version}/bucket={p.bucket}" for p in places])


def apply_changes(path: str, changes: DataFrame, buckets: int = BUCKETS) -> int:
    """Upsert raw change rows into the table at ``path`` and return how many buckets were rewritten.

    The change with the highest lsn wins, whatever the order or number of
    batches.  A new table gets ``buckets`` buckets; an existing one keeps its own.
    """
    spark = changes.sparkSession
    current = {p.bucket: p for p in _current(_index(spark, path)).collect()}
    buckets = next((p.buckets for p in current.values()), buckets)
    bucket = F.pmod(F.xxhash64("trade_id"), F.lit(buckets)).cast("int")
    new = latest_changes(changes).persist()
    try:
        touched = [r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return 0
        old = _rows(spark, path, [current[b] for b in touched if b in current])
        state = F.struct("op", *STATE_COLUMNS, "last_lsn")
        merged = (old.unionByName(new).groupBy("trade_id").agg(F.max_by(state, "last_lsn").alias("s"))
                  .select("trade_id", "s.*", bucket.alias("bucket")))
        version = str(uuid.uuid4())
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/data/{version}")
    finally:
        new.unpersist()
    number = 1 + max((p.number for p in current.values()), default=0)
    rows = [(buckets, b, version, number) for b in touched]
    spark.createDataFrame(rows, _INDEX).coalesce(1).write.mode("append").parquet(f"{path}/index")
    return len(touched)


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """The live trades of the table at ``path``."""
    return _rows(spark, path, _current(_index(spark, path)).collect()).filter("op <> 'D'").select(*TRADE_COLUMNS)
