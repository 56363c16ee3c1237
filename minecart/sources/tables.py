"""Declared schemas of the raw competition tables and a typed reader.

Reading with a declared schema keeps jobs from depending on inference, makes a
changed upstream file fail loudly, and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", _I), ("parent_id", _I), ("name", _S)),
    "goods": _schema(("goods_id", _L), ("category_id", _I), ("shop_id", _L), ("brand_id", _L),
                     ("price", _D), ("title", _S), ("tags", T.ArrayType(_S)), ("listed_at", _TS)),
    "members": _schema(("member_id", _L), ("registered_at", _TS), ("gender", _S), ("birth_year", _I),
                       ("city", _S), ("level", _I), ("channel", _S), ("tags", T.ArrayType(_S))),
    "behavior_log": _schema(("log_id", _L), ("member_id", _L), ("goods_id", _L), ("action", _S),
                            ("event_time", _TS), ("received_at", _TS), ("platform", _S),
                            ("device_id", _S), ("stay_ms", _L), ("extra", _S)),
    "trades": _schema(("trade_id", _L), ("lsn", _L), ("op", _S), ("member_id", _L), ("goods_id", _L),
                      ("qty", _I), ("unit_price", T.DecimalType(10, 2)),
                      ("coupon_amount", T.DecimalType(10, 2)), ("pay_amount", T.DecimalType(12, 2)),
                      ("status", _S), ("ship_city", _S), ("created_at", _TS), ("updated_at", _TS)),
    "samples": _schema(("sample_id", _L), ("member_id", _L), ("goods_id", _L), ("split", _S),
                       ("label", _I)),
    "reviews": _schema(("review_id", _L), ("trade_id", _L), ("member_id", _L), ("goods_id", _L),
                       ("rating", _I), ("content", _S), ("created_at", _TS)),
}


def table_path(base: str, name: str) -> str:
    """Location of a table inside a data folder: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` may be ``parquet``, ``csv`` (with a header row) or ``json``; the
    schema is the same for all three, so nothing is inferred.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(base, name))
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(os.path.join(base, f"{name}.csv"))
    if fmt == "json":
        return spark.read.schema(schema).json(os.path.join(base, f"{name}.json"))
    raise ValueError(f"unsupported format {fmt!r}")


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
