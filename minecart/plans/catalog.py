"""Jobs over the dimension tables: members, goods, categories.

Cleaning rules, price validation, encoders and data-quality reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.functions.text import clean_label, clean_title
from minecart.operators.ranking import global_row_number, with_totals
from minecart.sources.tables import Tables

# A valid list price lies strictly between these bounds; 9,999,999.0 and
# similar placeholders sit above the upper one.
MIN_PRICE, MAX_PRICE = 0.0, 1_000_000.0

# Plausible birth years; others are data-entry placeholders.
MIN_BIRTH_YEAR, MAX_BIRTH_YEAR = 1920, 2015
REFERENCE_YEAR = 2026


def valid_price(col: str = "price") -> Column:
    return (F.col(col) > MIN_PRICE) & (F.col(col) < MAX_PRICE)


def price_flag(col: str = "price") -> Column:
    p = F.col(col)
    return (F.when(p.isNull(), F.lit("missing")).when(p <= MIN_PRICE, F.lit("non_positive"))
            .when(p >= MAX_PRICE, F.lit("placeholder")).otherwise(F.lit("ok")))


def n_distinct_tags(col: str = "tags") -> Column:
    """Distinct non-null tags; 0 for a null or empty list."""
    return F.coalesce(F.size(F.array_distinct(F.array_compact(F.col(col)))), F.lit(0)).cast("int")


def norm_gender(col: str = "gender") -> Column:
    g = F.lower(F.trim(F.col(col)))
    return F.when(g.isin("m", "male"), F.lit("M")).when(g.isin("f", "female"), F.lit("F"))


def valid_birth_year(col: str = "birth_year") -> Column:
    y = F.col(col)
    return F.when((y >= MIN_BIRTH_YEAR) & (y <= MAX_BIRTH_YEAR), y)


# ---------------------------------------------------------------- members

def clean_members(spark: SparkSession, base: str) -> DataFrame:
    """Clean member table: gender M/F/null, plausible birth year and age,
    normalized city, channel 'unknown' when missing, distinct tag count."""
    m = Tables(spark, base).members
    by = valid_birth_year()
    return m.select(
        "member_id", "registered_at", norm_gender().alias("gender"), by.alias("birth_year"),
        (F.lit(REFERENCE_YEAR) - by).cast("int").alias("age"), clean_label("city").alias("city"),
        "level", F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"),
        n_distinct_tags().alias("n_tags"))


def write_clean_members(spark: SparkSession, base: str, out: str) -> int:
    """Write the clean member table to ``out``; returns its row count."""
    clean_members(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).count()


def impute(spark: SparkSession, base: str) -> DataFrame:
    """Fill implausible or missing birth years with the mean of valid ones
    (rounded half up) and missing channels with the most common channel
    (ties to the smaller string)."""
    m = Tables(spark, base).members.withColumn("_by", valid_birth_year())
    mean = m.agg(F.round(F.avg("_by"), 0).cast("int").alias("_mean"))
    counts = m.filter(F.col("channel").isNotNull()).groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.agg(F.min_by("channel", F.struct(-F.col("n"), F.col("channel"))).alias("_mode"))
    return (with_totals(with_totals(m, mean), mode)
            .select("member_id", F.coalesce("_by", "_mean").alias("birth_year"),
                    F.col("_by").isNull().alias("birth_imputed"),
                    F.coalesce("channel", "_mode").alias("channel")))


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    """Integer codes for normalized cities: 0 for null, then 1, 2, ... by
    member count descending, ties by city in code-point order."""
    m = Tables(spark, base).members
    counts = m.groupBy(clean_label("city").alias("city_norm")).agg(F.count(F.lit(1)).alias("n_members"))
    named = global_row_number(counts.filter(F.col("city_norm").isNotNull()),
                              [F.col("n_members").desc(), F.col("city_norm").asc()], "code")
    nulls = counts.filter(F.col("city_norm").isNull()).withColumn("code", F.lit(0))
    return named.unionByName(nulls).select("city_norm", "n_members", F.col("code").cast("int"))


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Row, null and exact distinct counts of every scalar member column.

    Columns are unpivoted to (column_name, value as text) so one shuffle
    computes the distinct counts of all columns together.
    """
    cols = ["member_id", "registered_at", "gender", "birth_year", "city", "level", "channel"]
    m = Tables(spark, base).members
    longf = m.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv"))
    longf = longf.select("kv.column_name", "kv.value")
    return longf.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"),
        F.countDistinct("value").alias("n_distinct"))


# ---------------------------------------------------------------- goods

def clean_goods(spark: SparkSession, base: str) -> DataFrame:
    """Clean goods table: price validated with a flag, category checked
    against the category tree, title normalized, distinct tag count.
    No goods row is dropped."""
    t = Tables(spark, base)
    known = t.categories.select("category_id").distinct().withColumn("category_known", F.lit(True))
    g = t.goods.join(known, "category_id", "left")
    return g.select(
        "goods_id", "category_id", F.coalesce("category_known", F.lit(False)).alias("category_known"),
        "shop_id", "brand_id", F.when(valid_price(), F.col("price")).alias("price"),
        price_flag().alias("price_flag"), clean_title("title").alias("title"),
        n_distinct_tags().alias("n_tags"), "listed_at")


def write_clean_goods(spark: SparkSession, base: str, out: str) -> dict[str, int]:
    """Write the cleaned goods table to ``out`` and report counts per price
    flag and of goods whose category is unknown."""
    clean_goods(spark, base).write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    report = {f"price_{r['price_flag']}": r["n"] for r in
              written.groupBy("price_flag").agg(F.count(F.lit(1)).alias("n")).collect()}
    report["unknown_category"] = written.filter(~F.col("category_known")).count()
    return report


def price_outliers(spark: SparkSession, base: str, z: float = 4.0, min_count: int = 20) -> DataFrame:
    """Goods with missing, non-positive or placeholder prices, and goods whose
    log price lies more than ``z`` sample standard deviations from the mean of
    valid log prices in the same category (categories with at least
    ``min_count`` valid prices)."""
    g = Tables(spark, base).goods
    x = F.log(F.col("price"))
    stats = (g.filter(valid_price()).groupBy("category_id")
             .agg(F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_sd"), F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= min_count))
    j = g.join(stats, "category_id", "left")
    p = F.col("price")
    reason = (F.when(p.isNull(), F.lit("missing")).when(p <= MIN_PRICE, F.lit("non_positive"))
              .when(p >= MAX_PRICE, F.lit("placeholder"))
              .when(x > F.col("_mu") + z * F.col("_sd"), F.lit("high"))
              .when(x < F.col("_mu") - z * F.col("_sd"), F.lit("low")))
    return (j.select("goods_id", "category_id", "price", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Z-score of log price using the mean and sample standard deviation of
    valid log prices; null for invalid prices."""
    g = Tables(spark, base).goods
    x = F.when(valid_price(), F.log(F.col("price")))
    stats = g.agg(F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_sd"))
    return with_totals(g, stats).select("goods_id", ((x - F.col("_mu")) / F.col("_sd")).alias("price_z"))


def quantile_binning(spark: SparkSession, base: str, bins: int = 10, accuracy: int = 100_000) -> DataFrame:
    """Equal-frequency price bins 0..bins-1 for goods with a valid price.

    Bin edges are approximate quantiles from one distributed aggregation; a
    goods falls in the number of edges at or below its price, so higher
    prices never get lower bins and equal prices share a bin.
    """
    g = Tables(spark, base).goods.filter(valid_price())
    probs = [i / bins for i in range(1, bins)]
    edges = g.agg(F.percentile_approx("price", probs, accuracy).alias("_edges"))
    b = F.aggregate(F.col("_edges"), F.lit(0), lambda acc, e: acc + F.when(F.col("price") >= e, 1).otherwise(0))
    return with_totals(g, edges).select("goods_id", "price", b.cast("int").alias("bin"))


# ---------------------------------------------------------------- integrity

def referential_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Per foreign-key relation: non-null references, references to a missing
    parent key, and distinct missing keys.

    Child values are counted per distinct value before the anti-match, so a
    hot key costs one row however often it repeats.
    """
    t = Tables(spark, base)
    relations = [
        ("behavior_log.member_id", t.behavior_log, "member_id", t.members, "member_id"),
        ("trades.member_id", t.trades, "member_id", t.members, "member_id"),
        ("samples.member_id", t.samples, "member_id", t.members, "member_id"),
        ("behavior_log.goods_id", t.behavior_log, "goods_id", t.goods, "goods_id"),
        ("trades.goods_id", t.trades, "goods_id", t.goods, "goods_id"),
        ("samples.goods_id", t.samples, "goods_id", t.goods, "goods_id"),
        ("goods.category_id", t.goods, "category_id", t.categories, "category_id"),
        ("categories.parent_id", t.categories, "parent_id", t.categories, "category_id"),
        ("reviews.trade_id", t.reviews, "trade_id", t.trades, "trade_id"),
    ]
    parts = []
    for name, child, ccol, parent, pcol in relations:
        values = (child.filter(F.col(ccol).isNotNull()).groupBy(F.col(ccol).cast("bigint").alias("_v"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        keys = parent.select(F.col(pcol).cast("bigint").alias("_v")).distinct().withColumn("_known", F.lit(True))
        j = values.join(keys, "_v", "left")
        orphan = F.col("_known").isNull()
        parts.append(j.agg(
            F.lit(name).alias("relation"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
            F.sum(F.when(orphan, 1).otherwise(0)).cast("bigint").alias("n_orphan_keys")))
    return reduce(DataFrame.unionByName, parts)

