"""Mix documents of several sources to target weights.

Every row draws a hash-random key.  Within a source, rows are taken in key
order until the source's word budget is used up; a budget above the source's
size repeats it in whole epochs first.  The order is cut into ranges of the
key, so a source that holds most rows is still sorted and summed in many
tasks: word counts are summed per range, prefix sums over the ranges give each
range its offset, and a window adds the running sum inside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.llm.expressions import read_table, word_count
from minecart.session import checkpoint_dir, settled

#: Weights given to the sources in ascending order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of all words.
VOLUME = 1.5
#: Times a document may be taken.
MAX_EPOCHS = 2
#: Key ranges per source, as a power of two: 1,024 ranges keep a source of ten
#: billion rows at ten million narrow rows a window.
RANGE_BITS = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, volume: float = VOLUME,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget of every source.

    ``sizes`` has one row (source_key, source, source_size) per source.  Each
    source gets a share of ``volume`` times all words by its weight, but at
    most ``max_epochs`` times its own size; what it can't use is shared among
    the others by weight.  With sources in ascending order of limit / weight,
    the full ones are a prefix, so running sums give the common level at once.
    The windows here see one narrow row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("ratio", "source_key")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    position = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    ranked = (sizes
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("ratio", F.col("limit") / F.col("weight")))
    rest = volume * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", rest / open_weight)
    level = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return levels.select("source_key", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, source: Column, keys: list[Column], seed: int = 42,
                weights: tuple[int, ...] = WEIGHTS, volume: float = VOLUME,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words of each row the mix takes.

    ``size`` is a row's number of words, ``source`` its source (null is a
    source of its own, last in order) and ``keys`` the columns that identify
    the row; the draw depends on them and ``seed`` alone, so reruns agree.
    Returns (doc, size, source_size, target, taken), where the struct ``doc``
    holds the input row, so its column names may be anything.  ``taken`` sums
    to the rounded target in every source: only the row at the cut is taken in
    part.  Rows without words and tables without rows take nothing; repeated
    rows are rows like any other.
    """
    draw = F.xxhash64(F.lit(seed), *keys)
    rows = (docs.select(F.struct("*").alias("doc"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                        source.alias("source"), draw.alias("draw"))
            .withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
            .withColumn("range", F.shiftright("draw", 64 - RANGE_BITS)))
    ranges = rows.groupBy("source_key", "source", "range").agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("source_key", "source").agg(F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(source_targets(sizes, weights, volume, max_epochs), "source_key")
               .select("source_key", "range", "offset", "source_size", "target"))
    inside = (Window.partitionBy("source_key", "range").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.expr("try_divide(round(target), source_size)").cast("long"), F.lit(0))
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (rows.join(offsets, ["source_key", "range"])
            .withColumn("start", start).withColumn("epochs", epochs)
            .withColumn("last", budget - F.col("epochs") * F.col("source_size") - F.col("start"))
            .select("doc", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", "last"))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken.

    A document that the budget cuts stays whole; one without words is left
    out, as no budget covers it.  Columns are those of the input.
    """
    taken = mix_sources(docs, word_count(F.col("text")), F.col("source"), [F.col("doc_id"), F.col("text")])
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return (taken.filter("taken > 0").withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select("doc.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document.

    Returns (doc_id, size, source_size, target, taken).  Texts are read once:
    their word counts are checkpointed, and only those are sorted and summed.
    """
    checkpoint_dir(spark)
    sizes = (read_table(spark, folder, "documents")
             .select("doc_id", "source", word_count(F.col("text")).alias("size")).transform(settled))
    mixed = mix_sources(sizes, F.col("size"), F.col("source"), [F.col("doc_id")])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")
