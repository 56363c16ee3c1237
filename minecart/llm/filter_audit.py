"""What each text filter removes, for every order in which filters may run.

Each filter stores the ids of the documents that fail it.  A document survives
the filters before a step if it is in none of their id tables (left-anti
joins), and the step removes the survivors that are in its own (left-semi
joins).  What an order removes up to a step depends only on which filters ran,
so five filters need 32 sets of survivors, not one for each of 120 orders.

All joins are on document ids alone.  Documents that no filter fails survive
everywhere and are only counted.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import chain, combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.llm.expressions import let, read_table
from minecart.session import checkpoint_dir, settled

#: The filter of identical texts.
COPIES = "E"


def failed_filters(text: Column) -> Column:
    """Letters of the filters that a text fails by itself; null counts as empty.

    A: under 100 words.  B: fewer than 80 % of its words are distinct.  C: more
    than 10 % of its characters are capitals A to Z.  D: holds any of #$%&*|.
    """
    def judge(words: Column) -> Column:
        n = F.size(words)
        return F.array(F.when(n < 100, "A"), F.when(100 * F.size(F.array_distinct(words)) < 80 * n, "B"),
                       F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), "C"),
                       F.when(F.rlike(text, F.lit("[#$%&*|]")), "D"))

    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    return F.array_compact(let(words, judge))


def store_failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Judge documents (doc_id, part, text) and store one id table per filter.

    Returns the documents' (doc_id, part) and the id tables by filter.  Of
    equal texts all but the one with the smallest id fail filter E.  Rows
    without an id are left out; rows that repeat one count as one document,
    which fails what any of them fails and belongs to the first part by name.
    """
    text = F.coalesce("text", F.lit(""))
    marks = (docs.filter("doc_id is not null")
             .select("doc_id", "part", F.unhex(F.sha2(text, 256)).alias("digest"), failed_filters(text).alias("failed"))
             .transform(settled))
    ids = marks.groupBy("doc_id").agg(F.min("part").alias("part"))
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing = (marks.select("doc_id", F.explode("failed").alias("filter"))
               .union(ids.join(firsts, "doc_id", "left_anti").select("doc_id", F.lit(COPIES))))
    folder = f"{checkpoint_dir(docs.sparkSession)}/failing-ids-{uuid.uuid4()}"
    failing.write.partitionBy("filter").parquet(folder)
    stored = docs.sparkSession.read.schema("doc_id long, filter string").parquet(folder)
    return ids, {f: stored.filter(F.col("filter") == f).select("doc_id") for f in ["A", "B", "C", "D", COPIES]}


def removals(ids: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter removes after each set of earlier filters.

    ``ids`` is (doc_id, part, good, toxic), one row per document; ``failing``
    maps filters, named by one letter each, to tables of doc_id.  Returns
    (part, earlier, filter, removed, good_lost, toxic_lost) without zero rows;
    ``earlier`` holds the letters of the filters before, in order.
    """
    names = sorted(failing)
    earlier = ["".join(s) for s in chain.from_iterable(combinations(names, n) for n in range(len(names)))]
    failed = ids.join(reduce(DataFrame.union, failing.values()), "doc_id", "left_semi")
    # Dealt out by id before each document meets all sets, so that only single rows are shuffled.
    survivors = failed.repartition("doc_id").withColumn("earlier", F.explode(F.array(*map(F.lit, earlier))))
    for name in names:
        fails = failing[name].withColumnRenamed("doc_id", "failed_id")
        survivors = survivors.join(fails, (F.col("doc_id") == F.col("failed_id")) & F.contains("earlier", F.lit(name)),
                                   "left_anti")
    survivors = survivors.persist()
    removed = [survivors.filter(~F.contains("earlier", F.lit(name))).join(failing[name], "doc_id", "left_semi")
               .withColumn("filter", F.lit(name)) for name in names]
    counts = settled(reduce(DataFrame.union, removed).groupBy("part", "earlier", "filter").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")))
    survivors.unpersist()
    return counts


def audit_orders(ids: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """One row per part, order of the filters and step; see ``removals`` for the arguments.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley).  No documents give no rows.
    """
    names = sorted(failing)
    steps = [("".join(order), i + 1, f, "".join(sorted(order[:i]))) for order in permutations(names) for i, f in enumerate(order)]
    table = ids.sparkSession.createDataFrame([(i, *s) for i, s in enumerate(steps)],
                                             "row int, filter_order string, step int, filter string, earlier string")
    parts = ids.groupBy("part").agg(F.count("*").alias("total"))
    grid = parts.withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(table), "row")
    counts = grid.join(removals(ids, failing), ["part", "earlier", "filter"], "left").fillna(
        0, ["removed", "good_lost", "toxic_lost"])
    of_filter = Window.partitionBy("part", "filter")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    # A filter removes all that fail it when it runs first, and only what no other fails when it runs last.
    return counts.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.max("removed").over(of_filter) - F.col("removed")).alias("redundant"),
        F.min("removed").over(of_filter).alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"))


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five text filters over all documents, by language; see ``audit_orders`` for the columns."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    ids, failing = store_failing_ids(docs)
    return audit_orders(ids.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"]), failing)
