"""Walk-forward validation: would the purchase model have served, week after week?"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.operators.ranking import running_totals
from minecart.plans.models import classifier, positive_probability
from minecart.plans.samples import sliding_window_samples
from minecart.session import settled

#: The Mondays on which a model is trained and put to the test.
CUTOFFS = [date(2026, 3, 16) + timedelta(weeks=i) for i in range(11)]

FEATURES = ["n_pv", "n_fav", "n_cart", "n_buy", "hours_since", "m_events", "g_members"]
_SCORES = "cutoff date, member_id bigint, goods_id bigint, label int, score double"


def walk_forward_scores(samples: DataFrame, cutoffs: list[date] = CUTOFFS, family: str = "linear") -> DataFrame:
    """Score the samples of each cutoff by a model that learned from all earlier cutoffs.

    Returns (cutoff, member_id, goods_id, label, score).  An earlier sample's
    label covers the week after its own cutoff and so is complete.  Scores are
    null where the earlier samples lack a class.
    """
    inputs = settled(samples.select("cutoff", "member_id", "goods_id", "label",
                                    *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES]))
    classes = inputs.groupBy("cutoff").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")).collect()
    scores = samples.sparkSession.createDataFrame([], _SCORES)
    for cutoff in cutoffs:
        own = inputs.filter(F.col("cutoff") == F.lit(cutoff))
        earlier = [r for r in classes if r.cutoff < cutoff]
        score = F.lit(None).cast("double")
        if any(r.ones for r in earlier) and any(r.zeros for r in earlier):
            own = classifier(family, features=FEATURES).fit(inputs.filter(F.col("cutoff") < F.lit(cutoff))).transform(own)
            # Sums of another partitioning differ in the last digits only.
            score = F.round(positive_probability(own), 9)
        scores = scores.unionByName(own.select("cutoff", "member_id", "goods_id", "label", score.alias("score")))
    return scores


def weekly_report(scores: DataFrame, samples: DataFrame, cutoffs: list[date] = CUTOFFS) -> DataFrame:
    """(cutoff, n_train, n_scored, n_positive, auc), one row per cutoff.

    ``auc`` counts equal scores half and is null without scores of both
    classes.  One running total over all cutoffs serves every week.
    """
    per_score = scores.filter("score IS NOT NULL").groupBy("cutoff", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    below = F.col("cum_neg") - F.col("neg")
    sums = running_totals(per_score, [F.col("cutoff"), F.col("score")], ["neg"]).groupBy("cutoff").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.min(below).alias("before"), F.sum(F.col("pos") * (below + F.col("neg") / 2)).alias("u"))
    auc = sums.select("cutoff", F.try_divide(F.col("u") - F.col("p") * F.col("before"), F.col("p") * F.col("n")).alias("auc"))
    weeks = scores.sparkSession.createDataFrame([(c,) for c in cutoffs], "cutoff date")
    sizes = samples.groupBy("cutoff").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("ones"))
    is_own = F.col("at") == F.col("cutoff")
    # One row per cutoff on both sides.
    counts = (weeks.join(sizes.withColumnRenamed("cutoff", "at"), F.col("at") <= F.col("cutoff"), "left").groupBy("cutoff")
              .agg(*[F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(name)
                     for name, when, c in (("n_train", ~is_own, "n"), ("n_scored", is_own, "n"), ("n_positive", is_own, "ones"))]))
    return counts.join(auc, "cutoff", "left")


def walk_forward_validation(spark: SparkSession, base: str) -> DataFrame:
    """Weekly report of a purchase model that is trained anew every Monday on the weeks before."""
    samples = settled(sliding_window_samples(spark, base))
    return weekly_report(settled(walk_forward_scores(samples)), samples)


def run_walk_forward(spark: SparkSession, base: str, out: str, family: str = "linear") -> DataFrame:
    """Write the new tables ``<out>/scores`` and ``<out>/weekly_report`` and return the latter."""
    scores, report = os.path.join(out, "scores"), os.path.join(out, "weekly_report")
    samples = settled(sliding_window_samples(spark, base))
    walk_forward_scores(samples, family=family).write.partitionBy("cutoff").parquet(scores)
    weekly_report(spark.read.schema(_SCORES).parquet(scores), samples).write.parquet(report)
    return spark.read.parquet(report)
