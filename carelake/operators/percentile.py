"""Exact and approximate group percentiles without buffering a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer; when one group holds a third of the data that buffer sits
in one task. The exact method here is a distributed selection instead: each
round counts values per (group, bucket) over the current value range of the
target rank, keeps only the bucket that holds the rank, and narrows the range
by a factor of ``buckets``. Every round is a partial + final aggregate whose
result has at most ``groups x 2 x buckets`` rows, and the per-round state
(two rows per group) is checkpointed to cut lineage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import checkpoint_root


BROADCAST_RANGES = 100_000  # rows of a few numbers each


def _fraction(q: float | str | Decimal) -> tuple[int, int]:
    d = Decimal(str(q))
    if not (Decimal(0) <= d <= Decimal(1)):
        raise ValueError("percentile must lie in [0, 1]")
    num, den = d.as_integer_ratio()
    return num, den


def exact_group_percentile(df: DataFrame, group: str, value: str, q: float | str = "0.97",
                           scale: int = 2, buckets: int = 1 << 16, max_rounds: int = 12) -> DataFrame:
    """``group, n, percentile`` with linear interpolation between order statistics.

    Position ``q x (n - 1)`` (zero-based, ties kept), as in the usual
    "linear" definition. ``value`` is a decimal column of the given scale;
    the result is an exact decimal. ``df`` should be cheap to rescan (a
    written table), since each round reads it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    num, den = _fraction(q)
    unit = 10 ** scale
    units = df.select(F.col(group).alias("g"), (F.col(value) * F.lit(unit)).cast("long").alias("u")).filter(
        F.col("u").isNotNull())
    stats = units.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("u").alias("lo"), F.max("u").alias("hi"))
    pos = (F.col("n") - 1) * F.lit(num)
    rank_lo = F.floor(pos / F.lit(den)).cast("long")
    frac = (pos % F.lit(den)).cast("long")
    base = stats.select("g", "n", "lo", "hi", rank_lo.alias("r_lo"), frac.alias("frac"))
    state = base.select(
        "g", "n", "frac", F.inline(F.array(
            F.struct(F.lit("lo").alias("which"), F.col("r_lo").alias("r")),
            F.struct(F.lit("hi").alias("which"),
                     F.least(F.col("r_lo") + F.when(F.col("frac") > 0, 1).otherwise(0), F.col("n") - 1).alias("r")))),
        "lo", "hi", F.lit(0).cast("long").alias("below")).checkpoint(eager=True)
    for round_no in range(max_rounds + 1):
        active = state.filter(F.col("lo") < F.col("hi"))
        ranges_left = active.count()
        if not ranges_left:
            break
        if round_no == max_rounds:
            raise RuntimeError("percentile selection did not converge")
        width = ((F.col("hi") - F.col("lo")) / F.lit(buckets)).cast("long") + 1
        ranges = active.select("g", "which", "lo", "hi", width.alias("w"))
        if ranges_left <= BROADCAST_RANGES:  # else a group with many rows would meet in one task
            ranges = F.broadcast(ranges)
        hits = (units.join(ranges, "g")
                .filter((F.col("u") >= F.col("lo")) & (F.col("u") <= F.col("hi")))
                .groupBy("g", "which", ((F.col("u") - F.col("lo")) / F.col("w")).cast("long").alias("bucket"))
                .agg(F.count(F.lit(1)).alias("c"), F.min("u").alias("b_lo"), F.max("u").alias("b_hi")))
        cum = Window.partitionBy("g", "which").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        located = (hits.withColumn("upto", F.sum("c").over(cum))
                   .join(active.select("g", "which", "r", "below"), ["g", "which"])
                   .filter((F.col("below") + F.col("upto") - F.col("c") <= F.col("r"))
                           & (F.col("r") < F.col("below") + F.col("upto")))
                   .select("g", "which", F.col("b_lo").alias("new_lo"), F.col("b_hi").alias("new_hi"),
                           (F.col("below") + F.col("upto") - F.col("c")).alias("new_below")))
        state = (state.join(located, ["g", "which"], "left")
                 .select("g", "n", "frac", "which", "r",
                         F.coalesce("new_lo", "lo").alias("lo"), F.coalesce("new_hi", "hi").alias("hi"),
                         F.coalesce("new_below", "below").alias("below"))).checkpoint(eager=True)
    picked = state.groupBy("g", "n", "frac").agg(
        F.max(F.when(F.col("which") == "lo", F.col("lo"))).alias("v_lo"),
        F.max(F.when(F.col("which") == "hi", F.col("lo"))).alias("v_hi"))
    v_lo = F.col("v_lo").cast("decimal(38,0)")
    v_hi = F.col("v_hi").cast("decimal(38,0)")
    scaled = v_lo * F.lit(den) + (v_hi - v_lo) * F.col("frac").cast("decimal(38,0)")
    result = scaled / F.lit(unit * den).cast("decimal(38,0)")
    return picked.select(F.col("g").alias(group), "n", result.alias("percentile"))


def approx_group_percentile(df: DataFrame, group: str, value: str, q: float = 0.97,
                            accuracy: int = 100000) -> DataFrame:
    """``group, n, percentile``: a value of the group whose rank is within ``n / accuracy`` of the target."""
    return df.groupBy(group).agg(F.count(F.col(value)).alias("n"),
                                 F.percentile_approx(value, q, accuracy).alias("percentile"))
