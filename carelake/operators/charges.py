"""Usual charges per procedure and how providers' charges compare with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import new_run_dir
from carelake.sources.lake import roundtrip


def group_medians(values: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """The exact median of a money column per group, each row counted ``weight`` times; keys and values not null.

    Equal values are combined first. What is left is sorted in ranges over all
    groups at once, so a group of any size is spread over tasks; a running count
    inside each range, started at the group's count in earlier ranges, finds the
    middle values.
    """
    spark = values.sparkSession
    counts = roundtrip(spark, values.groupBy(*keys, value).agg(F.sum(weight).alias("n")), f"{new_run_dir(spark, 'counts')}/counts")
    ranges = roundtrip(spark, counts.repartitionByRange(*keys, value).withColumn("range", F.spark_partition_id()),
                       f"{new_run_dir(spark, 'ranges')}/ranges")
    group = Window.partitionBy(*keys)
    parts = (ranges.groupBy(*keys, "range").agg(F.sum("n").alias("size")).withColumn("total", F.sum("size").over(group))
             .withColumn("before", F.sum("size").over(group.orderBy("range")) - F.col("size")).drop("size"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy(value))
    middle = [F.floor((F.col("total") + k) / 2) for k in (1, 2)]
    hits = sum(((F.col("upto") - F.col("n") < m) & (m <= F.col("upto"))).cast("int") for m in middle)
    return (ranges.join(parts, [*keys, "range"]).withColumn("upto", upto).withColumn("hits", hits).where("hits > 0")
            .groupBy(*keys).agg((F.sum(F.col(value) * F.col("hits")) * F.lit("0.5").cast("decimal(2,1)"))
                                .cast("decimal(21,3)").alias("median")))


def provider_charge_index(lines: DataFrame) -> DataFrame:
    """Charges of every provider against the usual ones for the same procedures.

    ``lines`` have claim type, provider, procedure and charge. The usual charge
    is the median over all lines of the type and procedure. An index above 1
    means more expensive billing than usual.
    """
    spark = lines.sparkSession
    charge = "LINE_SUBMITTED_CHARGE_AMOUNT"
    billed = lines.where(F.col("PROCEDURE_CODE").isNotNull() & F.col(charge).isNotNull()).groupBy(
        "CLAIM_TYPE", "PROVIDER_KEY", "PROCEDURE_CODE", charge).agg(F.count("*").alias("lines"))
    billed = roundtrip(spark, billed, f"{new_run_dir(spark, 'charges')}/charges")
    usual = group_medians(billed, ["CLAIM_TYPE", "PROCEDURE_CODE"], charge, "lines")
    per_procedure = billed.groupBy("CLAIM_TYPE", "PROVIDER_KEY", "PROCEDURE_CODE").agg(
        F.sum("lines").alias("lines"), F.sum(F.col(charge) * F.col("lines")).alias("charged"))
    totals = per_procedure.join(usual, ["CLAIM_TYPE", "PROCEDURE_CODE"]).groupBy("CLAIM_TYPE", "PROVIDER_KEY").agg(
        F.sum("lines").alias("lines"), F.sum("charged").cast("decimal(38,2)").alias("charged"),
        F.sum((F.col("median") * F.col("lines").cast("decimal(16,0)")).cast("decimal(38,3)")).alias("usual"))
    index = F.when(F.col("usual") > 0, F.col("charged").cast("double") / F.col("usual").cast("double"))
    return totals.select("CLAIM_TYPE", "PROVIDER_KEY", "lines", "charged", F.round("usual", 2).cast("decimal(38,2)").alias("expected"),
                         index.alias("charge_index"))
