"""Rates are rounded once; keys and sketches stay exact; extracts keep their text."""

from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions.columns import percent
from carelake.operators.operations import duplicate_keys
from carelake.operators.percentile import exact_group_percentile


def test_percent_is_rounded_once(spark):
    cases = [(16, 7784, "0.2055"), (11, 11579, "0.0950"), (1, 8, "12.5000"), (-1, 3, "-33.3333"), (5, 0, None), (None, 5, None)]
    rows = spark.createDataFrame([c[:2] for c in cases], "a long, b long").select(percent(F.col("a"), F.col("b"), 4, 9))
    assert [r[0] for r in rows.collect()] == [c[2] and Decimal(c[2]) for c in cases]
    two = spark.range(1).select(percent(F.lit(11), F.lit(11579)), percent(F.lit(Decimal("0.15")), F.lit(Decimal("3.00")))).first()
    assert list(two) == [Decimal("0.09"), Decimal("5.00")]


def test_keys_that_hold_the_separator_stay_apart(spark):
    rows = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("x", None), ("x", None)], "p string, q string")
    assert [tuple(r) for r in duplicate_keys(rows, "d", [F.col("p"), F.col("q")]).collect()] == [("d", "x|", 2)] * 2


def test_percentile_without_a_size_estimate(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1001).selectExpr("'g' AS kind", "CAST(id AS decimal(18,2)) AS v")
        assert exact_group_percentile(rows, "kind", "v", "0.97", buckets=16).first().percentile == 970
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
