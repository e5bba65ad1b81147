import random
from decimal import Decimal

import pytest

from carelake.operators.percentile import exact_group_percentile


def brute(values, q=Decimal("0.97")):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("buckets", [4, 1 << 16])
def test_matches_sorting_including_ties_and_a_hot_group(spark, buckets):
    rng = random.Random(7)
    rows = [("HOT", Decimal(rng.randint(100, 100000)) / 100) for _ in range(3000)]
    rows += [("HOT", Decimal("12.34"))] * 500
    rows += [("ONE", Decimal("5.00"))]
    rows += [("TIES", Decimal("1.00"))] * 30 + [("TIES", Decimal("2.00"))] * 3
    rows += [("NEG", Decimal(-x) / 100) for x in range(1, 200)] + [("NEG", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = {r.g: r.percentile for r in exact_group_percentile(df, "g", "v", "0.97", buckets=buckets).collect()}
    for g in {"HOT", "ONE", "TIES", "NEG"}:
        expected = brute([v for k, v in rows if k == g and v is not None])
        assert got[g] == expected, g


def test_other_quantiles(spark):
    vals = [Decimal(x) / 100 for x in range(0, 1001, 7)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v decimal(18,2)")
    for q in ("0.5", "0.9", "0", "1"):
        got = exact_group_percentile(df, "g", "v", q).first().percentile
        assert got == brute(vals, Decimal(q))
