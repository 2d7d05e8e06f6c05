"""Sketch-based profiles stay within their stated error of the exact ones."""

import os

import pytest
from pyspark.sql import functions as F

from tillcast.plans import profiling
from tillcast.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_describe_within_rank_tolerance(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {r.column_name: r for r in profiling.describe_passengers(spark, base).collect()}
    approx = {r.column_name: r for r in profiling.describe_passengers_approx(spark, base).collect()}
    df = tables.passengers(spark, base)
    for name, a in approx.items():
        e = exact[name]
        assert (a["count"], a.min, a.max) == (e["count"], e.min, e.max)
        assert a.q25 <= a.q50 <= a.q75
        values = sorted(r[0] for r in df.where(F.col(name).isNotNull()).select(name).collect())
        n = len(values)
        slack = max(1, int(0.01 * n))
        for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            assert q in values
            target = p * (n - 1)
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_ten_percent(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for exact_job, approx_job in (
        (profiling.distinct_counts_passengers, profiling.distinct_counts_passengers_approx),
    ):
        exact = {r.column_name: r.distinct for r in exact_job(spark, base).collect()}
        approx = {r.column_name: r.distinct for r in approx_job(spark, base).collect()}
        for name, n in exact.items():
            assert abs(approx[name] - n) <= 0.1 * n
    sales_exact = {
        r.column_name: r.distinct
        for r in profiling.profile_store_sales(spark, base).select("column_name", "distinct").collect()
    }
    sales_approx = {r.column_name: r.distinct for r in profiling.distinct_counts_store_sales_approx(spark, base).collect()}
    for name, n in sales_exact.items():
        assert abs(sales_approx[name] - n) <= 0.1 * n


def test_sales_approx_describe_within_rank_tolerance(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    approx = profiling.describe_store_sales_approx(spark, base).collect()
    df = tables.store_sales(spark, base)
    for a in approx:
        values = sorted(r[0] for r in df.where(F.col(a.column_name).isNotNull()).select(a.column_name).collect())
        n = len(values)
        assert a["count"] == n and a.min == values[0] and a.max == values[-1]
        assert a.q25 <= a.q50 <= a.q75
        slack = max(1, int(0.01 * n))
        for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            lo = next(i for i, v in enumerate(values) if v == q)
            hi = n - 1 - next(i for i, v in enumerate(reversed(values)) if v == q)
            assert lo - slack <= p * (n - 1) <= hi + slack
