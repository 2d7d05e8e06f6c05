"""Forecasts for stock planning against hand calculations and plain solutions. The series are made up for the tests."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillcast.operators import hierarchy, intermittent, shifts
from tillcast.operators.history import known_days
from tillcast.operators.intervals import with_intervals
from tillcast.operators.requests import validate_requests

DAY = dt.date(2023, 1, 2)


def test_croston_by_hand(spark):
    days = {"now and then": [0, 4, 0, 0, 6], "never": [0, -1], "with gaps": [3, None, None, 5]}
    rows = [(name, DAY + dt.timedelta(i), n) for name, units in days.items() for i, n in enumerate(units) if n is not None]
    daily = spark.createDataFrame(rows, "series string, sale_date date, units_sold long")
    found = {r.series: (r.demand_days, r["size"], r.gap, r.forecast) for r in intermittent.croston(daily, ["series"]).collect()}
    assert found["now and then"] == pytest.approx((2, 4.2, 2.1, 2.0)) and found["never"] == (0, None, None, 0)
    assert found["with gaps"] == pytest.approx((2, 3.2, 1.2, 3.2 / 1.2))


def test_reconciling_equals_the_matrix_solution(spark):
    draw, tree = np.random.default_rng(1), {1: [10, 11, 12], 2: [10], 3: [11, 13]}
    bottom = [(store, product) for store, products in tree.items() for product in products]
    sums = np.vstack([np.eye(len(bottom)), [[float(s == store) for s, _ in bottom] for store in tree], np.ones(len(bottom))])
    names = [("product", *pair) for pair in bottom] + [("store", store, None) for store in tree] + [("total", None, None)]
    rows, want = [], {}
    for day in (DAY, DAY + dt.timedelta(1)):
        base = draw.normal(50, 20, len(names))
        if day != DAY:
            base = sums @ base[: len(bottom)]  # adds up already
        rows += [(*name, day, 0, float(x)) for name, x in zip(names, base)]
        want |= {(*name, day): x for name, x in zip(names, sums @ np.linalg.lstsq(sums, base, rcond=None)[0])}
    forecasts = spark.createDataFrame(rows, "level string, store_id long, product_id long, sale_date date, actual long, base_forecast double")
    found = {tuple(r[:4]): (r.forecast, r.base_forecast) for r in hierarchy.reconcile(forecasts).collect()}
    assert {key: x for key, (x, _) in found.items()} == pytest.approx(want)
    assert all(x == pytest.approx(base) for key, (x, base) in found.items() if key[3] != DAY)


def test_ranges_hold_nine_in_ten(spark):
    draw = np.random.default_rng(2)
    rows = [(store, bool(i % 2), 100.0, float(100 + store * (draw.exponential() - 0.7))) for store in range(1, 21) for i in range(400)]
    scored = spark.createDataFrame(rows, "store_id long, is_test boolean, forecast double, actual double")
    found = with_intervals(scored.where("not is_test"), scored.where("is_test"), ["store_id"]).toPandas()
    inside = found.actual.between(found.lower, found.upper)
    assert 0.88 < inside.mean() < 0.92 and (found.lower <= found.forecast).all() and (found.forecast <= found.upper).all()
    assert inside.groupby(found.store_id).mean().min() > 0.8


def test_lag_check_at_the_first_deliveries(spark):
    at = lambda hour: dt.datetime(2023, 1, 9, hour)
    sales = [(DAY, at(3), 5), (DAY, at(5), 2), (DAY + dt.timedelta(2), at(3), None), (DAY + dt.timedelta(1), at(6), 7), (None, at(1), 9)]
    sales = spark.createDataFrame(sales, "sale_date date, loaded_at timestamp_ntz, units_sold long")
    asked = spark.createDataFrame([(1, at(2)), (2, at(3)), (3, at(5)), (4, at(9)), (5, at(9))], "id long, at timestamp_ntz")
    found = {(r.id, r["rank"]): ((r.day - DAY).days, r.units) for r in known_days(sales, asked, "id", "at", (1, 2, 3)).collect()}
    late = {1: (2, 0), 2: (1, 7), 3: (0, 7)}
    assert found == {(2, 1): (2, 0), (2, 2): (0, 5), (3, 1): (2, 0), (3, 2): (0, 7)} | {(i, k): x for i in (4, 5) for k, x in late.items()}


def test_shifts_match_an_exhaustive_search():
    draw = np.random.default_rng(4)
    for n in (0, 1, 2, 5, 9, 9, 9, 9):
        values = np.round(draw.normal(0, 1, n), 1) + np.where(np.arange(n) < draw.integers(n + 1), 0, 6)
        noise = np.square(np.diff(values)).sum() / (2 * (n - 1)) if n > 1 else 0
        options = []
        for cuts in range(n):
            for places in combinations(range(1, n), cuts):
                edges = [0, *places, n]
                cost = sum(np.square(values[a:b] - values[a:b].mean()).sum() for a, b in zip(edges, edges[1:]))
                options.append((round(cost + 3 * noise * math.log(n) * cuts, 9), cuts, [*zip(edges, edges[1:])]))
        assert shifts.segments(values) == (min(options)[2] if options else [])
    assert shifts.segments([2.0] * 50) == [(0, 50)] and shifts.segments([0.0] * 30 + [1.0] * 30) == [(0, 30), (30, 60)]
