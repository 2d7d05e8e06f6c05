"""Keys, neighbours, monthly summaries and accuracy by horizon against plain versions. The small tables are made up for the tests."""

import datetime as dt
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import duck, sf_dir
from tillcast.operators import dependencies, summaries
from tillcast.operators.dependencies import column_dependencies
from tillcast.operators.history import lags_at_noon
from tillcast.plans import profiling
from tillcast.sources import tables


def every_set(table: pd.DataFrame) -> set:
    """Keys and dependencies from the number of different values of every set of columns."""
    table, names = table.drop_duplicates(), list(table.columns)
    codes = [pd.factorize(table[name], use_na_sentinel=False)[0].astype(np.int64) for name in names]
    joint, sizes = {0: np.zeros(len(table), np.int64)}, {0: min(1, len(table))}
    for s in range(1, 1 << len(names)):
        top = s.bit_length() - 1
        joint[s] = np.unique(joint[s ^ 1 << top] * (len(table) + 1) + codes[top], return_inverse=True)[1]
        sizes[s] = len(set(joint[s].tolist()))
    label = lambda s: ",".join(name for i, name in enumerate(names) if s >> i & 1)
    smaller = lambda s: [s ^ 1 << i for i in range(len(names)) if s >> i & 1]
    is_key, found = {s: n == len(table) or len(table) < 2 for s, n in sizes.items()}, set()
    for s in joint:
        if is_key[s]:
            found |= {("key", label(s), None)} if not any(is_key[t] for t in smaller(s)) else set()
            continue
        for i, name in enumerate(names):
            gives = lambda t: sizes[t | 1 << i] == sizes[t]
            if not s >> i & 1 and gives(s) and not any(gives(t) for t in smaller(s)):
                found.add(("dependency", label(s), name))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dependencies_of_passengers_match_every_set(spark, scale):
    found = profiling.column_dependencies(spark, sf_dir(scale)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == every_set(duck(sf_dir(scale)).sql("SELECT * FROM passengers").df())


def test_dependencies_of_odd_tables(spark):
    draw = np.random.default_rng(5)
    columns = {"a": draw.integers(0, 4, 60), "b": draw.integers(0, 3, 60), "c": draw.integers(0, 5, 60), "same": np.full(60, 7)}
    table = pd.DataFrame(columns | {"sum": columns["a"] + columns["b"], "both": columns["b"] * 10 + columns["c"]})
    found = {tuple(r) for r in column_dependencies(spark.createDataFrame(table)).collect()}
    assert found == every_set(table) and ("dependency", "", "same") in found and ("dependency", "a,b", "sum") in found
    missing = spark.createDataFrame([(None, 1.0), (None, 1.0), ("", float("nan")), ("", float("nan")), (" ", None)], "x string, y double")
    assert {tuple(r) for r in column_dependencies(missing).collect()} == {("key", "x", None), ("key", "y", None)}
    for few in (missing.limit(0), missing.where("x is null")):
        assert [tuple(r) for r in column_dependencies(few).collect()] == [("key", "", None)]


def test_dependencies_with_few_exceptions_in_a_table_searched_by_parts(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "ROWS_SEARCHED", 20)
    draw = np.random.default_rng(8)
    a, b = draw.permutation(3000) // 3, draw.integers(0, 40, 3000)
    table = pd.DataFrame({"row": np.arange(3000), "a": a, "from_a": a % 50, "nearly": a % 50 + (np.arange(3000) == 77), "b": b, "both": a % 7 * 100 + b})
    found = {tuple(r) for r in column_dependencies(spark.createDataFrame(table)).collect()}
    assert found == every_set(table) and ("dependency", "a", "from_a") in found and ("dependency", "a", "nearly") not in found


def check_profile(found: pd.DataFrame, rows: pd.DataFrame) -> None:
    """Each line of a monthly profile against the rows that it covers."""
    month = rows.loaded_at.dt.to_period("M").dt.to_timestamp()
    for line in found.itertuples():
        covered = rows[month == pd.Timestamp(line.load_month)] if line.scope == "month" else rows[month <= pd.Timestamp(line.load_month)]
        values = covered[line.column_name].dropna()
        assert (line.rows, line.non_null) == (len(covered), len(values)) and abs(line.distinct - values.nunique()) <= 0.1 * values.nunique()
        if pd.api.types.is_numeric_dtype(values) and len(values):
            values = np.sort(values.to_numpy(float))
            assert (line.mean, line.min, line.max) == pytest.approx((values.mean(), values[0], values[-1]))
            assert np.isnan(line.std) if len(values) < 2 else line.std == pytest.approx(values.std(ddof=1))
            for p, q in ((0.25, line.q25), (0.5, line.q50), (0.75, line.q75)):
                first, last = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
                at, off = p * (len(values) - 1), max(1, 0.01 * len(values))
                assert first <= last and first - off <= at <= last + off
        else:
            assert np.isnan([line.mean, line.std, line.min, line.q25, line.max]).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_profile(spark, scale):
    rows = duck(sf_dir(scale)).sql("SELECT * FROM store_sales").df()
    found = profiling.profile_by_load_month(spark, sf_dir(scale)).toPandas()
    assert len(found) == 2 * 11 * rows.loaded_at.dt.to_period("M").nunique()
    check_profile(found, rows)


def test_a_new_month_needs_no_older_rows(spark, tmp_path):
    at = [dt.datetime(2023, m, d) for m in (1, 2, 3) for d in (1, 9, 28)]
    values = list(zip(at, [1.0, None, 3.0, None, None, None, 8.0, 8.0, 2.0], [*"aab", *[""] * 6]))
    sales, rows = spark.createDataFrame(values, "loaded_at timestamp_ntz, x double, t string"), pd.DataFrame(values, columns=["loaded_at", "x", "t"])
    path = str(tmp_path / "summaries")
    summaries.add_months(sales.where("loaded_at < '2023-02-20'"), "loaded_at", path)
    summaries.add_months(sales.where("loaded_at >= '2023-02-01'"), "loaded_at", path)
    found = summaries.monthly_profile(spark.read.schema(summaries.SUMMARY).parquet(path)).toPandas()
    assert len(found) == 18
    check_profile(found, rows)


def test_lags_count_only_what_had_arrived(spark):
    day = lambda n, hour=0: dt.datetime(2023, 5, n, hour)
    rows = [(1, day(1), day(2, 6), 5), (1, day(1), day(3, 12), 4), (1, day(2), day(3, 11), None), (1, day(3), day(9), 7), (1, day(4), day(5), 1), (1, day(5), day(6), 2), (1, None, day(1), 3)]
    sales = spark.createDataFrame(rows, "store_id long, sale_date timestamp, loaded_at timestamp_ntz, units_sold long").withColumn("sale_date", F.to_date("sale_date"))
    found = {r.sale_date.day: r.lag_1 for r in lags_at_noon(sales).collect()}
    assert found == {1: None, 2: 5, 3: 0, 4: 0, 5: 1}
