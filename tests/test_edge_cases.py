"""Small hand-built inputs with known answers, odd rows included."""

import datetime as dt
import glob
import math
import statistics

import pytest
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_columns
from tillcast.functions.numbers import round_half_even
from tillcast.operators import features as feat
from tillcast.operators import profile, rollup
from tillcast.sources import csv_files
from tillcast.spec import TOTAL

D = dt.date


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 1), w, h) for w, h in [("b", 1), ("a", 0), ("b", 1), ("a", 0), (None, None), (None, None), (None, None)]],
        "sale_date date, weather_condition string, holiday_promotion int",
    )
    row = rollup.daily_mode(df).first()
    assert row.weather_condition == "a"
    assert row.holiday_promotion == 0


def test_mode_compares_text_exactly(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 1), w, 0) for w in ["Sunny", "sunny", "sunny", "Sunny ", "Cloudy", "Cloudy"]],
        "sale_date date, weather_condition string, holiday_promotion int",
    )
    assert rollup.daily_mode(df).first().weather_condition == "Cloudy"


def test_all_null_units_sum_to_zero(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), None), (D(2024, 1, 1), None), (None, 5)], "sale_date date, units_sold bigint")
    rows = rollup.daily_sum(df).collect()
    assert [(r.sale_date, r.units_sold) for r in rows] == [(D(2024, 1, 1), 0)]


def test_forward_fill_keeps_leading_nulls(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, i + 1), v) for i, v in enumerate([None, 5.0, None, 7.0])], "sale_date date, price double"
    )
    out = [r.price for r in rollup.forward_fill(df, ["price"]).orderBy("sale_date").collect()]
    assert out == [None, 5.0, 5.0, 7.0]


def test_forward_fill_never_crosses_series(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 1), 3.0), (2, D(2024, 1, 2), None), (1, D(2024, 1, 3), None)], "store_id bigint, sale_date date, price double"
    )
    out = {(r.store_id, r.sale_date): r.price for r in rollup.forward_fill(df, ["price"], keys=["store_id"]).collect()}
    assert out[(2, D(2024, 1, 2))] is None
    assert out[(1, D(2024, 1, 3))] == 3.0


def test_rolling_mean_needs_seven_previous_rows(spark):
    df = spark.createDataFrame([(D(2024, 1, i), i) for i in range(1, 10)], "sale_date date, units_sold bigint")
    out = [r.rolling_mean_7 for r in feat.add_rolling_mean(df).orderBy("sale_date").collect()]
    assert out == [None] * 7 + [4.0, 5.0]


def test_lags_count_rows_not_days(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 1), 10), (D(2024, 1, 2), 20), (D(2024, 1, 5), 50)], "sale_date date, units_sold bigint"
    )
    out = {r.sale_date: r.lag_1 for r in feat.add_lags(df).collect()}
    assert out[D(2024, 1, 5)] == 20
    assert out[D(2024, 1, 1)] is None


def test_hundred_complete_days_give_seventy_feature_rows(spark):
    rows = [
        (D(2023, 1, 1) + dt.timedelta(days=i), 1, 1, 100 + i % 9, 10.0, 5, 9.5, 100.0, "Sunny", i % 2)
        for i in range(100)
    ]
    schema = (
        "sale_date date, store_id bigint, product_id bigint, units_sold bigint, price double, discount bigint, "
        "competitor_pricing double, demand_forecast double, weather_condition string, holiday_promotion int"
    )
    ft = feat.feature_table(spark.createDataFrame(rows, schema), TOTAL)
    split = feat.holdout_split(ft, TOTAL)
    assert split.count() == 70
    assert split.where("is_test").count() == 30
    latest_train = split.where("NOT is_test").agg(F.max("sale_date")).first()[0]
    earliest_test = split.where("is_test").agg(F.min("sale_date")).first()[0]
    assert latest_train < earliest_test


@pytest.mark.parametrize(
    "day,expected",
    [
        (D(2024, 1, 1), (0, 1, 1, 1, 2024)),
        (D(2024, 12, 31), (1, 366, 1, 12, 2024)),
        (D(2023, 1, 1), (6, 1, 52, 1, 2023)),
        (D(2020, 12, 31), (3, 366, 53, 12, 2020)),
    ],
)
def test_calendar_parts(spark, day, expected):
    row = spark.createDataFrame([(day,)], "sale_date date").select(*calendar_columns("sale_date")).first()
    assert tuple(row) == expected


def test_round_half_even(spark):
    rows = spark.createDataFrame([(2.5,), (3.5,), (-0.5,), (0.4,)], "x double").select(round_half_even("x").alias("r")).collect()
    assert [r.r for r in rows] == [2, 4, 0, 0]


def test_describe_matches_worked_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x bigint")
    row = profile.describe(df).first()
    assert row["count"] == 4 and row.mean == 4.0
    assert math.isclose(row.std, 4.082483, rel_tol=1e-6)
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    single = profile.describe(spark.createDataFrame([(5.0,)], "x double")).first()
    assert single.std is None


def test_corr_uses_complete_pairs_and_never_fails(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 3.0), (2.0, None, 3.0), (3.0, 5.0, 3.0), (4.0, 4.0, 3.0), (None, 9.0, 3.0)], "a double, b double, c double"
    )
    out = {(r.col_a, r.col_b): r.corr for r in profile.corr_matrix(df).collect()}
    assert len(out) == 9
    assert math.isclose(out[("a", "b")], 0.785714, rel_tol=1e-5)
    assert out[("a", "b")] == out[("b", "a")]
    assert out[("a", "c")] is None and out[("c", "c")] is None
    assert out[("a", "a")] == 1.0


def test_one_hot_fixed_levels(spark):
    df = spark.createDataFrame([(w,) for w in ["Sunny", "Rainy", "Cloudy", None, "sunny"]], "weather_condition string")
    out = feat.one_hot(df, "weather_condition", ["Sunny", "Rainy", "Cloudy"], prefix="weather")
    assert out.columns == ["weather_Rainy", "weather_Sunny"]
    assert [tuple(r) for r in out.collect()] == [(0, 1), (1, 0), (0, 0), (0, 0), (0, 0)]


def test_histograms(spark):
    df = spark.createDataFrame([(v,) for v in [0, 0, 2, None, 2, 2]], "x bigint")
    out = [tuple(r) for r in profile.histogram_discrete(df, "x").orderBy("bin_left").collect()]
    assert out == [(-0.5, 0.5, 2), (0.5, 1.5, 0), (1.5, 2.5, 3)]
    ages = spark.createDataFrame([(v,) for v in [0.0, 1.0, 5.0, 10.0, None]], "age double")
    bins = {r.bin: r["count"] for r in profile.histogram_equal_width(spark, ages, "age").collect()}
    assert bins == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0, 7: 0, 8: 0, 9: 1}
    same = spark.createDataFrame([(3.0,), (3.0,)], "age double")
    rows = profile.histogram_equal_width(spark, same, "age").orderBy("bin").collect()
    assert rows[0].bin_left == 2.5 and math.isclose(rows[-1].bin_right, 3.5) and sum(r["count"] for r in rows) == 2


def test_read_csv_tokens_and_quotes(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('id,name,age\n1,"Doe, J ""Jo"" X",NA\n2,,n/a\n')
    rows = csv_files.read_csv(spark, str(path), schema=spark.createDataFrame([], "id bigint, name string, age double").schema).orderBy("id").collect()
    assert tuple(rows[0]) == (1, 'Doe, J "Jo" X', None)
    assert tuple(rows[1]) == (2, None, None)


def test_one_hot_discovers_capped_levels(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "a", None, "c"]], "w string")
    assert feat.one_hot(df, "w").columns == ["w_b", "w_c"]
    with pytest.raises(feat.TooManyLevels):
        feat.one_hot(df, "w", max_levels=2)


def test_distributed_quantiles_match_percentile(spark):
    from tillcast.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([(float(v % 97), float(v) if v % 5 else None) for v in range(1, 2001)], "a double, b double")
    got = exact_quantiles(df.repartition(7), [F.col("a"), F.col("b"), F.lit(None).cast("double")], [0.25, 0.5, 0.75])
    want = df.agg(
        F.percentile("a", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))),
        F.percentile("b", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))),
    ).first()
    assert [pytest.approx(x) for x in want[0]] == got[0]
    assert [pytest.approx(x) for x in want[1]] == got[1]
    assert got[2] == [None, None, None]
    small = exact_quantiles(spark.createDataFrame([(1,), (2,), (3,), (10,)], "x bigint"), [F.col("x")], [0.25, 0.5, 0.75])
    assert small == [[1.75, 2.5, 4.75]]


def test_correlation_ignores_values_beside_the_pair(spark):
    rows = [(1.0, 1.0), (2.0, 2.0), (3.0, 3.5), (1e9, None), (None, 2.0)]
    found = {(r.col_a, r.col_b): r["corr"] for r in profile.corr_matrix(spark.createDataFrame(rows, "a double, b double")).collect()}
    assert abs(found["a", "b"] - statistics.correlation([1, 2, 3], [1, 2, 3.5])) < 1e-12 and found["a", "b"] == found["b", "a"]
