"""Properties that must hold whatever the data: order and layout independence,
series isolation, and no look-ahead in the features."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillcast.operators import features as feat
from tillcast.operators import rollup
from tillcast.sources import tables
from tillcast.spec import BY_STORE


def _sales(spark):
    return tables.store_sales(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def _rows(df):
    """Rows with doubles rounded to 9 significant digits (sums may differ in the last bit)."""

    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_rollup_ignores_input_order_and_layout(spark):
    sales = _sales(spark)
    shuffled = sales.repartition(13).orderBy(F.rand(5))
    a = rollup.daily_rollup(sales, keys=["store_id"])
    b = rollup.daily_rollup(shuffled, keys=["store_id"])
    assert _rows(a) == _rows(b)


def test_series_never_mix(spark):
    sales = _sales(spark)
    together = feat.feature_table(sales, BY_STORE)
    store = together.select("store_id").first()[0]
    alone = feat.feature_table(sales.where(F.col("store_id") == store), BY_STORE)
    assert _rows(together.where(F.col("store_id") == store)) == _rows(alone)


def test_features_never_look_ahead(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    base = spark.createDataFrame([(d, 100 + i) for i, d in enumerate(days)], "sale_date date, units_sold bigint")
    pivot = days[40]
    changed = base.withColumn("units_sold", F.when(F.col("sale_date") == pivot, F.lit(99999)).otherwise(F.col("units_sold")))

    def feats(df):
        out = feat.add_rolling_mean(feat.add_lags(df))
        return {r.sale_date: (r.lag_1, r.lag_7, r.lag_30, r.rolling_mean_7) for r in out.collect()}

    a, b = feats(base), feats(changed)
    assert all(a[d] == b[d] for d in days if d <= pivot)
    assert a[days[41]] != b[days[41]]
