"""Forecasts of the product, store and total series at once, and their reconciliation.

Every row of daily totals counts on three levels: its product in its store, its store, and
everything. A series' forecast is a smoothed level times its weekday's share, both of
them sums over the series' days, so no series is gathered in one place.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.spec import DATE, PRODUCT, STORE, TARGET

SMOOTHING = 0.1
WEEKS = 8  # that weekday shares come from
SERIES = ["level", STORE, PRODUCT]


def on_all_levels(daily: DataFrame) -> DataFrame:
    """Each row of a per-product table three times: as itself, for its store, and for the total, with null where a level has no id."""
    store, product = F.col(STORE), F.col(PRODUCT)
    levels = [("product", store, product), ("store", store, F.lit(None)), ("total", F.lit(None), F.lit(None))]
    kinds = F.array(*[F.struct(F.lit(name).alias("level"), a.cast("long").alias(STORE), b.cast("long").alias(PRODUCT)) for name, a, b in levels])
    return daily.select(F.explode(kinds).alias("_series"), *[c for c in daily.columns if c not in SERIES]).select("_series.*", "*").drop("_series")


def base_forecasts(daily: DataFrame, first_day: datetime.date, days: int) -> DataFrame:
    """(level, store_id, product_id, sale_date, actual, base_forecast) for ``days`` days from ``first_day`` on.

    Each series is forecast from its own earlier days, those without rows counting as 0. Its level
    weighs days less the longer ago they are. Weekday shares come from the last WEEKS weeks; a series
    that is younger or sold nothing then has none. Without earlier rows the forecast is 0.
    """
    units, start = F.col(TARGET), F.lit(first_day)
    back = F.datediff(start, DATE)  # 1 on the last day before
    earlier, recent = back >= 1, back.between(1, 7 * WEEKS)
    weight = F.pow(F.lit(1 - SMOOTHING), back - 1)
    by_weekday = [F.coalesce(F.sum(F.when(recent & (F.pmod(back, F.lit(7)) == k), units)), F.lit(0)) for k in range(7)]
    # Partial sums per series and task, whatever the size of a store.
    series = on_all_levels(daily).groupBy(*SERIES).agg(
        F.max(F.when(earlier, back)).alias("age"),
        F.sum(F.when(earlier, weight * units)).alias("weighed"),
        F.array(*by_weekday).alias("weekdays"),
    )
    age, sold = F.col("age"), sum(F.get("weekdays", F.lit(k)) for k in range(7))
    level = F.col("weighed") * SMOOTHING / (1 - F.pow(F.lit(1 - SMOOTHING), age))
    ahead = series.select(*SERIES, level.alias("typical"), age.alias("age"), sold.alias("sold"), "weekdays", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("step"))
    share = F.when((age >= 7 * WEEKS) & (F.col("sold") > 0), 7 * F.get("weekdays", F.pmod(-F.col("step"), F.lit(7))) / F.col("sold")).otherwise(1.0)
    forecasts = ahead.select(*SERIES, F.date_add(start, F.col("step")).alias(DATE), F.coalesce(F.col("typical") * share, F.lit(0.0)).alias("base_forecast"))
    actuals = on_all_levels(daily.where(F.col(DATE) >= start)).groupBy(*SERIES, DATE).agg(F.sum(TARGET).alias("actual"))
    found = forecasts.alias("f").join(actuals.alias("a"), [F.col(f"f.{name}").eqNullSafe(F.col(f"a.{name}")) for name in (*SERIES, DATE)], "left")
    return found.select(*[f"f.{name}" for name in (*SERIES, DATE)], F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), "base_forecast")


def reconcile(forecasts: DataFrame) -> DataFrame:
    """``base_forecasts`` with ``forecast``: the closest values, by least squares, that add up on every day.

    In a tree of three levels the solution is a closed form. If a store's total were given, its
    ``n`` products would share the difference equally; that leaves each store a target
    and a weight, and the stores share the total's difference by their weights.
    """
    base = F.col("base_forecast")
    products = forecasts.where("level = 'product'").groupBy(STORE, DATE).agg(F.count("*").alias("n"), F.sum(base).alias("of_products"))
    stores = forecasts.where("level = 'store'").select(STORE, DATE, base.alias("of_store")).join(products, [STORE, DATE])
    weight = 1 + 1 / F.col("n")
    stores = stores.withColumn("target", (F.col("of_products") / F.col("n") + F.col("of_store")) / weight).withColumn("give", 1 / weight)
    sums = stores.groupBy(DATE).agg(F.sum("target").alias("targets"), F.sum("give").alias("gives"))
    total = forecasts.where("level = 'total'").select(DATE, base.alias("of_total")).join(sums, DATE)
    total = total.withColumn("total", (F.col("targets") / F.col("gives") + F.col("of_total")) / (1 / F.col("gives") + 1))
    stores = stores.join(total, DATE).withColumn("store", F.col("target") + (F.col("total") - F.col("targets")) * F.col("give") / F.col("gives"))
    changes = stores.select(STORE, DATE, "store", ((F.col("store") - F.col("of_products")) / F.col("n")).alias("change"))
    rows = forecasts.join(changes, [STORE, DATE], "left").join(total.select(DATE, "total"), DATE)
    value = F.when(F.col("level") == "total", F.col("total")).when(F.col("level") == "store", F.col("store")).otherwise(base + F.col("change"))
    return rows.select(*forecasts.columns, value.alias("forecast"))
