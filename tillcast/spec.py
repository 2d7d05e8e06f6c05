"""Names shared by the sales jobs: the series grain, the target and the model inputs."""

from __future__ import annotations

from dataclasses import dataclass

DATE = "sale_date"
TARGET = "units_sold"
STORE = "store_id"
PRODUCT = "product_id"

# Daily inputs averaged over a day's rows, and categories reduced to their mode.
MEAN_COLUMNS = ("price", "discount", "competitor_pricing", "demand_forecast")
MODE_COLUMNS = ("weather_condition", "holiday_promotion")

CALENDAR_COLUMNS = ("dayofweek", "dayofyear", "weekofyear", "month", "year")
LAGS = (1, 7, 30)
ROLLING_WINDOW = 7

# The 14 model inputs, in the order the model is trained and scored with.
FEATURES = (
    "price",
    "discount",
    "competitor_pricing",
    "demand_forecast",
    "holiday_promotion",
    "dayofweek",
    "dayofyear",
    "weekofyear",
    "month",
    "year",
    "lag_1",
    "lag_7",
    "lag_30",
    "rolling_mean_7",
)

HOLDOUT_DAYS = 30

# Smallest positive double, used as the MAPE denominator floor for zero actuals.
MAPE_EPSILON = 2.220446049250313e-16


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns form a daily series and what is forecast.

    ``keys`` selects the grain: ``()`` is one all-store series, ``("store_id",)``
    one series per store, ``("store_id", "product_id")`` one per store product.
    """

    keys: tuple[str, ...] = ()
    date: str = DATE
    target: str = TARGET
    means: tuple[str, ...] = MEAN_COLUMNS
    modes: tuple[str, ...] = MODE_COLUMNS
    features: tuple[str, ...] = FEATURES
    holdout: int = HOLDOUT_DAYS


TOTAL = SeriesSpec()
BY_STORE = SeriesSpec(keys=(STORE,))
BY_STORE_PRODUCT = SeriesSpec(keys=(STORE, PRODUCT))
