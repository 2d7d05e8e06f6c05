"""Reference SQL (DuckDB dialect) for the sales jobs, used by the tests as an
independent statement of what each job returns.

The statements read the raw ``store_sales`` table. They are written the long way
on purpose: modes are spelled out with ``row_number()`` and carry-forward with
``last_value(... IGNORE NULLS)``, so they share no code with the Spark plans.
"""

from __future__ import annotations


def _keys(keys: list[str], trailing: bool = True) -> str:
    if not keys:
        return ""
    return ", ".join(keys) + (", " if trailing else "")


def _partition(keys: list[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} " if keys else ""


# Sales rows with NaN read as missing and undated rows left out.
CLEAN_SALES_CTE = """
s AS (
    SELECT sale_date, store_id, product_id, units_sold,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CAST(discount AS DOUBLE) AS discount,
           CASE WHEN isnan(competitor_pricing) THEN NULL ELSE competitor_pricing END AS competitor_pricing,
           CASE WHEN isnan(demand_forecast) THEN NULL ELSE demand_forecast END AS demand_forecast,
           weather_condition, holiday_promotion
    FROM store_sales
    WHERE sale_date IS NOT NULL
)"""


def _mode_ctes(keys: list[str], col: str) -> str:
    k = _keys(keys)
    return f"""
{col}_n AS (
    SELECT {k}sale_date, {col}, COUNT(*) AS n FROM s WHERE {col} IS NOT NULL GROUP BY ALL
),
{col}_m AS (
    SELECT {k}sale_date, {col} FROM (
        SELECT *, row_number() OVER (PARTITION BY {k}sale_date ORDER BY n DESC, {col}) AS rn FROM {col}_n
    ) WHERE rn = 1
)"""


def rollup_ctes(keys: list[str], weather: bool = True, fill: bool = True) -> str:
    """CTEs ending in ``r``: one filled daily row per series and date."""
    k = _keys(keys)
    modes = (["weather_condition"] if weather else []) + ["holiday_promotion"]
    joins = " ".join(f"LEFT JOIN {m}_m USING ({k}sale_date)" for m in modes)
    mode_ctes = ",".join(_mode_ctes(keys, m) for m in modes)
    filled = ["price", "discount", "competitor_pricing", "demand_forecast", *modes]
    if fill:
        outs = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in filled)
    else:
        outs = ", ".join(filled)
    window = (
        f" WINDOW w AS ({_partition(keys)}ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        if fill
        else ""
    )
    return f"""{CLEAN_SALES_CTE},
sums AS (
    SELECT {k}sale_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold,
           AVG(price) AS price, AVG(discount) AS discount,
           AVG(competitor_pricing) AS competitor_pricing, AVG(demand_forecast) AS demand_forecast
    FROM s GROUP BY ALL
),{mode_ctes},
j AS (SELECT * FROM sums {joins}),
r AS (SELECT {k}sale_date, units_sold, {outs} FROM j{window})"""


def rollup_sql(keys: list[str]) -> str:
    k = _keys(keys)
    return f"""WITH {rollup_ctes(keys)}
SELECT {k}sale_date, units_sold, price, discount, competitor_pricing, demand_forecast,
       weather_condition, CAST(holiday_promotion AS INT) AS holiday_promotion
FROM r"""


CALENDAR_SELECT = """CAST(isodow(sale_date) - 1 AS INT) AS dayofweek,
       CAST(dayofyear(sale_date) AS INT) AS dayofyear,
       CAST(week(sale_date) AS INT) AS weekofyear,
       CAST(month(sale_date) AS INT) AS month,
       CAST(year(sale_date) AS INT) AS year"""

FEATURE_COLUMNS_SQL = (
    "units_sold, price, discount, competitor_pricing, demand_forecast, holiday_promotion, "
    "dayofweek, dayofyear, weekofyear, month, year, lag_1, lag_7, lag_30, rolling_mean_7"
)


def feature_ctes(keys: list[str]) -> str:
    """CTEs ending in ``ft``: the model-ready feature rows of each series."""
    k = _keys(keys)
    p = _partition(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS_SQL.split(", "))
    return f"""{rollup_ctes(keys, weather=False)},
f AS (
    SELECT {k}sale_date, units_sold, price, discount, competitor_pricing, demand_forecast,
           CAST(holiday_promotion AS INT) AS holiday_promotion,
           {CALENDAR_SELECT},
           lag(units_sold, 1) OVER w AS lag_1,
           lag(units_sold, 7) OVER w AS lag_7,
           lag(units_sold, 30) OVER w AS lag_30,
           CASE WHEN count(units_sold) OVER w7 = 7 THEN avg(units_sold) OVER w7 END AS rolling_mean_7
    FROM r
    WINDOW w AS ({p}ORDER BY sale_date),
           w7 AS ({p}ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
ft AS (SELECT * FROM f WHERE {not_null})"""


def feature_sql(keys: list[str]) -> str:
    return f"WITH {feature_ctes(keys)}\nSELECT {_keys(keys)}sale_date, {FEATURE_COLUMNS_SQL} FROM ft"


DAILY_UNITS_TOTAL_SQL = """
SELECT sale_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
FROM store_sales WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

DAILY_MEANS_TOTAL_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT sale_date, AVG(price) AS price, AVG(discount) AS discount,
       AVG(competitor_pricing) AS competitor_pricing, AVG(demand_forecast) AS demand_forecast
FROM s GROUP BY sale_date
"""

DAILY_MODES_TOTAL_SQL = f"""
WITH {CLEAN_SALES_CTE},
days AS (SELECT DISTINCT sale_date FROM s),{_mode_ctes([], "weather_condition")},{_mode_ctes([], "holiday_promotion")}
SELECT sale_date, weather_condition, CAST(holiday_promotion AS INT) AS holiday_promotion
FROM days LEFT JOIN weather_condition_m USING (sale_date) LEFT JOIN holiday_promotion_m USING (sale_date)
"""

DAILY_ROLLUP_TOTAL_SQL = rollup_sql([])
DAILY_ROLLUP_BY_STORE_SQL = rollup_sql(["store_id"])
DAILY_ROLLUP_BY_STORE_PRODUCT_SQL = rollup_sql(["store_id", "product_id"])

CALENDAR_FEATURES_SQL = f"""
SELECT sale_date, {CALENDAR_SELECT}
FROM (SELECT DISTINCT sale_date FROM store_sales WHERE sale_date IS NOT NULL)
"""

FEATURE_TABLE_TOTAL_SQL = feature_sql([])
FEATURE_TABLE_BY_STORE_SQL = feature_sql(["store_id"])
FEATURE_TABLE_BY_STORE_PRODUCT_SQL = feature_sql(["store_id", "product_id"])

LAG_FEATURES_BY_STORE_SQL = """
WITH d AS (
    SELECT store_id, sale_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
    FROM store_sales WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, sale_date, units_sold,
       lag(units_sold, 1) OVER w AS lag_1, lag(units_sold, 7) OVER w AS lag_7, lag(units_sold, 30) OVER w AS lag_30
FROM d WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
"""

ROLLING_MEAN_7_BY_STORE_SQL = """
WITH d AS (
    SELECT store_id, sale_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
    FROM store_sales WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, sale_date, units_sold,
       CASE WHEN count(units_sold) OVER w7 = 7 THEN avg(units_sold) OVER w7 END AS rolling_mean_7
FROM d WINDOW w7 AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

HOLDOUT_SPLIT_BY_STORE_SQL = f"""
WITH {feature_ctes(["store_id"])},
ranked AS (
    SELECT store_id, sale_date, units_sold,
           CAST(row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC) AS INT) AS rows_back
    FROM ft
)
SELECT store_id, sale_date, units_sold, rows_back, rows_back <= 30 AS is_test FROM ranked
"""

SERIES_ELIGIBILITY_SQL = """
WITH d AS (
    SELECT DISTINCT store_id, product_id, sale_date FROM store_sales WHERE sale_date IS NOT NULL
),
g AS (
    SELECT store_id, product_id, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
           CAST(COUNT(*) AS BIGINT) AS days
    FROM d GROUP BY ALL
)
SELECT store_id, product_id, first_date, last_date, days,
       CAST(date_diff('day', first_date, last_date) + 1 - days AS BIGINT) AS missing_days,
       CAST(GREATEST(days - 30, 0) AS BIGINT) AS train_days,
       CASE WHEN days < 66 THEN 'too_short'
            WHEN date_diff('day', first_date, last_date) + 1 - days > 0 THEN 'irregular'
            ELSE 'ok' END AS status
FROM g
"""

TOP_DAYS_BY_UNITS_SQL = """
WITH d AS (
    SELECT sale_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
    FROM store_sales WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, sale_date) AS INT) AS rank, sale_date, units_sold
FROM d ORDER BY units_sold DESC, sale_date LIMIT 10
"""

TOP_STORES_BY_UNITS_SQL = """
WITH g AS (
    SELECT store_id, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold, CAST(COUNT(*) AS BIGINT) AS rows
    FROM store_sales GROUP BY store_id
)
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, store_id) AS INT) AS rank, store_id, units_sold, rows,
       units_sold / SUM(units_sold) OVER () AS share
FROM g ORDER BY units_sold DESC, store_id LIMIT 10
"""

WEATHER_ONE_HOT_DAILY_SQL = f"""
WITH {rollup_ctes([])}
SELECT sale_date, units_sold,
       CAST(COALESCE(weather_condition = 'Rainy', false) AS INT) AS weather_Rainy,
       CAST(COALESCE(weather_condition = 'Snowy', false) AS INT) AS weather_Snowy,
       CAST(COALESCE(weather_condition = 'Sunny', false) AS INT) AS weather_Sunny
FROM r
"""

DEMAND_FORECAST_ACCURACY_BY_STORE_SQL = """
WITH p AS (
    SELECT store_id, CAST(units_sold AS DOUBLE) AS y, demand_forecast AS f
    FROM store_sales
    WHERE units_sold IS NOT NULL AND demand_forecast IS NOT NULL AND NOT isnan(demand_forecast)
),
stores AS (SELECT DISTINCT store_id FROM store_sales)
SELECT store_id, CAST(COUNT(p.y) AS BIGINT) AS n,
       SQRT(AVG((y - f) * (y - f))) AS rmse,
       100 * AVG(ABS(y - f) / GREATEST(ABS(y), 2.220446049250313e-16)) AS mape
FROM stores LEFT JOIN p USING (store_id) GROUP BY store_id
"""

DESCRIBE_DAILY_UNITS_BY_STORE_SQL = """
WITH d AS (
    SELECT store_id, sale_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
    FROM store_sales WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS days, AVG(units_sold) AS mean, STDDEV_SAMP(units_sold) AS std,
       CAST(MIN(units_sold) AS DOUBLE) AS min,
       quantile_cont(units_sold, 0.25) AS q25, quantile_cont(units_sold, 0.5) AS q50,
       quantile_cont(units_sold, 0.75) AS q75, CAST(MAX(units_sold) AS DOUBLE) AS max
FROM d GROUP BY store_id
"""

FIRST_ROWS_STORE_SALES_SQL = """
SELECT * FROM store_sales ORDER BY sale_date NULLS LAST, store_id, product_id, loaded_at LIMIT 5
"""

# The same rollup over the latest correction of each record, repeated rows once.
DAILY_ROLLUP_BY_STORE_DEDUPLICATED_SQL = DAILY_ROLLUP_BY_STORE_SQL.replace(
    "FROM store_sales",
    """FROM (
        SELECT DISTINCT * FROM store_sales
        QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY sale_date, store_id, product_id)
    )""",
)

# Every feature row beside all that its store had loaded by noon.
POINT_IN_TIME_FEATURES_BY_STORE_SQL = f"""
WITH {feature_ctes(["store_id"])},
arrivals AS (
    SELECT store_id, sale_date AS day, loaded_at, COALESCE(SUM(units_sold), 0) AS units
    FROM store_sales WHERE sale_date IS NOT NULL GROUP BY ALL
),
known AS (
    SELECT ft.store_id, ft.sale_date, day, SUM(units) AS units,
           ROW_NUMBER() OVER (PARTITION BY ft.store_id, ft.sale_date ORDER BY day DESC) AS back
    FROM ft JOIN arrivals a ON a.store_id = ft.store_id AND day < ft.sale_date AND loaded_at < ft.sale_date + INTERVAL 12 HOUR
    GROUP BY ft.store_id, ft.sale_date, day
),
lags AS (
    SELECT store_id, sale_date,
           CAST(MAX(units) FILTER (WHERE back = 1) AS BIGINT) AS lag_1,
           CAST(MAX(units) FILTER (WHERE back = 7) AS BIGINT) AS lag_7,
           CAST(MAX(units) FILTER (WHERE back = 30) AS BIGINT) AS lag_30,
           CASE WHEN COUNT(*) >= 7 THEN AVG(units) FILTER (WHERE back <= 7) END AS rolling_mean_7
    FROM known GROUP BY ALL
)
SELECT store_id, sale_date, {FEATURE_COLUMNS_SQL}
FROM (SELECT * EXCLUDE (lag_1, lag_7, lag_30, rolling_mean_7) FROM ft) LEFT JOIN lags USING (store_id, sale_date)
"""
