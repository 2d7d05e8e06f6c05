"""Reference SQL (DuckDB dialect) for the stand-in forecast comparison jobs."""

from __future__ import annotations

from tillcast.plans.sales_sql import feature_ctes

_COMPARISON_CTES = f"""{feature_ctes([])},
cmp AS (
    SELECT sale_date, units_sold AS actual, CAST(lag_7 AS DOUBLE) AS lag7_forecast,
           CAST(rolling_mean_7 AS DOUBLE) AS rolling_forecast
    FROM (SELECT * FROM ft ORDER BY sale_date DESC LIMIT 30)
)"""

NAIVE_FORECAST_COMPARISON_SQL = f"WITH {_COMPARISON_CTES}\nSELECT * FROM cmp"

FORECAST_COMPARISON_LONG_SQL = f"""WITH {_COMPARISON_CTES}
SELECT sale_date, 'actual' AS series, CAST(actual AS DOUBLE) AS value FROM cmp
UNION ALL SELECT sale_date, 'lag7_forecast', lag7_forecast FROM cmp
UNION ALL SELECT sale_date, 'rolling_forecast', rolling_forecast FROM cmp
"""


def _metric(model: str) -> str:
    pair = f"actual IS NOT NULL AND {model} IS NOT NULL"
    return (
        f"SELECT '{model}' AS model, CAST(COUNT(*) FILTER (WHERE {pair}) AS BIGINT) AS n, "
        f"SQRT(AVG(CASE WHEN {pair} THEN (actual - {model}) * (actual - {model}) END)) AS rmse, "
        f"100 * AVG(CASE WHEN {pair} THEN ABS(actual - {model}) / GREATEST(ABS(actual), 2.220446049250313e-16) END) AS mape "
        "FROM cmp"
    )


NAIVE_FORECAST_METRICS_SQL = f"""WITH {_COMPARISON_CTES}
{_metric("lag7_forecast")}
UNION ALL
{_metric("rolling_forecast")}
"""

FORECAST_COMPARISON_CSV_SQL = f"""WITH {_COMPARISON_CTES}
SELECT CAST(1 AS INT) AS line_no, 'Date,Actual Sales,Lag 7 Forecast,Rolling Mean 7 Forecast' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY sale_date) AS INT),
       strftime(sale_date, '%Y-%m-%d') || ',' || CAST(actual AS VARCHAR) || ',' ||
       COALESCE(CAST(lag7_forecast AS VARCHAR), '') || ',' || COALESCE(CAST(rolling_forecast AS VARCHAR), '')
FROM cmp
"""
