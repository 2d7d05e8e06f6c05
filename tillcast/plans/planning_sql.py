"""Reference SQL (DuckDB dialect) for the planning jobs."""

# Smoothing step by step over each series' list of demand days.
INTERMITTENT_DEMAND_FORECAST_SQL = """
WITH daily AS (
    SELECT store_id, product_id, sale_date, COALESCE(SUM(units_sold), 0) AS units
    FROM store_sales WHERE sale_date IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT store_id, product_id, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date, COUNT(*) AS days FROM daily GROUP BY ALL
),
demand AS (
    SELECT store_id, product_id, sale_date, units, date_diff('day', COALESCE(
        LAG(sale_date) OVER (PARTITION BY store_id, product_id ORDER BY sale_date), first_date - 1), sale_date) AS gap
    FROM daily JOIN series USING (store_id, product_id) WHERE units > 0
),
smoothed AS (
    SELECT store_id, product_id, COUNT(*) AS demand_days,
           list_reduce(list(CAST(units AS DOUBLE) ORDER BY sale_date), lambda a, x: a + 0.1 * (x - a)) AS size,
           list_reduce(list(CAST(gap AS DOUBLE) ORDER BY sale_date), lambda a, x: a + 0.1 * (x - a)) AS gap
    FROM demand GROUP BY ALL
)
SELECT store_id, product_id, CASE WHEN days < 66 THEN 'too_short' ELSE 'irregular' END AS status, last_date,
       CAST(COALESCE(demand_days, 0) AS BIGINT) AS demand_days, size, gap, COALESCE(size / gap, 0) AS forecast
FROM series LEFT JOIN smoothed USING (store_id, product_id)
WHERE days < 66 OR date_diff('day', first_date, last_date) + 1 > days
"""

# Every request against every delivery before it. Expects the parsed requests in a view named validated.
KNOWN_DAYS_SQL = """
WITH known AS (
    SELECT request_id, sale_date, COALESCE(SUM(units_sold), 0) AS units,
           ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY sale_date DESC) AS back
    FROM validated JOIN store_sales ON loaded_at <= received_at AND sale_date IS NOT NULL GROUP BY request_id, sale_date
)
SELECT request_id, MAX(sale_date) AS latest_day,
       CAST(MAX(units) FILTER (WHERE back = 1) AS BIGINT) AS known_lag_1,
       CAST(MAX(units) FILTER (WHERE back = 7) AS BIGINT) AS known_lag_7,
       CAST(MAX(units) FILTER (WHERE back = 30) AS BIGINT) AS known_lag_30,
       CASE WHEN COUNT(*) >= 7 THEN AVG(units) FILTER (WHERE back <= 7) END AS known_rolling_mean_7
FROM known GROUP BY request_id
"""

# Deviations from each store's mean, row by row, in place of moments.
PRICE_RESPONSE_BY_PRODUCT_SQL = """
WITH logs AS (
    SELECT product_id, store_id, ln(price) AS p, ln(units_sold) AS u FROM store_sales
    WHERE units_sold > 0 AND price > 0 AND NOT isnan(price) AND NOT isinf(price)
),
centred AS (
    SELECT *, p - AVG(p) OVER s AS x, u - AVG(u) OVER s AS y, MIN(p) OVER s < MAX(p) OVER s AS varies FROM logs WINDOW s AS (PARTITION BY product_id, store_id)
),
fits AS (
    SELECT product_id, COUNT(*) AS rows, COUNT(DISTINCT store_id) AS stores,
           CASE WHEN bool_or(varies) THEN SUM(x * y) / SUM(x * x) END AS response, SUM(x * x) AS xx
    FROM centred GROUP BY product_id
),
errors AS (
    SELECT product_id, SUM((y - response * x) ** 2) AS unexplained FROM centred JOIN fits USING (product_id) GROUP BY product_id
),
known AS (
    SELECT *, CASE WHEN response IS NOT NULL AND rows - stores > 1 THEN sqrt(unexplained / (rows - stores - 1) / xx) END AS std_error
    FROM fits JOIN errors USING (product_id)
),
average AS (SELECT SUM(std_error ** -2 * response) / SUM(std_error ** -2) AS r FROM known WHERE std_error > 0),
variance AS (
    SELECT GREATEST(0, (SUM(std_error ** -2 * (response - r) ** 2) - COUNT(*) + 1)
           / (SUM(std_error ** -2) - SUM(std_error ** -4) / SUM(std_error ** -2))) AS v FROM known, average WHERE std_error > 0
),
common AS (SELECT SUM(x * y) / SUM(x * x) AS c FROM centred)
SELECT product_id, CAST(rows AS BIGINT) AS rows, stores, response, std_error, c AS common_response,
       CASE WHEN std_error IS NULL THEN c ELSE c + (response - c) * v / (v + std_error ** 2) END AS shrunk_response
FROM known, variance, common
"""

# All pairs of stores.
SIMILAR_STORES_SQL = """
WITH mixes AS (SELECT store_id, product_id, SUM(units_sold)::DOUBLE AS units FROM store_sales GROUP BY ALL HAVING SUM(units_sold) IS NOT NULL),
lengths AS (SELECT store_id, sqrt(SUM(units * units)) AS length FROM mixes GROUP BY ALL),
pairs AS (
    SELECT a.store_id, b.store_id AS neighbour_id, SUM(a.units * b.units) / any_value(la.length * lb.length) AS similarity
    FROM mixes a JOIN mixes b ON a.product_id = b.product_id AND a.store_id <> b.store_id
    JOIN lengths la ON la.store_id = a.store_id JOIN lengths lb ON lb.store_id = b.store_id
    WHERE la.length * lb.length > 0 GROUP BY ALL
)
SELECT store_id, CAST(ROW_NUMBER() OVER best AS INT) AS rank, neighbour_id, similarity
FROM pairs WHERE similarity > 0
WINDOW best AS (PARTITION BY store_id ORDER BY round(similarity, 12) DESC, neighbour_id)
QUALIFY rank <= 5
"""
