"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
    SELECT store_id, CAST(date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS INT) AS delay
    FROM store_sales WHERE sale_date IS NOT NULL
)
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE delay >= 2) AS BIGINT) AS late_rows,
       quantile_cont(delay, 0.5) AS q50_delay_days, quantile_cont(delay, 0.99) AS q99_delay_days,
       MAX(delay) AS max_delay_days
FROM d GROUP BY store_id
"""

REPEAT_AND_CORRECTION_COUNTS_SQL = """
WITH r AS (SELECT *, COUNT(*) AS copies FROM store_sales GROUP BY ALL),
k AS (
    SELECT store_id, sale_date, product_id, COUNT(*) AS versions, SUM(copies) AS rows, SUM(copies - 1) AS repeats
    FROM r GROUP BY store_id, sale_date, product_id
)
SELECT store_id, CAST(SUM(rows) AS BIGINT) AS rows, CAST(SUM(repeats) AS BIGINT) AS exact_repeats,
       CAST(COUNT(*) FILTER (WHERE versions > 1 AND sale_date IS NOT NULL) AS BIGINT) AS corrected_keys
FROM k GROUP BY store_id
"""

MISSING_SALES_DAYS_SQL = """
WITH bounds AS (
    SELECT store_id, product_id, MIN(sale_date) AS first_day, MAX(sale_date) AS last_day
    FROM store_sales WHERE sale_date IS NOT NULL GROUP BY ALL
),
missing AS (
    SELECT store_id, product_id, CAST(UNNEST(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
    EXCEPT SELECT store_id, product_id, sale_date FROM store_sales
),
runs AS (
    SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY day) AS INT) AS run FROM missing
)
SELECT store_id, product_id, MIN(day) AS first_missing, MAX(day) AS last_missing, COUNT(*) AS days
FROM runs GROUP BY store_id, product_id, run
"""
