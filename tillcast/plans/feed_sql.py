"""Reference SQL (DuckDB dialect) for the uploaded-file jobs."""

from __future__ import annotations

_FIELD = r',((?:"[^"]*"|[^,"])*(?:"[^"]*$)?)'
_MISSING = (
    "'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_UNQUOTE = (
    "CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
)
_COLUMNS = [
    ("Date", "sale_date", "DATE"),
    ("Store ID", "store_id", "BIGINT"),
    ("Product ID", "product_id", "BIGINT"),
    ("Units Sold", "units_sold", "BIGINT"),
    ("Price", "price", "DOUBLE"),
    ("Discount", "discount", "BIGINT"),
    ("Competitor Pricing", "competitor_pricing", "DOUBLE"),
    ("Demand Forecast", "demand_forecast", "DOUBLE"),
    ("Weather Condition", "weather_condition", "VARCHAR"),
    ("Holiday/Promotion", "holiday_promotion", "INTEGER"),
]
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _bad(col: str, typ: str) -> str:
    t = f"t_{col}"
    if typ in ("BIGINT", "INTEGER"):
        return f"({t} IS NOT NULL AND NOT COALESCE(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS {typ}) IS NOT NULL, false))"
    if typ == "DOUBLE":
        return f"({t} IS NOT NULL AND NOT COALESCE(regexp_full_match({t}, '{_DECIMAL}') AND isfinite(TRY_CAST({t} AS DOUBLE)), false))"
    return "false"


def _typed(col: str, typ: str) -> str:
    t = f"t_{col}"
    if typ == "DATE":
        return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END AS {col}"
    if typ == "VARCHAR":
        return f"{t} AS {col}"
    return f"TRY_CAST({t} AS {typ}) AS {col}"


CLASSIFIED_LINES_CTES = f"""
l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r?\\n?$', '') AS t FROM sales_feed_lines),
h AS (
    SELECT file_name, t AS header,
           list_transform(regexp_extract_all(',' || t, '{_FIELD}', 1), lambda x: {_UNQUOTE}) AS names
    FROM l WHERE line_no = 1
),
d AS (
    SELECT l.file_name, l.line_no, l.line, l.t, h.names,
           list_transform(list_transform(regexp_extract_all(',' || l.t, '{_FIELD}', 1), lambda x: {_UNQUOTE}),
                          lambda z: CASE WHEN z = '' OR z IN ({_MISSING}) THEN NULL ELSE z END) AS f
    FROM l LEFT JOIN h USING (file_name) WHERE l.line_no > 1
),
v AS (
    SELECT *, {", ".join(f"f[list_position(names, '{n}')] AS t_{c}" for n, c, _ in _COLUMNS)} FROM d
),
c AS (
    SELECT *,
        CASE WHEN t = '' THEN NULL
             WHEN names IS NULL OR len(f) <> len(names) THEN 'field_count'
             WHEN t_sale_date IS NOT NULL AND NOT COALESCE(
                  regexp_full_match(t_sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND TRY_CAST(t_sale_date AS DATE) IS NOT NULL, false) THEN 'bad_date'
             WHEN {" OR ".join(_bad(c, t) for _, c, t in _COLUMNS)} THEN 'bad_number'
        END AS reason,
        {", ".join(_typed(c, t) for _, c, t in _COLUMNS)}
    FROM v
)"""

_PARSED = ", ".join(c for _, c, _ in _COLUMNS)

INGEST_SALES_FEED_SQL = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT file_name, line_no, {_PARSED} FROM c WHERE t <> '' AND reason IS NULL
"""

SALES_FEED_REJECTS_SQL = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

FEED_FILE_SUMMARY_SQL = f"""
WITH {CLASSIFIED_LINES_CTES},
g AS (
    SELECT file_name, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE t = '') AS empty,
           COUNT(*) FILTER (WHERE t <> '' AND reason IS NULL) AS parsed,
           COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected
    FROM c GROUP BY file_name
)
SELECT file_name, header, CAST(1 + COALESCE(n, 0) AS BIGINT) AS lines, CAST(COALESCE(empty, 0) AS BIGINT) AS empty,
       CAST(COALESCE(parsed, 0) AS BIGINT) AS parsed, CAST(COALESCE(rejected, 0) AS BIGINT) AS rejected
FROM h LEFT JOIN g USING (file_name)
"""

DAILY_UNITS_FROM_FEED_SQL = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT store_id, sale_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold, CAST(COUNT(*) AS BIGINT) AS rows
FROM c WHERE t <> '' AND reason IS NULL AND sale_date IS NOT NULL AND store_id IS NOT NULL
GROUP BY store_id, sale_date
"""

INFER_SALES_FEED_SCHEMA_SQL = f"""
WITH {CLASSIFIED_LINES_CTES},
n AS (SELECT file_name, CAST(unnest(range(1, len(names) + 1)) AS INTEGER) AS position, names FROM h),
e AS (
    SELECT file_name, unnest(range(1, len(f) + 1)) AS position, unnest(f) AS x
    FROM d WHERE t <> '' AND len(f) = len(names)
),
g AS (
    SELECT file_name, position, COUNT(x) AS non_null, COUNT(*) - COUNT(x) AS nulls,
           BOOL_AND(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL) FILTER (WHERE x IS NOT NULL) AS whole,
           BOOL_AND(regexp_full_match(x, '{_DECIMAL}')) FILTER (WHERE x IS NOT NULL) AS decimal,
           BOOL_AND(regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(x AS DATE) IS NOT NULL) FILTER (WHERE x IS NOT NULL) AS dated
    FROM e GROUP BY file_name, position
)
SELECT file_name, position, names[position] AS column_name,
       CASE WHEN COALESCE(non_null, 0) = 0 THEN 'double' WHEN whole THEN 'bigint' WHEN decimal THEN 'double'
            WHEN dated THEN 'date' ELSE 'string' END AS data_type,
       CAST(COALESCE(non_null, 0) AS BIGINT) AS non_null, CAST(COALESCE(nulls, 0) AS BIGINT) AS nulls
FROM n LEFT JOIN g USING (file_name, position)
"""
