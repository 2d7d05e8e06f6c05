"""Reference SQL (DuckDB dialect) for the forecast request jobs."""

from __future__ import annotations

# Submitted name, output column and DuckDB type ("DOUBLE" marks a decimal field), in model order.
_FIELDS = [
    ("Price", "price", "DOUBLE"),
    ("Discount", "discount", "DOUBLE"),
    ("Competitor Pricing", "competitor_pricing", "DOUBLE"),
    ("Demand Forecast", "demand_forecast", "DOUBLE"),
    ("Holiday/Promotion", "holiday_promotion", "INTEGER"),
    ("dayofweek", "dayofweek", "INTEGER"),
    ("dayofyear", "dayofyear", "INTEGER"),
    ("weekofyear", "weekofyear", "INTEGER"),
    ("month", "month", "INTEGER"),
    ("year", "year", "INTEGER"),
    ("lag_1", "lag_1", "BIGINT"),
    ("lag_7", "lag_7", "BIGINT"),
    ("lag_30", "lag_30", "BIGINT"),
    ("rolling_mean_7", "rolling_mean_7", "DOUBLE"),
]

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"


def _raw(i: int, name: str) -> str:
    return f"list_filter(form, lambda e: e.name = '{name}')[1].value AS r{i}"


def _parsed(i: int, out: str, typ: str) -> str:
    s = f"regexp_replace(r{i}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
    if typ == "DOUBLE":
        v = f"CASE WHEN regexp_full_match({s}, '{_DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END"
        return f"CASE WHEN isfinite({v}) THEN {v} END AS {out}"
    return f"CASE WHEN regexp_full_match({s}, '{_INTEGER}') THEN TRY_CAST({s} AS {typ}) END AS {out}"


_ERROR = "COALESCE(" + ", ".join(
    f"CASE WHEN r{i} IS NULL THEN 'missing: {name}' WHEN {out} IS NULL THEN 'invalid: {name}' END"
    for i, (name, out, _) in enumerate(_FIELDS)
) + ")"

VALIDATE_REQUESTS_SQL = f"""
WITH one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM forecast_requests) WHERE rn = 1
),
raw AS (SELECT request_id, received_at, {", ".join(_raw(i, n) for i, (n, _, _) in enumerate(_FIELDS))} FROM one),
parsed AS (
    SELECT *, {", ".join(_parsed(i, o, t) for i, (_, o, t) in enumerate(_FIELDS))} FROM raw
)
SELECT request_id, received_at, {", ".join(o for _, o, _ in _FIELDS)}, {_ERROR} AS error FROM parsed
"""

REQUEST_ERROR_COUNTS_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL})
SELECT error, CAST(COUNT(*) AS BIGINT) AS count FROM v GROUP BY error ORDER BY count DESC, error NULLS FIRST
"""

REQUEST_FIELD_COUNTS_SQL = f"""
WITH one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM forecast_requests) WHERE rn = 1
),
e AS (SELECT request_id, unnest(form).name AS field FROM one)
SELECT field, CAST(COUNT(DISTINCT request_id) AS BIGINT) AS requests, CAST(COUNT(*) AS BIGINT) AS entries,
       field IN ({", ".join(f"'{n}'" for n, _, _ in _FIELDS)}) AS expected
FROM e GROUP BY field
"""
