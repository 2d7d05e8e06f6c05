"""Reference SQL (DuckDB dialect) for the exact profiling jobs.

Per-column statements are generated from the table's column list and glued
with UNION ALL, one scan per column; quantiles use ``quantile_cont`` (linear
interpolation) and NaN is turned into NULL where a job counts it as missing.
"""

from __future__ import annotations

PASSENGER_COLUMNS = [
    ("passenger_id", "bigint"),
    ("survived", "bigint"),
    ("pclass", "bigint"),
    ("name", "string"),
    ("sex", "string"),
    ("age", "double"),
    ("sib_sp", "bigint"),
    ("parch", "bigint"),
    ("ticket", "string"),
    ("fare", "double"),
    ("cabin", "string"),
    ("embarked", "string"),
]

SALES_COLUMNS = [
    ("sale_date", "date"),
    ("store_id", "bigint"),
    ("product_id", "bigint"),
    ("units_sold", "bigint"),
    ("price", "double"),
    ("discount", "bigint"),
    ("competitor_pricing", "double"),
    ("demand_forecast", "double"),
    ("weather_condition", "string"),
    ("holiday_promotion", "int"),
    ("loaded_at", "timestamp_ntz"),
]

_NUMERIC = {"bigint", "int", "double"}


def _value(name: str, type_name: str, nan_as_null: bool) -> str:
    if nan_as_null and type_name == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
    return name


def _stats(type_name: str) -> str:
    if type_name in _NUMERIC:
        return (
            "AVG(x) AS mean, STDDEV_SAMP(x) AS std, CAST(MIN(x) AS DOUBLE) AS min, "
            "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, "
            "CAST(MAX(x) AS DOUBLE) AS max"
        )
    return ", ".join(f"CAST(NULL AS DOUBLE) AS {s}" for s in ("mean", "std", "min", "q25", "q50", "q75", "max"))


def profile_sql(table: str, columns: list[tuple[str, str]], nan_as_null: bool) -> str:
    parts = []
    for i, (name, type_name) in enumerate(columns):
        parts.append(
            f"SELECT CAST({i + 1} AS INT) AS position, '{name}' AS column_name, '{type_name}' AS data_type, "
            f"CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(x) AS BIGINT) AS non_null, "
            f"CAST(COUNT(*) - COUNT(x) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT x) AS BIGINT) AS distinct, "
            f"{_stats(type_name)} FROM (SELECT {_value(name, type_name, nan_as_null)} AS x FROM {table})"
        )
    return "\nUNION ALL\n".join(parts)


def schema_report_sql(table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT CAST({i + 1} AS INT) AS position, '{n}' AS column_name, '{t}' AS data_type, "
        f"CAST(COUNT({n}) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM {table}"
        for i, (n, t) in enumerate(columns)
    )


def describe_sql(table: str, columns: list[tuple[str, str]], nan_as_null: bool) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, CAST(COUNT(x) AS BIGINT) AS count, {_stats(t)} "
        f"FROM (SELECT CAST({_value(n, t, nan_as_null)} AS DOUBLE) AS x FROM {table})"
        for n, t in columns
        if t in _NUMERIC
    )


def null_counts_sql(table: str, columns: list[tuple[str, str]], nan_as_null: bool) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, CAST(COUNT(*) - COUNT({_value(n, t, nan_as_null)}) AS BIGINT) AS nulls FROM {table}"
        for n, t in columns
    )


def distinct_counts_sql(table: str, columns: list[tuple[str, str]], nan_as_null: bool) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, CAST(COUNT(DISTINCT {_value(n, t, nan_as_null)}) AS BIGINT) AS distinct FROM {table}"
        for n, t in columns
    )


def corr_sql(table: str, columns: list[str], nan_as_null: bool) -> str:
    """Pairwise correlations of mean-centred values (centring keeps DuckDB's
    single-pass moments accurate on large-valued columns such as ids)."""
    vals = {c: (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if nan_as_null else c) for c in columns}
    centred = ", ".join(f"CAST({vals[c]} AS DOUBLE) - (SELECT AVG(CAST({vals[c]} AS DOUBLE)) FROM {table}) AS {c}" for c in columns)
    source = f"(SELECT {centred} FROM {table})"
    parts = []
    for a in columns:
        for b in columns:
            if a == b:
                expr = f"CASE WHEN MIN({a}) < MAX({a}) THEN 1.0 END"
            else:
                lo, hi = sorted([a, b], key=columns.index)
                r = f"corr({lo}, {hi})"
                expr = f"CASE WHEN {r} IS NULL OR isnan({r}) THEN NULL ELSE GREATEST(-1.0, LEAST(1.0, {r})) END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({expr} AS DOUBLE) AS corr FROM {source}")
    return "\nUNION ALL\n".join(parts)


PROFILE_PASSENGERS_SQL = profile_sql("passengers", PASSENGER_COLUMNS, nan_as_null=False)
SCHEMA_REPORT_PASSENGERS_SQL = schema_report_sql("passengers", PASSENGER_COLUMNS)
DESCRIBE_PASSENGERS_SQL = describe_sql("passengers", PASSENGER_COLUMNS, nan_as_null=False)
NULL_COUNTS_PASSENGERS_SQL = null_counts_sql("passengers", PASSENGER_COLUMNS, nan_as_null=False)
DISTINCT_COUNTS_PASSENGERS_SQL = distinct_counts_sql("passengers", PASSENGER_COLUMNS, nan_as_null=False)
PASSENGER_CORR_MATRIX_SQL = corr_sql(
    "passengers", ["passenger_id", "survived", "pclass", "age", "sib_sp", "parch", "fare"], nan_as_null=False
)

PROFILE_STORE_SALES_SQL = profile_sql("store_sales", SALES_COLUMNS, nan_as_null=True)
NULL_COUNTS_STORE_SALES_SQL = null_counts_sql("store_sales", SALES_COLUMNS, nan_as_null=True)
STORE_SALES_CORR_MATRIX_SQL = corr_sql(
    "store_sales",
    ["units_sold", "price", "discount", "competitor_pricing", "demand_forecast", "holiday_promotion"],
    nan_as_null=True,
)

SURVIVED_VALUE_COUNTS_SQL = """
SELECT survived, CAST(COUNT(*) AS BIGINT) AS count FROM passengers WHERE survived IS NOT NULL
GROUP BY survived ORDER BY count DESC, survived
"""

CLASS_SURVIVAL_COUNTS_SQL = """
SELECT pclass, survived, CAST(COUNT(*) AS BIGINT) AS count FROM passengers
WHERE pclass IS NOT NULL AND survived IS NOT NULL GROUP BY pclass, survived
"""

WEATHER_VALUE_COUNTS_SQL = """
SELECT weather_condition, CAST(COUNT(*) AS BIGINT) AS count FROM store_sales WHERE weather_condition IS NOT NULL
GROUP BY weather_condition ORDER BY count DESC, weather_condition
"""

WEATHER_HOLIDAY_COUNTS_SQL = """
SELECT weather_condition, holiday_promotion, CAST(COUNT(*) AS BIGINT) AS count FROM store_sales
WHERE weather_condition IS NOT NULL AND holiday_promotion IS NOT NULL GROUP BY ALL
"""

SURVIVED_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(floor(survived + 0.5) AS BIGINT) AS v FROM passengers WHERE survived IS NOT NULL),
b AS (SELECT range AS v FROM range((SELECT MIN(v) FROM v), (SELECT MAX(v) FROM v) + 1))
SELECT CAST(b.v - 0.5 AS DOUBLE) AS bin_left, CAST(b.v + 0.5 AS DOUBLE) AS bin_right,
       CAST(COUNT(v.v) AS BIGINT) AS count
FROM b LEFT JOIN v ON b.v = v.v GROUP BY b.v
"""

AGE_HISTOGRAM_SQL = """
WITH a AS (SELECT age FROM passengers WHERE age IS NOT NULL),
e AS (
    SELECT CASE WHEN MIN(age) = MAX(age) THEN MIN(age) - 0.5 ELSE MIN(age) END AS lo,
           CASE WHEN MIN(age) = MAX(age) THEN MAX(age) + 0.5 ELSE MAX(age) END AS hi
    FROM a HAVING COUNT(*) > 0
),
w AS (SELECT lo, (hi - lo) / 10 AS width FROM e),
bins AS (SELECT CAST(range AS INT) AS bin, lo + range * width AS bin_left, lo + (range + 1) * width AS bin_right
         FROM w, range(10))
SELECT bin, bin_left, bin_right,
       CAST((SELECT COUNT(*) FROM a WHERE a.age >= bins.bin_left
             AND (bins.bin = 9 OR a.age < bins.bin_right)) AS BIGINT) AS count
FROM bins
"""

SCATTER_SURVIVED_NAME_SQL = """
SELECT passenger_id, survived, name FROM (SELECT * FROM passengers ORDER BY passenger_id LIMIT 25)
WHERE survived IS NOT NULL AND name IS NOT NULL
"""

SCATTER_SURVIVED_AGE_SQL = """
SELECT passenger_id, survived, age FROM (SELECT * FROM passengers ORDER BY passenger_id LIMIT 50)
WHERE survived IS NOT NULL AND age IS NOT NULL
"""
