"""Reference SQL (DuckDB dialect) for the jobs on forecasting ahead and model inputs."""

from __future__ import annotations

from tillcast.plans.requests_sql import VALIDATE_REQUESTS_SQL
from tillcast.plans.sales_sql import FEATURE_TABLE_TOTAL_SQL
from tillcast.spec import FEATURES


def _feature(position: int, name: str) -> str:
    return f"""
SELECT {position} AS position, '{name}' AS feature, train_min, train_max, train_mean, requests, request_min, request_max, request_mean,
       CASE WHEN train_min IS NOT NULL THEN outside END AS outside
FROM (SELECT MIN({name})::DOUBLE AS train_min, MAX({name})::DOUBLE AS train_max, AVG({name}) AS train_mean FROM training),
     (SELECT COUNT(*) AS requests, MIN({name})::DOUBLE AS request_min, MAX({name})::DOUBLE AS request_max, AVG({name}) AS request_mean,
             COUNT(*) FILTER (WHERE {name} < (SELECT MIN({name}) FROM training) OR {name} > (SELECT MAX({name}) FROM training)) AS outside
      FROM valid)"""


REQUEST_FEATURE_DRIFT_SQL = f"""
WITH training AS MATERIALIZED ({FEATURE_TABLE_TOTAL_SQL}),
valid AS MATERIALIZED (SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE error IS NULL)
{" UNION ALL ".join(_feature(i, f) for i, f in enumerate(FEATURES, 1))}
"""
