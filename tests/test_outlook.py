"""The month ahead, cross-validation and feature importance on the smallest sales table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillcast.sources import csv_files


def test_inferred_csv_types(spark, tmp_path):
    path = tmp_path / "made_up.csv"
    path.write_text("a,b,c,d,e\n1,1,2024-01-31,x,NA\n-2,1.5e3,2024-02-29,1,\nNA,2,,2,null\n")
    found = csv_files.read_csv(spark, str(path))
    assert [t for _, t in found.dtypes] == ["bigint", "double", "date", "string", "double"]
    assert {r.c for r in found.collect()} == {dt.date(2024, 1, 31), dt.date(2024, 2, 29), None}
