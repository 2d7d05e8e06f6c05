"""Headed CSV files written and loaded again, and uploads appended to a table that grows. File contents are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast.functions.numbers import parse_date
from tillcast.plans import feed
from tillcast.sources import csv_files, csv_text

HEADER = ",".join(header for header, _, _ in csv_text.FEED_COLUMNS)


def test_text_and_numbers_survive_files(spark, tmp_path):
    texts = [" padded ", 'a "quoted", word', "two\nlines", "two\r\nlines", "back\\slash", "plain", None]
    rows = [(text, 0.1 + i * 1e-17, 1e300 / 7, i) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "text string, x double, y double, n long")
    csv_files.write_csv_files(table, f"{tmp_path}/files")
    found = csv_files.read_csv(spark, f"{tmp_path}/files", line_breaks=True)
    assert found.dtypes == table.dtypes and {*map(tuple, found.collect())} == {*rows}


def test_dates_in_a_stated_format(spark):
    dates = lambda *texts: [r[0] for r in spark.createDataFrame([(x,) for x in texts], "d string").select(parse_date(F.col("d"), "dd/MM/yyyy")).collect()]
    assert dates("31/12/2023", None, "29/02/2024") == [dt.date(2023, 12, 31), None, dt.date(2024, 2, 29)]
    for wrong in ("31/02/2023", "2023-12-31", "1/2/2023", " 01/02/2023", ""):
        with pytest.raises(Exception, match=f"not a date in the format dd/MM/yyyy: {wrong}"):
            dates("31/12/2023", wrong)


def test_loading_stops_at_a_malformed_date(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n31/12/2023,1,2,3,1.5,0,NA,2,Sunny,1\n")
    (row,) = feed.load_sales_files(spark, str(tmp_path), "dd/MM/yyyy").collect()
    assert tuple(row) == (dt.date(2023, 12, 31), 1, 2, 3, 1.5, 0, None, 2, "Sunny", 1)
    (tmp_path / "b.csv").write_text(f"{HEADER}\n2023-12-31,1,2,3,1.5,0,NA,2,Sunny,1\n")
    with pytest.raises(Exception, match="2023-12-31"):
        feed.load_sales_files(spark, str(tmp_path), "dd/MM/yyyy").collect()


def test_the_sales_table_grows_by_new_files_only(spark, tmp_path):
    def lines(*names):
        rows = [(name, i, text) for name in names for i, text in enumerate((HEADER, f"2024-01-01,1,{len(name)},5,1.0,0,1.0,1.0,Sunny,0", "bad"), 1)]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    table = f"{tmp_path}/sales_feed"
    count = lambda part: sorted(r.file_name for r in feed.ingested(spark, table, part).collect())
    feed.ingest(lines("a"), table)
    feed.ingest(lines("a", "bb"), table)
    feed.ingest(lines("a", "bb"), table)
    assert count("sales") == count("quarantine") == ["a", "bb"]
    # A run that was cut short leaves rows, but no list of files.
    csv_text.parsed_rows(csv_text.classify_lines(lines("ccc"))).write.parquet(f"{table}/sales/batch=2")
    assert count("sales") == ["a", "bb"]
    feed.ingest(lines("a", "ccc"), table)
    assert count("sales") == count("quarantine") == ["a", "bb", "ccc"]
