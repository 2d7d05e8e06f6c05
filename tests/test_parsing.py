"""CSV feed lines and form requests: made-up inputs covering each parsing rule."""

from pyspark.sql import functions as F

from tillcast.operators import requests as req
from tillcast.sources import csv_text

HEADER = "Date,Store ID,Product ID,Units Sold,Price,Discount,Competitor Pricing,Demand Forecast,Weather Condition,Holiday/Promotion"
REORDERED = "Weather Condition,Holiday/Promotion,Discount,Date,Competitor Pricing,Store ID,Price,Demand Forecast,Units Sold,Product ID"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_feed_lines_are_classified(spark):
    # Made-up upload files exercising quoting, missing tokens, line endings and bad values.
    files = {
        "a.csv": [
            HEADER,
            '2023-01-02,1,10,5,"1,5",0,2.0,3.0,"Sun ""ny""",1',
            "2023-01-02,1,11,NA,2.5,,n/a,#N/A,null,0\r",
            "2023-01-03,1,12,7,2.5,5,2.0,3.0,Rainy,0\r\n",
            "",
            "\r",
            "2023-02-30,1,13,7,2.5,5,2.0,3.0,Rainy,0",
            "31/12/2023,1,13,7,2.5,5,2.0,3.0,Rainy,0",
            "2023-01-04,1,14,12a,2.5,5,2.0,3.0,Rainy,0",
            "2023-01-04,1,14,1.5,2.5,5,2.0,3.0,Rainy,0",
            "2023-01-04,1,15,1,200,2.5,5,2.0,3.0,Rainy,0",
            "2023-01-04,1,16",
            '2023-01-04,1,17,"1,200",2.5,5,2.0,3.0,Rainy,0',
            "2023-13-01,1,18,x,2.5,5,2.0,3.0,Rainy,0",
        ],
        "b.csv": [REORDERED, "Snowy,1,10,2023-01-05,4.0,2,3.5,9.0,8,20", "Snowy,1,10,2023-01-05,4.0,2,3.5,9.0,8,20,extra"],
    }
    classified = csv_text.classify_lines(_lines(spark, files))
    out = {(r.file_name, r.line_no): r for r in classified.collect()}

    first = out[("a.csv", 2)]
    assert first.outcome == "rejected" and first.reason == "bad_number"  # "1,5" is one quoted price field

    nulls = out[("a.csv", 3)]
    assert nulls.outcome == "parsed"
    assert (nulls.units_sold, nulls.discount, nulls.competitor_pricing, nulls.demand_forecast, nulls.weather_condition) == (
        None, None, None, None, None
    )
    assert out[("a.csv", 4)].outcome == "parsed" and out[("a.csv", 4)].holiday_promotion == 0
    assert out[("a.csv", 5)].outcome == "empty" and out[("a.csv", 6)].outcome == "empty"
    assert out[("a.csv", 7)].reason == "bad_date" and out[("a.csv", 8)].reason == "bad_date"
    assert out[("a.csv", 9)].reason == "bad_number" and out[("a.csv", 10)].reason == "bad_number"
    assert out[("a.csv", 11)].reason == "field_count" and out[("a.csv", 12)].reason == "field_count"
    assert out[("a.csv", 13)].reason == "bad_number"
    assert out[("a.csv", 14)].reason == "bad_date"

    reordered = out[("b.csv", 2)]
    assert reordered.outcome == "parsed"
    assert (reordered.store_id, reordered.product_id, reordered.units_sold, reordered.price, reordered.discount) == (2, 20, 8, 3.5, 10)
    assert (reordered.weather_condition, reordered.holiday_promotion, reordered.competitor_pricing) == ("Snowy", 1, 4.0)
    assert out[("b.csv", 3)].reason == "field_count"

    summary = {r.file_name: r for r in csv_text.file_summary(_lines(spark, files), classified).collect()}
    a = summary["a.csv"]
    assert (a.lines, a.empty, a.parsed, a.rejected) == (14, 2, 2, 9)
    assert a.lines == 1 + a.empty + a.parsed + a.rejected


def test_quoted_fields_keep_commas_and_quotes(spark):
    # Made-up line with a quoted weather text holding a comma and doubled quotes.
    files = {"q.csv": [HEADER, '2023-01-02,1,10,5,1.5,0,2.0,3.0,"Sun, ""very"" hot",1']}
    row = csv_text.parsed_rows(csv_text.classify_lines(_lines(spark, files))).first()
    assert row.weather_condition == 'Sun, "very" hot'


def test_long_fields_and_line_ends_inside_numbers(spark):
    # Made-up lines: a very long plain and a very long quoted text, and a number that ends in a carriage return.
    files = {
        "long.csv": [
            HEADER,
            "2023-01-02,1,10,5,1.5,0,2.0,3.0," + "x" * 100_000 + ",1",
            "2023-01-02,1,10,5,1.5,0,2.0,3.0,\"" + "a,\"\"" * 50_000 + "\",1",
            "2023-01-02,1,10,5\r,1.5,0,2.0,3.0,Sunny,1",
        ]
    }
    classified = csv_text.classify_lines(_lines(spark, files))
    assert {r.line_no: len(r.weather_condition) for r in csv_text.parsed_rows(classified).collect()} == {2: 100_000, 3: 150_000}
    assert [(r.line_no, r.reason) for r in csv_text.rejected_rows(classified).collect()] == [(4, "bad_number")]


# Values made up for the test, each different, so that a mixed-up field shows.
SAMPLE = [(name, f"{i}.5" if kind == "decimal" else str(i)) for i, (name, _, kind) in enumerate(req.REQUEST_FIELDS, 1)]


def _requests(spark, forms):
    rows = [(i + 1, f"2024-01-01 00:00:{i:02d}", "form", [{"name": n, "value": v} for n, v in form]) for i, form in enumerate(forms)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at string, channel string, form array<struct<name:string,value:string>>")
    return df.withColumn("received_at", F.to_timestamp_ntz("received_at"))


def _swap(name, value):
    return [(n, value if n == name else v) for n, v in SAMPLE]


def test_request_validation_rules(spark):
    # Made-up form submissions, each breaking one rule.
    forms = [
        SAMPLE,
        [(n, v) for n, v in SAMPLE if n != "lag_7"],
        _swap("month", "4.5"),
        _swap("Price", "nan"),
        _swap("Price", " \t36.5\n"),
        _swap("lag_1", "1e3"),
        _swap("rolling_mean_7", "1e3"),
        _swap("Discount", None),
        _swap("year", "null"),
        SAMPLE + [("month", "oops"), ("comment", "x" * 5000)],
        [("month", "5")] + SAMPLE,
        _swap("Price", "inf"),
    ]
    out = {r.request_id: r for r in req.validate_requests(_requests(spark, forms)).collect()}
    assert out[1].error is None and out[1].price == 1.5 and out[1].lag_30 == 13
    assert out[2].error == "missing: lag_7" and out[2].lag_30 == 13 and out[2].lag_7 is None
    assert out[3].error == "invalid: month"
    assert out[4].error == "invalid: Price"
    assert out[5].error is None and out[5].price == 36.5
    assert out[6].error == "invalid: lag_1"
    assert out[7].error is None and out[7].rolling_mean_7 == 1000.0
    assert out[8].error == "missing: Discount"
    assert out[9].error == "invalid: year"
    assert out[10].error is None and out[10].month == 9
    assert out[11].error is None and out[11].month == 5
    assert out[12].error == "invalid: Price"


def test_repeated_deliveries_kept_once(spark):
    df = _requests(spark, [SAMPLE, SAMPLE])
    twice = df.unionByName(df.where("request_id = 1"))
    assert req.validate_requests(twice).count() == 2
    counts = {r.field: (r.requests, r.entries) for r in req.request_field_counts(twice).collect()}
    assert counts["Price"] == (2, 2)
