"""Forest and seasonal ARIMA behaviour on planted signals."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import forest
from tillcast.operators import requests as req
from tillcast.operators.scoring import score_validated
from tillcast.spec import FEATURES

START = dt.date(2023, 1, 1)


def _planted(spark, n, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        demand = float(rng.uniform(50, 150))
        feats = {f: float(rng.uniform(0, 10)) for f in FEATURES}
        feats["demand_forecast"] = demand
        target = int(round(100 * demand + rng.normal(0, 20)))
        rows.append((START + dt.timedelta(days=i), target, *[feats[f] for f in FEATURES]))
    schema = "sale_date date, units_sold bigint, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def planted(spark):
    df = _planted(spark, 240).cache()
    train = df.where(F.col("sale_date") < START + dt.timedelta(days=200))
    test = df.where(F.col("sale_date") >= START + dt.timedelta(days=200))
    model = forest.fit_forest(train, ["sale_date"])
    return df, train, test, model


def test_forest_beats_the_training_mean(planted):
    _, train, test, model = planted
    mean = train.agg(F.avg("units_sold")).first()[0]
    scored = forest.predict(model, test)
    rmse, base = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("units_sold"), 2))),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("units_sold"), 2))),
    ).first()
    assert rmse < 0.5 * base


def test_reloaded_model_predicts_the_same(planted, tmp_path):
    _, _, test, model = planted
    forest.save_model(model, str(tmp_path / "m"))
    again = forest.load_model(str(tmp_path / "m"))
    assert forest.model_features(again) == list(FEATURES)
    a = {r.sale_date: r.forecast for r in forest.predict(model, test).collect()}
    b = {r.sale_date: r.forecast for r in forest.predict(again, test).collect()}
    assert a == b


def test_refit_is_deterministic_whatever_the_input_layout(planted):
    _, train, test, model = planted
    other = forest.fit_forest(train.repartition(5).orderBy(F.rand(1)), ["sale_date"])
    a = {r.sale_date: r.forecast for r in forest.predict(model, test).collect()}
    b = {r.sale_date: r.forecast for r in forest.predict(other, test).collect()}
    assert a == b


def test_empty_training_set_is_refused(planted):
    df = planted[0]
    with pytest.raises(forest.EmptyTrainingSet):
        forest.fit_forest(df.where(F.lit(False)), ["sale_date"])


def test_scoring_nulls_forecast_for_bad_rows(planted, spark):
    model = planted[3]
    # Made-up requests: one complete, one with a missing field.
    full = [{"name": n, "value": "5"} for n in req.EXPECTED_FIELD_NAMES]
    part = [e for e in full if e["name"] != "Price"]
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "api", full), (2, dt.datetime(2024, 1, 1), "api", part)],
        "request_id bigint, received_at timestamp_ntz, channel string, form array<struct<name:string,value:string>>",
    )
    out = {r.request_id: r for r in score_validated(model, req.validate_requests(df)).collect()}
    assert out[1].error is None and isinstance(out[1].forecast_units, int)
    assert out[2].error == "missing: Price" and out[2].forecast_units is None


def _simulate(n, phi, theta, sphi, stheta, seed, s=7):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 1, n + 200)
    w = np.zeros(n + 200)
    for t in range(s + 1, n + 200):
        w[t] = phi * w[t - 1] + sphi * w[t - s] - phi * sphi * w[t - s - 1] + e[t] + theta * e[t - 1] + stheta * e[t - s] + theta * stheta * e[t - s - 1]
    w = w[200:]
    y = np.zeros(n + s + 1)
    for t in range(s + 1, n + s + 1):
        y[t] = w[t - s - 1] + y[t - 1] + y[t - s] - y[t - s - 1]
    return y + 5000
