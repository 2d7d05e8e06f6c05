"""Daily totals as they were known at a given time, when later deliveries had not arrived."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.running import sum_before
from tillcast.spec import DATE, LAGS, ROLLING_WINDOW, STORE, TARGET


def known_days(sales: DataFrame, asked: DataFrame, id_: str, at: str, ranks: Sequence[int], loaded: str = "loaded_at") -> DataFrame:
    """For each row of ``asked`` and rank: the so-many-th latest day on record at that time, and its units then.

    Returns (id, rank, day, units). A day is on record once one of its rows has been loaded; its units
    are the sum of what had been loaded by then, 0 if all are null. Ranks beyond the first day are left out.

    Which days are on record changes only with a day's first row, so there is one list of latest days
    for each day. Sums up to a time come from running sums over all deliveries and questions of a
    day, which are sorted across the cluster.
    """
    rows = sales.where(F.col(DATE).isNotNull() & F.col(loaded).isNotNull())
    begun = rows.groupBy(DATE).agg(F.min(loaded).alias("at"))
    # One row for each day of the calendar, so the window stays small.
    so_far = Window.orderBy("at", DATE).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.slice(F.sort_array(F.collect_list(DATE).over(so_far), False), 1, max(ranks))
    lists = begun.select(F.row_number().over(Window.orderBy("at", DATE)).cast("long").alias("before"), latest.alias("days"))

    # A day's first delivery comes before a question of the same time.
    begins = begun.select(F.struct("at", F.lit(0).alias("asks"), F.lit(None).cast(asked.schema[id_].dataType).alias("id")).alias("order"), F.lit(1).alias("n"))
    asks = asked.select(F.struct(F.col(at).alias("at"), F.lit(1).alias("asks"), F.col(id_).alias("id")).alias("order"), F.lit(0).alias("n"))
    counted = sum_before(begins.union(asks), [], "order", "n").where("order.asks = 1").select("order.id", "order.at", "before")
    rank_days = F.explode(F.array(*[F.struct(F.lit(k).alias("rank"), F.get("days", F.lit(k - 1)).alias("day")) for k in ranks]))
    wanted = counted.join(broadcast_if_small(lists), "before").select("id", "at", rank_days.alias("x")).select("id", "at", "x.*").where("day is not null")

    loads = rows.groupBy(F.col(DATE).alias("day"), F.col(loaded).alias("at")).agg(F.coalesce(F.sum(TARGET), F.lit(0)).alias("units"))
    loads = loads.join(wanted.select("day").distinct(), "day", "left_semi")
    none = [F.lit(None).cast(wanted.schema[name].dataType).alias(name) for name in ("id", "rank")]
    events = loads.select("day", F.struct("at", F.lit(0).alias("asks"), *none).alias("order"), "units")
    events = events.union(wanted.select("day", F.struct("at", F.lit(1).alias("asks"), "id", "rank").alias("order"), F.lit(0).cast("long").alias("units")))
    return sum_before(events, ["day"], "order", "units").where("order.asks = 1").select(F.col("order.id").alias(id_), "order.rank", "day", F.col("before").alias("units"))


def _lags_at_noon(rows: pd.DataFrame) -> pd.DataFrame:
    """Lags and trailing mean for each day of one store, from ``rows`` of (day, known_on, units)."""
    days, place = np.unique(rows["day"], return_inverse=True)
    order = np.argsort(rows["known_on"], kind="stable")
    place, units = place[order], rows["units"].to_numpy(np.int64)[order]
    arrived = np.searchsorted(rows["known_on"].to_numpy()[order], days, "right")
    sums, known, done = np.zeros(len(days), np.int64), np.zeros(len(days), bool), 0
    lags = {k: [None] * len(days) for k in LAGS}
    means = np.full(len(days), np.nan)
    for i, upto in enumerate(arrived):
        np.add.at(sums, place[done:upto], units[done:upto])
        known[place[done:upto]] = True
        done = upto
        latest = sums[np.flatnonzero(known[:i])[-max(*LAGS, ROLLING_WINDOW) :]]
        for k in LAGS:
            lags[k][i] = latest[-k] if len(latest) >= k else None
        if len(latest) >= ROLLING_WINDOW:
            means[i] = latest[-ROLLING_WINDOW:].mean()
    found = {STORE: rows[STORE].iloc[0], DATE: pd.to_datetime(days, unit="D").date}
    found |= {f"lag_{k}": pd.array(values, "Int64") for k, values in lags.items()}
    return pd.DataFrame(found | {f"rolling_mean_{ROLLING_WINDOW}": means})


def lags_at_noon(sales: DataFrame, loaded: str = "loaded_at") -> DataFrame:
    """Each store's lags and trailing mean for its sale days, from the rows that were loaded before noon of the day.

    A day counts once one of its rows is loaded, with what is loaded by then. Deliveries are summed
    per store, day and day of arrival first, so a task holds a few numbers for each day of a store.
    """
    known_on = F.unix_date(F.date_add(F.to_date(F.col(loaded) - F.expr("INTERVAL 12 HOURS")), 1))
    dated = sales.where(F.col(DATE).isNotNull() & F.col(loaded).isNotNull())
    arrivals = dated.groupBy(STORE, F.unix_date(DATE).alias("day"), known_on.alias("known_on")).agg(F.coalesce(F.sum(TARGET), F.lit(0)).alias("units"))
    columns = f"{STORE} bigint, {DATE} date, " + ", ".join(f"lag_{k} bigint" for k in LAGS) + f", rolling_mean_{ROLLING_WINDOW} double"
    return arrivals.groupBy(STORE).applyInPandas(_lags_at_noon, columns)
