"""A monthly index of asking prices from homes seen repeatedly.

The log price of a listing in a month is taken as a level of the listing plus one of the month.
Only changes within a listing tell the months apart, so the listings' levels drop out of the
least-squares equations. What is left are sums for pairs of months, made in Spark; solving
them takes a small matrix per place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators.listings import listing_history
from tasador.sources.tables import read_source

INDEX = "operation string, municipality string, month string, listings bigint, price_index double"


def month_levels(months: list[str], weights: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Levels that solve the equations, the first month's being zero; NaN for months that no
    chain of listings links to it."""
    linked = np.zeros(len(months), bool)
    linked[0] = True
    while (grown := linked | (weights[linked] != 0).any(0)).sum() > linked.sum():
        linked = grown
    free = np.flatnonzero(linked)[1:]
    levels = np.full(len(months), np.nan)
    levels[0] = 0
    if len(free):
        levels[free] = np.linalg.solve(weights[np.ix_(free, free)], changes[free])
    return levels


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    months = sorted(set(rows["month"]))
    place = {m: i for i, m in enumerate(months)}
    weights, changes, listings = np.zeros((len(months), len(months))), np.zeros(len(months)), np.zeros(len(months), int)
    at, other = rows["month"].map(place).to_numpy(), rows["other"].map(place).to_numpy()
    weights[at, other] = -rows["weight"].to_numpy()
    np.fill_diagonal(weights, 0)
    np.fill_diagonal(weights, -weights.sum(1))
    np.add.at(changes, at, rows["change"].to_numpy())
    own = at == other
    listings[at[own]] = rows["listings"].to_numpy()[own]
    index = 100 * np.exp(month_levels(months, weights, changes))
    return pd.DataFrame({"operation": rows["operation"].iloc[0], "municipality": rows["municipality"].iloc[0], "month": months,
                         "listings": listings, "price_index": [None if np.isnan(x) else x for x in index]})


def monthly_price_index(history: DataFrame) -> DataFrame:
    """(operation, municipality, month, listings, price_index): the first month of a place is 100.
    Listings seen in one month only count as listings but don't move the index.

    A listing gives a row for each pair of its months, so at most a few hundred after years."""
    priced = history.where("property_code is not null and readable_date is not null and price > 0 and not isnan(price)")
    keys = ["operation", "municipality"]
    monthly = priced.groupBy(*keys, "property_code", F.date_format("readable_date", "yyyyMM").alias("month")).agg(
        F.avg(F.ln("price")).alias("p"))
    listings = monthly.groupBy(*keys, "property_code").agg(F.collect_list(F.struct("month", "p")).alias("seen"), F.count("*").alias("n"))
    pairs = listings.select(*keys, "n", F.explode("seen").alias("a"), "seen").select(*keys, "n", "a", F.explode("seen").alias("b"))
    sums = pairs.groupBy(*keys, F.col("a.month").alias("month"), F.col("b.month").alias("other")).agg(
        F.sum(1 / F.col("n")).alias("weight"), F.sum((F.col("a.p") - F.col("b.p")) / F.col("n")).alias("change"),
        F.count("*").alias("listings"))
    return sums.groupBy(*keys).applyInPandas(_solve, INDEX)


def run_monthly_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asking prices month by month in each municipality, from homes seen in several months."""
    return monthly_price_index(listing_history(read_source(spark, source_dir, "listing_pages"), ["operation", "municipality", "price"]))
