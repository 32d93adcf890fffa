"""Dates on which a daily series moved to a new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import ship_package

#: Sums that differ by less than this share count as equal.
ALIKE = 1e-9


def level_periods(values: np.ndarray, shortest: int = 28, weight: float = 3.0) -> list[int]:
    """First days of the periods into which a series falls, the first one 0.

    The periods have the smallest sum of squared differences from their means
    plus ``weight * ln(n) * v`` for each of them, where v is half the mean
    squared difference between consecutive days: a level has to differ by more than
    the daily noise. Of equal sums the one with the fewest periods and then the
    earliest cuts counts. Every cut is tried for every day, so this finds the
    best division of all.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values.mean()
    price = weight * np.log(n) * (np.diff(values)**2).mean() / 2
    sums, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    best, starts = np.full(n + 1, np.inf), [()] * (n + 1)
    best[0] = 0
    for end in range(shortest, n + 1):
        begin = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin])**2 / (end - begin)
        total = best[begin] + np.maximum(spread, 0) + price
        least = total.min()
        equal = np.flatnonzero(total <= least + ALIKE * least + 1e-12 * squares[-1])
        chosen = min(equal, key=lambda i: (len(starts[i]), starts[i], i))
        best[end], starts[end] = total[chosen], (*starts[chosen], int(chosen))
    return list(starts[n])


def revenue_levels(fact: DataFrame) -> DataFrame:
    """Periods of steady daily revenue per buyer state: ``customer_state``, ``first_day``, ``last_day`` and ``mean_revenue``.

    ``fact`` is the order fact. All series run from its first to its last purchase
    date, with 0 where nothing was sold; rows without a state only count for
    these dates. A task holds one state's daily sums.
    """
    ship_package(fact.sparkSession)
    day = F.to_date("order_purchase_timestamp")
    daily = fact.groupBy("customer_state", day.alias("day")).agg(F.sum("total_order_value").alias("revenue"))
    start, end = fact.agg(F.min(day), F.max(day)).first()

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros((end - start).days + 1)
        values[[(d - start).days for d in rows["day"]]] = rows["revenue"].fillna(0)
        cuts = level_periods(values)
        return pd.DataFrame([(rows["customer_state"].iloc[0], start + dt.timedelta(a), start + dt.timedelta(b - 1), values[a:b].mean())
                             for a, b in zip(cuts, [*cuts[1:], len(values)])],
                            columns=["customer_state", "first_day", "last_day", "mean_revenue"])

    return daily.where(F.col("customer_state").isNotNull() & F.col("day").isNotNull()).groupBy("customer_state").applyInPandas(
        periods, "customer_state string, first_day date, last_day date, mean_revenue double")
