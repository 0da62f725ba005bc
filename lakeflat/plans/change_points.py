"""Lasting shifts in the temperature of a location."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeflat.plans.observations import current_daily_summary


def best_segments(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Starts of the consecutive segments with the lowest cost, and the end of the last one.

    The cost is the squared distance of all values from the mean of their segment, and ``penalty`` for each
    segment. Every segment has at least ``least`` values, but for a single one over fewer values. The best
    division up to each value follows from those before it, so all divisions are covered.
    """
    n = len(values)
    if n < 2 * least:
        return [0, n]
    centred = values - values.mean()
    sums, squares = np.append(0.0, np.cumsum(centred)), np.append(0.0, np.cumsum(centred**2))
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    for end in range(least, n + 1):
        begins = np.arange(end - least + 1)
        spread = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        total = cost[begins] + spread + penalty
        start[end] = total.argmin()
        cost[end] = total[start[end]]
    borders = [n]
    while borders[-1]:
        borders.append(int(start[borders[-1]]))
    return borders[::-1]


def temperature_change_points(responses: DataFrame, least_days: int = 7, penalty: float = 50.0) -> DataFrame:
    """One row per stretch of days over which a location kept to one temperature, with the change to it.

    Works on daily means, of which a location has a few hundred a year, so one task holds those of a location.
    """

    def segments(days: pa.Table) -> pa.Table:
        days = days.sort_by("obs_date")
        values = days["avg_celsius"].to_numpy()
        borders = best_segments(values, least_days, penalty)
        starts, ends = borders[:-1], borders[1:]
        means = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
        return pa.table({
            "location_id": days["location_id"].take(starts), "first_day": days["obs_date"].take(starts),
            "last_day": days["obs_date"].take([end - 1 for end in ends]), "n_days": pa.array(np.diff(borders), pa.int32()),
            "mean_celsius": means, "change_celsius": pa.array([None, *np.diff(means)], pa.float64()),
        })

    daily = current_daily_summary(responses).select("location_id", "obs_date", "avg_celsius")
    schema = "location_id long, first_day date, last_day date, n_days int, mean_celsius double, change_celsius double"
    return daily.groupBy("location_id").applyInArrow(segments, schema)
