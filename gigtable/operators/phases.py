"""Dividing a series of days into phases in which a share stays the same."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Costs closer than this are equal.
SAME = 1e-9


def phase_starts(n: np.ndarray, hits: np.ndarray, penalty: float) -> list[int]:
    """First index of each phase in the cheapest division of a series with ``hits`` out of ``n`` on each day.

    A phase costs its variance, hits * misses / n, plus ``penalty``. Of equally cheap divisions the one with fewer
    phases wins, then the one whose phases start earlier. Time grows with the square of the number of days.
    """
    days = len(n)
    total, hit = np.concatenate(([0], np.cumsum(n))), np.concatenate(([0], np.cumsum(hits)))
    # For the days from i on: least cost, phases needed for it, and where the second of them starts.
    cost, phases, following = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.full(days + 1, days)
    for i in range(days - 1, -1, -1):
        size, found = total[i + 1:] - total[i], hit[i + 1:] - hit[i]
        whole = found * (size - found) / size + penalty + cost[i + 1:]
        cheap = np.flatnonzero(whole < whole.min() + SAME)
        best = cheap[np.argmin(phases[i + 1:][cheap])]
        cost[i], phases[i], following[i] = whole[best], phases[i + 1 + best] + 1, i + 1 + best
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = int(following[at])
    return starts


def share_phases(daily: DataFrame, by: Sequence[str], penalty: float) -> DataFrame:
    """(``by``, first_day, last_day, n, share) of each phase of each series in ``daily`` (``by``, day, n, hits).

    A series has one row per day with n > 0, so its length is bounded by the calendar however many events a day has.
    """
    by = list(by)

    def divide(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = phase_starts(series["n"].to_numpy(), series["hits"].to_numpy(), penalty)
        ends = np.array([*starts[1:], len(series)]) - 1
        n, hits = (np.add.reduceat(series[c].to_numpy(), starts) for c in ("n", "hits"))
        out = series.loc[starts, by].reset_index(drop=True)
        return out.assign(first_day=series["day"].to_numpy()[starts], last_day=series["day"].to_numpy()[ends], n=n, share=hits / n)

    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in daily.select(*by).schema.fields)
    return daily.groupBy(*by).applyInPandas(divide, f"{keys}, first_day date, last_day date, n long, share double")


cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package
