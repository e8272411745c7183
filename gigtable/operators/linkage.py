"""Deciding which records describe one thing, with weights learnt from the records themselves.

Pairs of records are compared on a few features, each with a small number of levels. How often each level
occurs among records that have nothing to do with each other is counted on random pairs; how often it
occurs among records of one thing is estimated by expectation-maximisation on the candidate pairs. The
sum of the log-ratios decides on a pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_counts(pairs: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different combinations of levels, and how many pairs have each. There are as many rows as combinations."""
    rows = pairs.groupBy(*features).agg(F.count(F.lit(1)).alias("n")).orderBy(*features).collect()
    return np.array([[r[f] for f in features] for r in rows], dtype=int).reshape(len(rows), len(features)), np.array([r["n"] for r in rows], dtype=float)


def level_shares(levels: np.ndarray, n: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Per feature the share of each level, smoothed by half a pair each."""
    return [(np.bincount(levels[:, k], weights=n, minlength=size) + 0.5) / (n.sum() + 0.5 * size) for k, size in enumerate(sizes)]


def match_weights(candidates: DataFrame, random_pairs: DataFrame, sizes: dict[str, int], steps: int = 100) -> tuple[float, dict[str, list[float]]]:
    """Log-odds of a candidate pair before any comparison, and what each level of each feature adds.

    ``sizes`` has the number of levels of each feature; levels count from 0, the least alike. Level 0 never speaks for a match.
    """
    features, counts = list(sizes), list(sizes.values())
    levels, n = level_counts(candidates, features)
    apart = level_shares(*level_counts(random_pairs, features), counts)
    prior, alike = 0.5, [np.linspace(1, size, size) / sum(range(1, size + 1)) for size in counts]
    for _ in range(steps if len(n) else 0):
        odds = np.log(prior / (1 - prior)) + sum(np.log(a[levels[:, k]] / b[levels[:, k]]) for k, (a, b) in enumerate(zip(alike, apart, strict=True)))
        same = n / (1 + np.exp(-odds))
        prior = (same.sum() + 1) / (n.sum() + 2)
        alike = level_shares(levels, same, counts)
    added = {f: [float(min(w, 0.0) if i == 0 else w) for i, w in enumerate(np.log(a / b))] for f, a, b in zip(features, alike, apart, strict=True)}
    return float(np.log(prior / (1 - prior))), added


def match_score(weights: tuple[float, dict[str, list[float]]]) -> Column:
    """Log-odds that a compared pair is one thing."""
    prior, added = weights
    return sum((F.get(F.array(*map(F.lit, w)), F.col(f)) for f, w in added.items()), F.lit(prior))
