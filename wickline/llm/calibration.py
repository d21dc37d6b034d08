"""Calibrate a score threshold from labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD_STEPS = 10_000


def calibrate_threshold(
    df: DataFrame,
    score: Column,
    is_bad: Column,
    bounds: tuple[float, float],
    default: float,
    false_positive_cost: float = 1.0,
) -> float:
    """Return the threshold that minimises the misclassification cost of rejecting ``score >= threshold``.

    Keeping a bad row costs 1, and rejecting a good row costs ``false_positive_cost``. Scores are
    bucketed into ``THRESHOLD_STEPS`` equal-width bins between the bounds, so only a histogram is
    collected to the driver. Ties are broken by taking the middle threshold, which leaves a margin on
    both sides. Unlabelled rows are ignored, and ``default`` is returned unless both classes are present.
    """
    low, high = bounds
    bin_idx = F.floor((score - low) / (high - low) * THRESHOLD_STEPS)
    binned_df = df.select(
        F.least(F.greatest(bin_idx, F.lit(0)), F.lit(THRESHOLD_STEPS - 1)).alias("bin"),
        is_bad.alias("is_bad"),
    )
    counts = np.zeros((2, THRESHOLD_STEPS + 1))
    for row in binned_df.dropna().groupBy("is_bad", "bin").count().collect():
        counts[int(row.is_bad), row.bin + 1] = row["count"]
    good_below, bad_below = counts.cumsum(axis=1)
    if not good_below[-1] or not bad_below[-1]:
        return default
    costs = bad_below + false_positive_cost * (good_below[-1] - good_below)
    best_steps = np.flatnonzero(costs == costs.min())
    return low + (high - low) * int(best_steps[len(best_steps) // 2]) / THRESHOLD_STEPS
