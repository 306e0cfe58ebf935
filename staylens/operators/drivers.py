"""Which attributes of a booking drive cancellations, each with the others held equal.

A logistic regression with a weight for every level of every factor, none of
them left out as a reference, and a penalty on the weights that makes the
solution unique. Rows that agree in all factors are counted first; the fit
needs nothing but these counts.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.buckets import lead_time_bucket
from staylens.functions.measures import cancelled_count


def _any(column: str) -> Column:
    return F.when(F.col(column) > 0, "yes").otherwise("no")


def booking_factors() -> dict[str, Column]:
    """The attributes that are compared, by name."""
    return {
        "lead_time_bucket": lead_time_bucket(),
        **{c: F.col(c) for c in ("hotel", "deposit_type", "market_segment", "customer_type")},
        **{c: _any(c) for c in ("previous_cancellations", "total_of_special_requests", "required_car_parking_spaces")},
    }


def fit_weights(levels: np.ndarray, rows: np.ndarray, cancelled: np.ndarray, steps: int = 100) -> np.ndarray:
    """Weights of the 0/1 columns of `levels` that minimise the loss of all rows plus half their squares.

    Newton's method, halving steps that would not lower the sum. `levels` has a
    line for each kind of booking, with `rows` bookings and `cancelled` of them
    cancelled. The intercept is free; with one outcome alone all weights are 0.
    """
    weights = np.zeros(levels.shape[1] + 1)
    if not 0 < cancelled.sum() < rows.sum():
        return weights[1:]
    given = np.column_stack((np.ones(len(levels)), levels))
    penalty = np.append(0.0, np.ones(levels.shape[1]))
    weights[0] = np.log(cancelled.sum() / (rows.sum() - cancelled.sum()))

    def total(w: np.ndarray) -> float:
        odds = given @ w
        return float(rows @ np.logaddexp(0, odds) - cancelled @ odds + (penalty * w * w).sum() / 2)

    for _ in range(steps):
        chance = 1 / (1 + np.exp(-given @ weights))
        slope = given.T @ (rows * chance - cancelled) + penalty * weights
        curve = (given.T * (rows * chance * (1 - chance))) @ given + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while total(weights - step) > total(weights) and np.abs(step).max() > 1e-12:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return weights[1:]


def cancellation_drivers(bookings: DataFrame, factors: Mapping[str, Column] | None = None,
                         max_kinds: int = 100_000) -> DataFrame:
    """Per factor and level: its bookings, and by how much it multiplies the odds of cancelling.

    The driver gets one row for each combination of levels that occurs. Factors
    are short lists of labels, so there are a few thousand; more than
    `max_kinds` mean that some factor isn't one, and raise an error.
    """
    factors = factors or booking_factors()
    names = list(factors)
    kinds = bookings.groupBy(*[column.alias(name) for name, column in factors.items()]).agg(
        F.count(F.lit(1)).alias("__rows"), cancelled_count().alias("__cancelled")
    )
    counted = kinds.limit(max_kinds + 1).collect()
    if len(counted) > max_kinds:
        raise ValueError(f"more than {max_kinds} combinations of {', '.join(names)}: not all of them are short lists of labels")
    rows, cancelled = (np.array([kind[c] for kind in counted], dtype=float) for c in ("__rows", "__cancelled"))
    levels = sorted({(i, kind[i]) for kind in counted for i in range(len(names))}, key=lambda level: (level[0], level[1] or ""))
    has = np.array([[kind[i] == value for i, value in levels] for kind in counted], dtype=float).reshape(len(counted), len(levels))
    ratios = np.exp(fit_weights(has, rows, cancelled))
    return bookings.sparkSession.createDataFrame(
        [(names[i], value, int(rows @ has[:, at]), float(ratios[at])) for at, (i, value) in enumerate(levels)],
        "factor string, level string, bookings bigint, odds_ratio double",
    )
