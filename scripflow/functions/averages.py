"""Exponential moving average (EMA) with bit-identical results however the input is batched."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd

# Up to this length, a plain loop costs less than the pandas setup overhead. Most symbols in a
# micro-batch fall within this limit.
SHORT_SERIES_LENGTH = 256

MultiplyAdd = Callable[[float, float, float], float]


def exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor `alpha`, seeded with the first value."""
    if (
        len(values) <= SHORT_SERIES_LENGTH
        and np.isfinite(values).all()
        and (multiply_add := _detect_pandas_multiply_add())
    ):
        return _ema_iterative(values, alpha, multiply_add)
    return _ema_pandas(values, alpha)


def _ema_pandas(values: np.ndarray, alpha: float) -> np.ndarray:
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _ema_iterative(
    values: np.ndarray, alpha: float, multiply_add: MultiplyAdd
) -> np.ndarray:
    new_weight = 1 / (1 + (1 - alpha) / alpha)
    old_weight = 1 - new_weight
    ema = float(values[0])
    ema_values = []
    for value in values.tolist():
        if value != ema:
            ema = multiply_add(old_weight, ema, new_weight * value) / (
                old_weight + new_weight
            )
        ema_values.append(ema)
    return np.array(ema_values)


@cache
def _detect_pandas_multiply_add() -> MultiplyAdd | None:
    """Return the multiply-add implementation that matches pandas exactly, or None.

    Pandas uses fused multiply-add (FMA) on some processors and rounds each step on others.
    """
    sample = np.sqrt(np.arange(SHORT_SERIES_LENGTH))
    alpha = 1 / 14
    expected = _ema_pandas(sample, alpha)
    candidates = filter(None, [lambda a, b, c: a * b + c, getattr(math, "fma", None)])
    return next(
        (
            f
            for f in candidates
            if np.array_equal(_ema_iterative(sample, alpha, f), expected)
        ),
        None,
    )
