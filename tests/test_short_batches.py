"""Test that smoothing small micro-batches avoids pandas and exactly matches a full-history run."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scripflow.operators.series import ScanState


@pytest.mark.parametrize(
    ("length", "weight"), [(14, 1 / 14), (50, 2 / 51), (3, 0.5), (1, 1.0)]
)
def test_short_batches_match_single_pass_without_pandas(monkeypatch, length, weight):
    values = np.random.default_rng(1).lognormal(5, 1, 2_000)
    values[:80], values[500:530] = 0.1, np.nan
    expected = ScanState().smooth("level", values, length, weight)
    state = ScanState()
    results = [state.smooth("level", values[:50], length, weight)]
    monkeypatch.setattr(pd.Series, "ewm", None)
    results += [
        state.smooth("level", batch, length, weight)
        for batch in np.split(values[50:], 78)
    ]
    np.testing.assert_array_equal(np.concatenate(results), expected)
