"""Check that filtering a time series in overlapping blocks matches filtering the full series."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from assayer.operators import series
from assayer.operators.series import convolve, savitzky_golay
from assayer.plans.sensors.engines import READING_KEYS, UNIT_KEYS
from assayer.plans.sensors.settings import sensor_setting_study
from assayer.sources.schemas import ENGINE_SENSORS, ENGINE_SETTINGS
from tests.support import assert_same_rows

LENGTHS = (1, 6, 7, 10, 11, 21, 95)
SERIES = {
    length: np.random.default_rng(length).normal(size=length) for length in LENGTHS
}


@pytest.fixture
def readings(spark, many_slices, monkeypatch):
    monkeypatch.setattr(series, "BLOCK_ROWS", 10)
    rows = [
        (unit, i**2, float(value))
        for unit, values in SERIES.items()
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows[::-1] + rows[:1] * 40 + rows[3::9], "unit int, time int, `x.1` double"
    )


def _build_expected_rows(filter_fn):
    return [
        (unit, i**2, values[i], result)
        for unit, values in SERIES.items()
        for i, result in enumerate(filter_fn(values))
    ]


def test_savitzky_golay_matches_per_row_polynomial_fit(readings):
    def smooth_with_polyfit(values):
        for i in range(len(values)):
            start = min(max(i - 3, 0), len(values) - 7)
            yield (
                None
                if start < 0
                else np.polyval(np.polyfit(range(7), values[start:][:7], 3), i - start)
            )

    assert_same_rows(
        savitzky_golay(readings, ["unit"], "time", ["x.1"], window=7),
        _build_expected_rows(smooth_with_polyfit),
    )


@pytest.mark.parametrize("kernel", [[2.0], [1.0, 0.0, -3.0], list(range(31))])
def test_convolution_matches_numpy(readings, kernel):
    expected = _build_expected_rows(
        lambda values: np.convolve(values, kernel)[len(kernel) // 2 :][: len(values)]
    )
    assert_same_rows(convolve(readings, ["unit"], "time", ["x.1"], kernel), expected)


def test_even_window_sizes_are_rejected(readings):
    with pytest.raises(ValueError, match="odd"):
        convolve(readings, ["unit"], "time", ["x.1"], [0.5, 0.5])
    with pytest.raises(ValueError, match="odd"):
        savitzky_golay(readings, ["unit"], "time", ["x.1"], window=6)


def _smoothed(values):
    """Apply a cubic Savitzky-Golay filter with a 51-row window."""
    smoothed = np.full_like(values, np.nan)
    basis = np.vander(np.linspace(-1, 1, 51), 4)
    weights = basis @ np.linalg.pinv(basis)
    for i in range(len(values) if len(values) >= 51 else 0):
        start = min(max(i - 25, 0), len(values) - 51)
        smoothed[i] = weights[i - start] @ values[start : start + 51]
    return smoothed


def _pearson(table, setting, sensor, min_stddev):
    pairs = table[[setting, sensor]].dropna()
    has_variance = (pairs.nunique() > 1) & (pairs.std(ddof=0) >= min_stddev)
    return len(pairs), (
        pairs[setting].corr(pairs[sensor]) if has_variance.all() else None
    )


def test_sensor_setting_study_matches_per_engine_reference(spark, source, tmp_path):
    columns = [*ENGINE_SETTINGS, *ENGINE_SENSORS]
    raw = (
        pd.read_parquet(f"{source}/sensor_readings.parquet")
        .drop_duplicates(READING_KEYS)
        .set_index(READING_KEYS)
        .sort_index()
    )
    smoothed_units = [
        _smoothed(unit[columns].to_numpy()) for _, unit in raw.groupby(UNIT_KEYS)
    ]
    smoothed = pd.DataFrame(np.concatenate(smoothed_units), raw.index, columns)
    expected = [
        (
            dataset,
            *pair,
            *_pearson(raw.loc[dataset], *pair, 0),
            *_pearson(smoothed.loc[dataset], *pair, 1e-7),
        )
        for dataset, *pair in product(
            raw.index.unique("dataset"), ENGINE_SETTINGS, ENGINE_SENSORS
        )
    ]
    assert_same_rows(
        sensor_setting_study(spark, source, str(tmp_path)), expected, tolerance=1e-6
    )
    traces = pd.read_parquet(tmp_path / "normalised_traces").set_index(READING_KEYS)
    by_dataset = raw.groupby("dataset")
    scale = by_dataset.transform("std", ddof=0).where(
        by_dataset.transform("nunique") > 1, np.inf
    )
    for suffix, table in {"": raw, "_smoothed": smoothed}.items():
        normalised = ((table - by_dataset.transform("mean")) / scale)[columns]
        actual = traces.loc[raw.index, [name + suffix for name in columns]]
        assert np.allclose(actual, normalised, atol=1e-6, equal_nan=True)
