"""Test iterative load statistics against NumPy, using inputs that stress numerical stability."""

from random import Random

import numpy as np

from tests.compare import assert_same_rows
from wattmill.plans.distribution import clip_loads, split_power_levels
from wattmill.schemas import READINGS_SCHEMA
from wattmill.sources.tables import create_local_dataframe

_random = Random(11)
LOADS = [
    np.float32(values).astype(float)
    for values in (
        [5.0],
        [0.1] * 40,
        [0.0] * 40 + [9.0],
        [_random.gauss(100, 0.001) for _ in range(60)] + [3e38, 1e20, 100.01],
        [1e7 + _random.randrange(3) for _ in range(60)] + [1e7 + 9],
        [_random.gauss(0, 1) for _ in range(300)] + [-40.0, 7.0],
        [3.0**n for n in range(60)],
        [_random.expovariate(0.01) for _ in range(300)],
    )
]


def readings(spark):
    rows = [
        (0, 0, value, 1, plug, 0, 0)
        for plug, values in enumerate(LOADS)
        for value in values
    ]
    return create_local_dataframe(spark, rows, READINGS_SCHEMA).repartition(3)


def compute_clipped_stats(values):
    inliers, n_iterations = values, 0
    while n_iterations < 10 and len(inliers) > 1:
        is_inlier = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        n_iterations = n_iterations + 1
    return len(values), len(inliers), float(inliers.mean()), n_iterations


def compute_load_levels(values):
    threshold = values.mean()
    for _ in range(20):
        threshold = (
            values[values <= threshold].mean() + values[values > threshold].mean()
        ) / 2
    is_high = values > threshold
    return map(
        float,
        (threshold, values[~is_high].mean(), values[is_high].mean(), is_high.mean()),
    )


def test_sigma_clipping_is_accurate_with_extreme_outliers(spark, any_limits):
    expected = [
        (0, 0, plug, *compute_clipped_stats(values))
        for plug, values in enumerate(LOADS)
    ]
    assert_same_rows(clip_loads(readings(spark)), expected)


def test_power_levels_match_reference_for_varying_loads(spark, any_limits):
    varying_loads = {
        plug: values for plug, values in enumerate(LOADS) if len(set(values)) > 1
    }
    expected = [
        (0, 0, plug, *compute_load_levels(values))
        for plug, values in varying_loads.items()
    ]
    assert_same_rows(split_power_levels(readings(spark)), expected)
