"""Test statistical and date/time expressions against the standard library."""

from datetime import UTC, datetime
from decimal import Decimal
from math import inf, isnan, nan
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from wattmill.functions import clock
from wattmill.functions.stats import exact_mean, is_finite, normal_cdf, sample_stddev
from wattmill.sources.tables import create_local_dataframe


def test_normal_cdf_is_accurate_and_monotonic(spark):
    grid_df = spark.range(-800, 801).select((F.col("id") / 100).alias("z"))
    points = sorted(grid_df.withColumn("cdf", normal_cdf(F.col("z"))).collect())
    for z, cdf in points:
        expected = (
            float(z > 0)
            if abs(z) > 7
            else pytest.approx(NormalDist().cdf(z), abs=1e-15)
        )
        assert cdf == expected
    assert [cdf for _, cdf in points] == sorted(cdf for _, cdf in points)


def test_stats_functions_handle_null_nan_and_infinity(spark):
    df = create_local_dataframe(
        spark, [(None,), (nan,), (inf,), (-inf,), (0.0,)], "z double"
    )
    finite, cdf = zip(
        *df.select(is_finite(F.col("z")), normal_cdf(F.col("z"))).collect()
    )
    assert finite == (None, False, False, False, True)
    assert cdf[0] is None and isnan(cdf[1]) and cdf[2:] == (1.0, 0.0, 0.5)


@pytest.mark.parametrize(("n", "deviation"), [(1, None), (1_001, 0.0)])
def test_mean_and_stddev_are_exact_for_constant_values(spark, n, deviation):
    value = F.col("id") * 0 + 0.1
    stats_df = spark.range(n, numPartitions=7).agg(
        exact_mean(value), sample_stddev(value)
    )
    assert stats_df.first() == (0.1, deviation)


@pytest.mark.parametrize("second", [-(2**31), -86_401, -1, 0, 1_710_037_800, 2**31 - 1])
def test_datetime_functions_use_utc(spark, second):
    utc_datetime = datetime.fromtimestamp(second, UTC)
    epoch_col = F.lit(second)
    timestamp_ntz = clock.to_utc_timestamp_ntz(
        F.timestamp_millis(F.lit(second * 1_000 + 250))
    )
    result_df = spark.range(1).select(
        clock.period_start(epoch_col, 3_600),
        clock.utc_day(epoch_col),
        clock.hour_of_day(epoch_col),
        clock.is_weekend(epoch_col),
        timestamp_ntz.cast("string"),
        clock.epoch_seconds(timestamp_ntz),
    )
    assert result_df.first() == (
        second // 3_600 * 3_600,
        utc_datetime.date(),
        utc_datetime.hour,
        utc_datetime.weekday() >= 5,
        f"{utc_datetime:%Y-%m-%d %H:%M:%S}.25",
        second + Decimal("0.25"),
    )
