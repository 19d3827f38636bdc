"""Statistical expressions that Spark lacks or implements with different edge-case behaviour."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the normal tail, highest power first, as given in G. West,
# "Better approximations to cumulative normal functions" (2005). It is accurate to double
# precision up to seven standard deviations.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_Z_CUTOFF = 7

_MANTISSA_BITS = 53


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, and plain comparisons are pushed down to the Parquet scan.
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), value)


def exact_mean(value: Column) -> Column:
    """Compute a group's mean, avoiding floating-point error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value).cast("double")).otherwise(
        F.avg(value)
    )


def uniform_hash(*values: Column) -> Column:
    """Hash the values to a deterministic, uniformly distributed number in (0, 1]."""
    bits = F.shiftrightunsigned(F.xxhash64(*values), 64 - _MANTISSA_BITS)
    return (bits + 1) / 2.0**_MANTISSA_BITS


def sample_stddev(value: Column) -> Column:
    """Compute a group's sample standard deviation: null for one value, 0 if all are equal."""
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF, clamped to 0 or 1 beyond seven standard deviations."""
    abs_z = F.abs(z)
    ratio = _evaluate_polynomial(_TAIL_NUMERATOR, abs_z) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, abs_z
    )
    tail = F.when(abs_z > _TAIL_Z_CUTOFF, 0.0).otherwise(F.exp(z * z * -0.5) * ratio)
    return F.when(F.isnan(z), z).when(z > 0, 1 - tail).otherwise(tail)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)
