"""Per-group z-scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.functions.stats import sample_stddev
from wattmill.operators.lookups import compute_lookup
from wattmill.operators.salting import join_lookup


def with_z_scores(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Add a z-score column ``z``, using each group's mean and sample standard deviation.

    ``z`` is null for groups with no variance. The statistics are aggregated and joined back because
    a window would process an entire group in one task.
    """
    value = F.col(value_col).cast("double")
    group_stats = df.groupBy(keys).agg(
        F.count("*").alias("group_size"),
        F.avg(value).alias("_mean"),
        sample_stddev(value).alias("_deviation"),
    )
    z = F.try_divide(value - F.col("_mean"), "_deviation").alias("z")
    joined = join_lookup(df, compute_lookup(group_stats), keys, F.struct(df.columns))
    return joined.select(*df.columns, z)
