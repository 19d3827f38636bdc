"""Parse benchmark trials of the averaging job from logs and spreadsheets, and analyse runtimes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.functions.csv_text import csv_fields
from wattmill.functions.stats import exact_mean, is_finite, normal_cdf, sample_stddev
from wattmill.operators.lookups import compute_lookup
from wattmill.operators.numbering import number_within, running_totals
from wattmill.operators.percentiles import describe_groups
from wattmill.operators.projection import with_columns_once
from wattmill.operators.scores import with_z_scores
from wattmill.schemas import SETTING_KEYS
from wattmill.session import materialize
from wattmill.sources.tables import read_table

# Log format of a trial: map partitions, reduce partitions and elapsed seconds.
TRIAL_LINE_FORMAT = "Num_Mappers: %s Num_Reducers: %s Time_Elapsed: %s"

_COUNT_PATTERN = r"(\d{1,9})"
_SECONDS_PATTERN = r"(\d++(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)"

# The leading columns of a trial spreadsheet, with their regex pattern and data type.
_SHEET_COLUMNS = {
    "num_mappers": (_COUNT_PATTERN, "int"),
    "num_reducers": (_COUNT_PATTERN, "int"),
    "time_elapsed": (_SECONDS_PATTERN, "double"),
    "iteration": (_COUNT_PATTERN, "int"),
}
_BOM_OR_TRAILING_CR_PATTERN = r"\A\x{FEFF}|\r\z"


def parse_trial_logs(log_lines: DataFrame) -> DataFrame:
    """Parse log lines that end in a trial record, numbering ``iteration`` from 1 in each run."""
    line = F.col("line")
    pattern = (
        TRIAL_LINE_FORMAT % (_COUNT_PATTERN, _COUNT_PATTERN, _SECONDS_PATTERN)
        + r"\s*+\z"
    )
    # The substring check filters out most lines at a fraction of the cost of the regex.
    trials = log_lines.filter(
        line.contains(TRIAL_LINE_FORMAT.split()[0]) & line.rlike(pattern)
    ).select(
        "run_id",
        "line_no",
        F.regexp_extract(line, pattern, 1).try_cast("int").alias("num_mappers"),
        F.regexp_extract(line, pattern, 2).try_cast("int").alias("num_reducers"),
        F.regexp_extract(line, pattern, 3).try_cast("double").alias("time_elapsed"),
    )
    numbered_df = number_within(materialize(trials), ["run_id"], "line_no", "idx")
    iteration = (F.col("idx") + 1).cast("int").alias("iteration")
    return numbered_df.select(
        "run_id", "line_no", iteration, *SETTING_KEYS, "time_elapsed"
    )


def parse_trial_sheets(sheet_lines: DataFrame) -> DataFrame:
    """Parse trials from the first four cells of each row, dropping headers, blanks and notes."""

    def parse_cell(index: int, pattern: str, data_type: str) -> Column:
        text = F.get("cells", index)
        return F.when(text.rlike(rf"\A\s*+{pattern}\s*+\z"), text.try_cast(data_type))

    cells = csv_fields(F.regexp_replace("line", _BOM_OR_TRAILING_CR_PATTERN, ""))
    parsed_df = with_columns_once(
        sheet_lines.select("file_name", "line_no", cells.alias("cells")),
        {
            name: parse_cell(index, *spec)
            for index, (name, spec) in enumerate(_SHEET_COLUMNS.items())
        },
    )
    return parsed_df.drop("cells").dropna(subset=list(_SHEET_COLUMNS))


def finished_trials(trials: DataFrame) -> DataFrame:
    """Filter to trials with a finite runtime, which excludes failed trials."""
    return trials.filter(is_finite(F.col("time_elapsed")))


def format_trial_logs(trials: DataFrame) -> DataFrame:
    """Format each timed trial as a log ``line`` that round-trips through ``parse_trial_logs``."""
    valid_df = finished_trials(trials).filter(F.col("time_elapsed") >= 0)
    # The log format is unsigned, so -0.0 is written as 0.0.
    line = F.format_string(TRIAL_LINE_FORMAT, *SETTING_KEYS, F.abs("time_elapsed"))
    return valid_df.select("run_id", "iteration", line.alias("line"))


def summarise_trials(trials: DataFrame) -> DataFrame:
    """Compute each setting's trial count and runtime mean, standard deviation and percentiles."""
    summary_df = describe_groups(finished_trials(trials), SETTING_KEYS, "time_elapsed")
    return summary_df.drop("least", "greatest").withColumnsRenamed(
        {"n": "n_trials", "mean": "mean_time", "sd": "sd_time"}
    )


def with_normal_cdf(trials: DataFrame) -> DataFrame:
    """Add each trial's ``cdf`` under its setting's normal fit; null if runtimes are constant."""
    scored_df = with_z_scores(finished_trials(trials), SETTING_KEYS, "time_elapsed")
    return scored_df.withColumn("cdf", normal_cdf(F.col("z"))).drop("z")


def compute_runtime_cdfs(trials: DataFrame) -> DataFrame:
    """Compute the empirical and fitted normal CDF for each setting and distinct runtime.

    ``share`` is the fraction of the setting's ``n_trials`` with exactly this runtime.
    ``normal_cdf`` is null for a setting whose runtimes are constant.
    """
    finished_df = finished_trials(trials)
    runtime = F.col("time_elapsed")
    stats_df = finished_df.groupBy(SETTING_KEYS).agg(
        F.count("*").alias("n_trials"),
        F.avg(runtime).alias("mean"),
        sample_stddev(runtime).alias("sd"),
    )
    counts_df = finished_df.groupBy(*SETTING_KEYS, runtime).count()
    cumulative_df = running_totals(
        counts_df, ["time_elapsed"], {"at_most": F.col("count")}, within=SETTING_KEYS
    )
    return (
        cumulative_df.join(compute_lookup(stats_df).table, SETTING_KEYS)
        .withColumn("z", F.try_divide(runtime - F.col("mean"), "sd"))
        .select(
            *SETTING_KEYS,
            runtime,
            "n_trials",
            (F.col("count") / F.col("n_trials")).alias("share"),
            (F.col("at_most") / F.col("n_trials")).alias("observed_cdf"),
            normal_cdf(F.col("z")).alias("normal_cdf"),
        )
    )


def evaluate_normal_fit(trials: DataFrame) -> DataFrame:
    """Measure the goodness of fit of a normal distribution for each setting whose runtimes vary.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic between the empirical and fitted CDFs.
    ``share_above_p99`` is the fraction of trials above the fitted 99th percentile; ideally 0.01.
    """
    share = F.col("share")
    fitted_cdf = F.col("normal_cdf")
    cdf_diff = F.col("observed_cdf") - fitted_cdf
    return (
        compute_runtime_cdfs(trials)
        .groupBy(*SETTING_KEYS, "n_trials")
        .agg(
            F.max(F.greatest(cdf_diff, share - cdf_diff)).alias("ks_distance"),
            F.sum(F.when(fitted_cdf > 0.99, share).otherwise(0.0)).alias(
                "share_above_p99"
            ),
        )
        .filter(F.col("ks_distance").isNotNull())
    )


def rank_settings(trials: DataFrame) -> DataFrame:
    """Rank each run's settings by mean runtime, with their ``slowdown`` relative to the fastest."""
    runtime = F.col("time_elapsed")
    means_df = (
        finished_trials(trials)
        .filter(runtime > 0)
        .groupBy("run_id", *SETTING_KEYS)
        .agg(F.count("*").alias("n_trials"), exact_mean(runtime).alias("mean_time"))
    )
    rank_window = Window.partitionBy("run_id").orderBy("mean_time", *SETTING_KEYS)
    return means_df.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "slowdown": F.col("mean_time") / F.first("mean_time").over(rank_window),
        }
    )


def trial_normal_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial with the normal CDF of its runtime within its setting."""
    return with_normal_cdf(read_table(spark, data_dir, "trials"))


def trial_setting_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's partition settings ranked by mean runtime, with relative slowdown."""
    return rank_settings(read_table(spark, data_dir, "trials"))


def trial_log_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials table as console log lines, for tools that consume that format."""
    return format_trial_logs(read_table(spark, data_dir, "trials"))


def trial_time_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for plotting each setting's empirical and fitted runtime CDFs."""
    return compute_runtime_cdfs(read_table(spark, data_dir, "trials"))


def trial_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit metrics that show how reliable each setting's normal fit is."""
    return evaluate_normal_fit(read_table(spark, data_dir, "trials"))
